"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm.

Keys are hashed into small buckets, which are processed largest first. Each multi-key bucket gets a
seed that maps its keys to free slots, and singleton buckets fill the remaining slots. See
Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

from __future__ import annotations

from collections.abc import Set
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Maps n keys to unique slots from 0 to n - 1. Any unknown key collides with a known one."""

    def __init__(self, keys: Set[bytes]) -> None:
        size = len(keys)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in keys:
            buckets[xxh3_64_intdigest(key) % size].append(key)

        # Each entry is a seed or, for a singleton bucket, the bitwise complement of its slot.
        self._displacements = [0] * size
        free_slots = set(range(size))
        for bucket_id in sorted(range(size), key=lambda i: -len(buckets[i])):
            bucket = buckets[bucket_id]
            if len(bucket) == 1:
                self._displacements[bucket_id] = ~free_slots.pop()
            elif bucket:
                for seed in count(1):
                    slots = {xxh3_64_intdigest(key, seed) % size for key in bucket}
                    if len(slots) == len(bucket) and slots <= free_slots:
                        break
                self._displacements[bucket_id] = seed
                free_slots -= slots

    def slot(self, key: bytes) -> int:
        """Return the slot index for `key`."""
        size = len(self._displacements)
        displacement = self._displacements[xxh3_64_intdigest(key) % size]
        return (
            ~displacement
            if displacement < 0
            else xxh3_64_intdigest(key, displacement) % size
        )
