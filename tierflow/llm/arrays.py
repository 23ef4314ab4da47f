"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]
MAX_SLICE_BYTES = 2 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with one step of SplitMix64. The mapping is bijective."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slice_batches(
    batches: Batches, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes`. An oversized row gets its own slice."""
    for batch in batches:
        if batch.nbytes > max_bytes and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def align_batches_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Rechunk batches so no key spans two tables. Input must be sorted by the integer `key`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        keys = table[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def iter_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Yield one table per distinct key. Input must be sorted by the integer `key`."""
    for table in align_batches_by_key(batches, key):
        _, starts, sizes = np.unique(
            table[key].to_numpy(), return_index=True, return_counts=True
        )
        for start, size in zip(starts, sizes, strict=True):
            yield table.slice(start, size)
