"""Compute word shingle sets, MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tierflow.llm.arrays import Batches, slice_batches, splitmix64
from tierflow.llm.rows import doc_id, row_key
from tierflow.llm.texts import text_or_empty

# A signature has one byte per permutation, derived from that permutation's minimum shingle hash.
NUM_PERMUTATIONS = 128
PERMUTATION_MULTIPLIERS = splitmix64(
    np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
).astype(np.uint32)[:, None] | np.uint32(1)
SKETCHES_SCHEMA = (
    "row_key binary, doc_id bigint, n_shingles bigint, digest binary, signature binary"
)
# Maximum number of shingles processed at once, regardless of document length.
SHINGLE_BATCH_SIZE = 2_048


def sketch_documents(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Compute the size, digest and MinHash signature of each row's shingle set."""

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                shingle_set(text, shingle_size) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        minhash_signature(shingles) for shingles in shingle_sets
                    ],
                }
            )

    text = text_or_empty().cast("binary").alias("text")
    return docs.select(row_key("doc_id", "text"), doc_id(), text).mapInArrow(
        sketch_batches, SKETCHES_SCHEMA
    )


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of `shingle_size` words.

    Text is ASCII-lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    shingles = hashes
    for offset in range(1, min(shingle_size, len(words))):
        shingles = shingles[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[offset:]
    shingles = np.sort(shingles)
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def minhash_signature(shingles: np.ndarray) -> bytes:
    """Compute a signature. Two sets match on each byte with probability >= Jaccard similarity."""
    hashes = shingles.astype(np.uint32) | np.uint32(1)
    min_hashes = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        np.minimum(
            min_hashes,
            (PERMUTATION_MULTIPLIERS * hashes[start : start + SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
            out=min_hashes,
        )
    return (
        ((min_hashes * np.uint32(0x9E3779B1)) >> np.uint32(24))
        .astype(np.uint8)
        .tobytes()
    )


def signature_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a byte matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        -1, NUM_PERMUTATIONS
    )


def pairwise_intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count shingles shared by each pair of different sets by multiplying membership matrices."""
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles, set_ids = shingles[order], set_ids[order]
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, SHINGLE_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + SHINGLE_BATCH_SIZE])
        )
        membership = np.zeros(
            (len(shingle_sets), min(SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        membership[set_ids[batch_slice], columns[batch_slice] - start] = 1
        intersection_sizes += (membership @ membership.T).astype(np.int64)
    return intersection_sizes
