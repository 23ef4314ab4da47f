"""Deduplicate lines across documents, such as menus, disclaimers and signatures.

Most lines are unique, and two Bloom filters keep them out of the shuffle. Each line sets its bits
in the `once` filter; bits that were already set are also set in `twice`. Every duplicate line then
matches `twice`, with few false positives. Only these candidates are compared to find the first
document containing each line. Filters are tables of 64-bit blocks, so they scale with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from tierflow.functions.basics import all_of, let
from tierflow.llm.arrays import Batches
from tierflow.llm.rows import (
    MAX_BROADCAST_ROWS,
    doc_id,
    prepare_join_side,
    with_row_key,
    row_key,
)
from tierflow.llm.texts import WHITESPACE, ascii_lower, text_or_empty
from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize
from tierflow.runtime.session import configure

MIN_KEY_CHARS = 10
BLOOM_FILTER_SCHEMA = "block bigint, once bigint, twice bigint"
# Each line sets one bit in each 16-bit quarter of its block. At this load factor, the false
# positive rate is about 1 in 200.
QUARTERS = range(4)
LINES_PER_BLOCK = 4


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each input `row` with its `doc_id`, `n_lines`, `n_dropped` and deduplicated `text`.

    Lines are trimmed and ASCII-lowercased for comparison. A line of at least `min_chars` code
    points is kept only in the lowest-ID document containing it, which retains all its occurrences.
    Null or empty text counts as one empty line, and text with all lines removed becomes empty. Rows
    with the same ID count as one document, and null IDs sort last.
    """
    configure(docs.sparkSession)
    candidates = materialize(find_candidate_duplicates(docs, min_chars, max_broadcast))
    first_doc_ids = candidates.groupBy("key").agg(F.min("doc_id").alias("owner"))
    lines_to_drop = (
        lookup_join(candidates, first_doc_ids, ["key"], "inner")
        .filter(~col("doc_id").eqNullSafe(col("owner")))
        .groupBy("row_key")
        .agg(collect_set("line").alias("dropped"))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    text = coalesce(col("row.text").cast("string"), lit(""))
    is_unchanged = isnull("dropped")
    return lookup_join(
        with_row_key(docs, "doc_id", "text"), lines_to_drop, ["row_key"]
    ).select(
        "row",
        col("row.doc_id").cast("long").alias("doc_id"),
        _count_lines(text).alias("n_lines"),
        when(is_unchanged, 0)
        .otherwise(size("dropped"))
        .cast("long")
        .alias("n_dropped"),
        when(is_unchanged, text)
        .otherwise(let(split(text, "\n"), rebuild_text))
        .alias("text"),
    )


def without_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Return all input rows and columns, updating `text` only where `dedup_lines` removed lines."""
    updated_row = col("row").withField("text", col("text"))
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return dedup_lines(docs, min_chars).select(inline(array(row)))


def find_candidate_duplicates(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the `key` and `line` number of every duplicate line, plus a few false positives.

    A filter of up to `max_broadcast` blocks is broadcast. A larger filter requires shuffling the
    lines, so their keys are replaced with SHA-256 digests first.
    """
    stripped = btrim("raw", lit(WHITESPACE))
    numbered_lines = posexplode(split(text_or_empty(), "\n")).alias("line", "raw")
    lines = (
        docs.select(row_key("doc_id", "text"), doc_id(), "text")
        .select("row_key", "doc_id", numbered_lines)
        .filter(length(stripped) >= min_chars)
        .select("row_key", "doc_id", "line", ascii_lower(stripped).alias("key"))
        .withColumn("hash", xxhash64("key"))
        .withColumns(
            _bloom_filter_bits(
                docs.agg(F.sum(_count_lines(text_or_empty()))).first()[0] or 0
            )
        )
    )
    duplicate_filter, is_broadcast = prepare_join_side(
        _build_duplicate_filter(lines), max_broadcast
    )
    if not is_broadcast:
        lines = lines.withColumn("key", unhex(sha2("key", 256)))
    return (
        lines.join(duplicate_filter, "block")
        .filter(col("twice").bitwiseAND(col("bits")) == col("bits"))
        .select("row_key", "doc_id", "line", "key")
    )


def _count_lines(text: Column) -> Column:
    return size(split(text, "\n")).cast("long")


def _bloom_filter_bits(n_lines: int) -> dict[str, Column]:
    """Return a line's `block` index and `bits` mask for a filter sized for `n_lines` lines."""
    n_blocks = 1 << (n_lines // LINES_PER_BLOCK).bit_length()
    bits = (expr(f"1L << int({16 * i} + ((hash >> {4 * i}) & 15))") for i in QUARTERS)
    return {
        "block": shiftrightunsigned("hash", 16).bitwiseAND(n_blocks - 1),
        "bits": reduce(lambda a, b: a.bitwiseOR(b), bits),
    }


def _build_duplicate_filter(lines: DataFrame) -> DataFrame:
    """Build the `twice` Bloom filter, keeping only blocks that could match a line."""
    initial_blocks = lines.select(
        "block", col("bits").alias("once"), expr("0L AS twice")
    )
    merged = (
        initial_blocks.mapInArrow(_merge_blocks, BLOOM_FILTER_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_merge_blocks, BLOOM_FILTER_SCHEMA)
    )
    can_match = all_of(
        shiftright("twice", 16 * i).bitwiseAND(0xFFFF) != 0 for i in QUARTERS
    )
    return merged.filter(can_match).select("block", "twice")


def _merge_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge rows by block within each batch. Sorted input yields exactly one row per block."""
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*carryover, batch]).sort_by("block")
        block, once, twice = (column.to_numpy().copy() for column in table.columns)
        # Prefix scan: merge each row with earlier rows in its block, doubling the stride each pass.
        stride = 1
        while len(
            indices := stride + np.flatnonzero(block[stride:] == block[:-stride])
        ):
            twice[indices] |= twice[indices - stride] | (
                once[indices] & once[indices - stride]
            )
            once[indices] |= once[indices - stride]
            stride *= 2
        is_last = np.append(block[1:] != block[:-1], True)
        merged = pa.record_batch(
            [block[is_last], once[is_last], twice[is_last]], schema=batch.schema
        )
        yield merged.slice(0, len(merged) - 1)
        carryover = [merged.slice(len(merged) - 1)]
    yield from carryover
