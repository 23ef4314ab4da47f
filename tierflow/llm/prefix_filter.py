"""Exact prefix filtering to find the candidate chunks for each member of a large cluster.

A cluster's shingles are ordered by ascending frequency. The overlap of two sets is bounded by the
length of their suffixes from the first common shingle, so similar sets must share a shingle in
their prefixes. This prunes pages that share only a template, and distant versions in a chain of
revisions. See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection"
(2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    row_number,
    size,
    when,
    xxhash64,
)

from tierflow.llm.arrays import Batches, slice_batches
from tierflow.llm.minhash import shingle_set
from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize

SHINGLE_SETS_SCHEMA = "clump bigint, doc_id bigint, part bigint, chunk bigint, variant bigint, own array<bigint>"


def find_candidate_chunks(
    members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Pair each `doc_id` with every chunk (`met`) that may contain a match in another component.

    `members` must have a cluster id (`clump`), `doc_id`, `text`, its assigned `chunk` and a known
    component id (`part`). For any edge between components, each endpoint is paired with the other's
    chunk.
    """
    prefixes = materialize(_extract_prefixes(members, width, threshold))
    # Filter at cluster level first so that template shingles do not fan out to every chunk.
    candidates = materialize(
        _filter_matching_prefixes(prefixes).select(prefixes.columns)
    )
    return (
        _filter_matching_prefixes(candidates, col("chunk").alias("met"))
        .select("doc_id", "met")
        .distinct()
    )


def _extract_prefixes(members: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per prefix `shingle`, with the maximum size of a matching set (`reach`)."""
    shingles = materialize(_build_shingle_sets(members, width)).withColumn(
        "size", size("own").cast("long")
    )
    shingles = shingles.withColumn("shingle", explode("own"))
    shingles = shingles.withColumn("shingle", xxhash64("clump", "shingle")).drop(
        "clump", "own"
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("count"), "shingle"
    )
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"remaining * {numerator + denominator} DIV {numerator} - size"
    ).alias("reach")
    return (
        lookup_join(shingles, shared_shingles.hint("merge"), ["shingle"], "inner")
        .withColumn("remaining", row_number().over(frequency_window).cast("long"))
        .filter(col("remaining") * denominator >= col("size") * numerator)
        .select("shingle", "doc_id", "part", "chunk", "size", max_match_size)
    )


def _filter_matching_prefixes(prefixes: DataFrame, *group_cols: Column) -> DataFrame:
    """Per group, keep prefix rows that share a shingle with another component and pass the size bounds."""
    shingle_stats = prefixes.groupBy("shingle", *group_cols).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        when(F.min("part") == F.max("part"), F.min("part")).alias("only_part"),
    )
    return lookup_join(
        prefixes, shingle_stats.hint("merge"), ["shingle"], "inner"
    ).filter(
        (col("least_size") <= col("reach"))
        & (col("size") <= col("most_reach"))
        & ~col("only_part").eqNullSafe(col("part"))
    )


def _build_shingle_sets(members: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = [
                shingle_set(text, width).view(np.int64)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column("own", pa.array(sets))

    # An id may have multiple texts, and each variant gets its own shingle set.
    text_cols = (xxhash64("text").alias("variant"), col("text").cast("binary"))
    return members.select("clump", "doc_id", "part", "chunk", *text_cols).mapInArrow(
        shingle_batches, SHINGLE_SETS_SCHEMA
    )
