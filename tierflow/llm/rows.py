"""Helpers for computing results on narrow projections and joining them back to the full rows."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    md5,
    struct,
    unhex,
)

from tierflow.functions.basics import column
from tierflow.runtime.scratch import materialize_with_metrics

MAX_BROADCAST_ROWS = 1_000_000


def doc_id() -> Column:
    """Return `doc_id` cast to long, regardless of its stored integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key(*key_cols: str) -> Column:
    """Hash the columns into a 16-byte surrogate key, so ids may be null or duplicated."""
    hashes = (coalesce(md5(column(name).cast("string")), lit("")) for name in key_cols)
    # A non-nullable key avoids a null filter on each join, which would hash the texts again.
    return coalesce(unhex(md5(concat_ws(":", *hashes))), lit(b"")).alias("row_key")


def with_row_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return `row_key` and the original columns, nested in a `row` struct to avoid name collisions."""
    return df.select(row_key(*key_cols), struct("*").alias("row"))


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed a small config table as a query plan literal, so reading it needs no Python worker."""
    rows_array = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def prepare_join_side(
    df: DataFrame, limit: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, bool]:
    """Materialize a narrow DataFrame for a join, returning it and whether it will be broadcast.

    It gets a broadcast hint if it has at most `limit` rows, and a sort-merge hint otherwise.
    """
    materialized, metrics = materialize_with_metrics(df)
    should_broadcast = metrics["rows"] <= limit
    return (
        broadcast(materialized) if should_broadcast else materialized.hint("merge")
    ), should_broadcast
