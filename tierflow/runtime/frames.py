"""DataFrame helpers for bounded collects, small driver-side datasets, metrics and caching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count, lit, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierflow.errors import LimitExceededError
from tierflow.functions.basics import alias_columns
from tierflow.times import from_micros

MAX_COLLECT_ROWS = 100_000


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect rows to the driver, raising instead of truncating if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise LimitExceededError(f"More than {limit:,} {description}")
    return collected


def collect_distinct_timestamps(rows: DataFrame, name: str) -> list[datetime]:
    """Collect the distinct values of a pull or load timestamp column in ascending order."""
    timestamps = rows.select(unix_micros(name)).distinct()
    return sorted(
        from_micros(micros)
        for (micros,) in collect_bounded(timestamps, f"values of {name}")
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, struct)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes a `rows` count and `metrics` during the next action.

    Use this only after the last shuffle: upstream tasks are double-counted if they are rerun.
    """
    observation = Observation()
    return (
        rows.observe(observation, count("*").alias("rows"), *alias_columns(metrics)),
        observation,
    )


def compute_metrics(rows: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute a `rows` count and the given aggregates in one pass, without an extra shuffle."""
    observed_df, observation = observe_metrics(rows, metrics)
    observed_df.write.format("noop").mode("overwrite").save()
    return observation.get


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
