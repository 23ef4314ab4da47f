"""Approximate queries that run against an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.runtime.scratch import Workspace
from tierflow.sketches.delays import landing_delays
from tierflow.sketches.distinct import (
    estimate_distinct,
    open_sketches,
    sketch_new_loads,
)
from tierflow.sketches.frequent import frequent_blocks
from tierflow.sketches.key_filter import KeyFilter
from tierflow.sources.archive import Archive
from tierflow.spec import RECORD_ID


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct records and addresses per month, year and overall from per-load sketches."""
    bronze_df = Archive(spark, data_dir).bronze()
    sketch_store = open_sketches(spark, Workspace(spark).table("load_sketches"))
    sketch_new_loads(bronze_df, sketch_store)
    return estimate_distinct(sketch_store.read())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay from crash to bronze ingestion, per region and overall."""
    return landing_delays(Archive(spark, data_dir).bronze())


def approx_frequent_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which street blocks account for at least 0.1% of the records."""
    return frequent_blocks(Archive(spark, data_dir).bronze())


def approx_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose record ID may already be in bronze, using only a stored Bloom filter."""
    archive = Archive(spark, data_dir)
    key_filter = KeyFilter(spark, Workspace(spark).table("key_filter"))
    key_filter.add(archive.bronze(), RECORD_ID)
    return key_filter.screen(
        archive.deliveries().select("delivery_id", RECORD_ID), RECORD_ID
    )
