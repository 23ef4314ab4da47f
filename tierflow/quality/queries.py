"""Queries that run the data quality checks against the archived data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, size, when

from tierflow.plans.gold import open_gold, present_run
from tierflow.plans.silver import open_silver, parse_bronze_rows, collect_parse_errors
from tierflow.quality.feed_fields import detect_drift_by_pull, profile_fields
from tierflow.quality.profiles import drift_by_load, profile_text_columns
from tierflow.quality.quarantine import (
    REASONS_COL,
    curate_with_quarantine,
    clean_malformed_values,
    open_quarantine,
    release,
)
from tierflow.quality.rules import check_locations, key_conflicts, score_loads
from tierflow.quality.sampling import draw_sample
from tierflow.runtime.scratch import Workspace, materialize
from tierflow.sources.archive import Archive
from tierflow.spec import INGEST_DATE, RECORD_ID


def infer_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed field's JSON value types and when it was first and last seen."""
    return profile_fields(Archive(spark, data_dir).responses())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pull's columns with bronze's, excluding the two derived during ingestion."""
    archive = Archive(spark, data_dir)
    return detect_drift_by_pull(archive.responses(), archive.bronze())


def quarantine_unreadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that would fail strict curation, read back from the quarantine table."""
    bronze_df = Archive(spark, data_dir).bronze()
    workspace = Workspace(spark)
    quarantine = open_quarantine(spark, workspace.table("quarantine"))
    curate_with_quarantine(
        bronze_df,
        open_silver(spark, workspace.table("silver")),
        quarantine,
        "validated",
    )
    return quarantine.read().select(RECORD_ID, INGEST_DATE, inline(REASONS_COL))


def release_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release fixable rows to silver and gold, and report each quarantined row's outcome."""
    bronze_df = Archive(spark, data_dir).bronze()
    workspace = Workspace(spark)
    quarantine = open_quarantine(spark, workspace.table("quarantine"))
    silver = open_silver(spark, workspace.table("silver"))
    gold = open_gold(spark, workspace.table("gold"))
    curate_with_quarantine(bronze_df, silver, quarantine, "r1")
    present_run(silver, gold, "r1")
    quarantined_df = materialize(quarantine.read())
    release(quarantine, silver, gold, "release")

    cleaned_df = clean_malformed_values(quarantined_df).withColumn(
        "failed_after", size(collect_parse_errors())
    )
    is_released = col("failed_after") == 0
    value_columns = ("crash_timestamp", "injuries_total", "latitude", "longitude")
    return parse_bronze_rows(cleaned_df).select(
        RECORD_ID,
        INGEST_DATE,
        size(REASONS_COL).alias("failed_before"),
        "failed_after",
        is_released.alias("released"),
        *(when(is_released, col(name)).alias(name) for name in value_columns),
    )


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group IDs that the feed's year, month or weekday would split into multiple rows."""
    return key_conflicts(Archive(spark, data_dir).bronze())


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the cross-field consistency rules for each load."""
    return score_loads(Archive(spark, data_dir).bronze())


def parse_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's location JSON and validate it against its latitude and longitude."""
    return check_locations(Archive(spark, data_dir).bronze())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct counts, lengths and the mode per bronze string column."""
    return profile_text_columns(Archive(spark, data_dir).bronze())


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new values and distribution drift per load; new spellings split gold's groups."""
    return drift_by_load(Archive(spark, data_dir).bronze())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 20 record IDs per load and crash type, with weights."""
    return draw_sample(Archive(spark, data_dir).bronze())
