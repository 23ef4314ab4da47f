"""Queries for amendments, current records and record history over the archived deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.records.amendments import (
    apply_corrections,
    find_changed_fields,
    compute_corrections,
    create_corrected_summary,
)
from tierflow.records.current import CurrentRecords
from tierflow.records.history import merge_pull_into_history, open_history
from tierflow.runtime.scratch import Workspace, materialize
from tierflow.sources.archive import Archive


def amended_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level amendments that insert-only ingestion drops."""
    archive = Archive(spark, data_dir)
    return find_changed_fields(archive.bronze(), archive.deliveries())


def gold_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the signed deltas from amended records into a summary table and return the deltas."""
    archive = Archive(spark, data_dir)
    bronze_df = archive.bronze()
    summary = create_corrected_summary(bronze_df, Workspace(spark).table("summary"))
    deltas_df = materialize(compute_corrections(bronze_df, archive.deliveries()))
    apply_corrections(deltas_df, summary, "corrections")
    return deltas_df
