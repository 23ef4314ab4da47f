"""Monthly aggregates per street block: much larger than gold, but maintained the same way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.calendar import month_start, year_month
from tierflow.functions.record_fields import block
from tierflow.operators.columns import add_audit_columns, add_missing_columns
from tierflow.plans.gold import additive_merge_rules, latest_ingest_date, measures
from tierflow.runtime.session import configure
from tierflow.storage.tracked import Commit, TableSpec, TrackedTable

BLOCK_SUMMARY_SHAPE = TableSpec(
    schema="street_name string, block int, month_start date, crash_records bigint, "
    "fatalities bigint, injuries bigint, ingest_date timestamp, run_id string",
    keys=("street_name", "block", "month_start"),
    period=lambda: year_month("month_start"),
)


def open_block_summary(spark: SparkSession, table: str) -> TrackedTable:
    """Open the block summary by table name or path. The table doesn't have to exist yet."""
    return TrackedTable(configure(spark), table, BLOCK_SUMMARY_SHAPE)


def merge_run_into_block_summary(
    df: DataFrame, summary: TrackedTable, run_id: str
) -> Commit:
    """Aggregate one run's typed rows and merge the totals, rewriting only the affected months.

    Null totals on either side of the merge are ignored, so the summary always equals a full recompute.
    """
    df = add_missing_columns(df, ("street_name", "street_no"))
    group_cols = (
        "street_name",
        block().alias("block"),
        month_start("crash_date").alias("month_start"),
    )
    totals_df = add_audit_columns(
        df.groupBy(*group_cols).agg(*measures(), latest_ingest_date()), run_id=run_id
    )
    return summary.merge(run_id, totals_df, additive_merge_rules(skip_nulls=True))
