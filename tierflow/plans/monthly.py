"""Monthly rollup of gold, maintained incrementally using only gold's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tierflow.functions.basics import total
from tierflow.functions.calendar import month_start
from tierflow.operators.changes import add, change_sign
from tierflow.runtime.session import configure
from tierflow.storage.tracked import Commit, TableSpec, TrackedTable

MEASURES = (
    "gold_rows",
    "crash_records",
    "fatalities",
    "injuries",
    "unknown_injury_rows",
)
# With only a few rows per month, the table is too small to benefit from partitioning.
SINGLE_PERIOD = 0
MONTHLY_SHAPE = TableSpec(
    schema="month_start date, crash_type string, "
    + ", ".join(f"{m} bigint" for m in MEASURES),
    keys=("month_start", "crash_type"),
    period=lambda: lit(SINGLE_PERIOD),
)


def open_monthly(spark: SparkSession, table: str) -> TrackedTable:
    """Open the monthly table by name or path. It does not have to exist yet."""
    return TrackedTable(configure(spark), table, MONTHLY_SHAPE)


def compute_monthly_deltas(changes_df: DataFrame) -> DataFrame:
    """Aggregate gold change rows into monthly deltas, subtracting preimages and adding postimages."""
    sign = change_sign()
    return changes_df.groupBy(
        month_start("crash_date").alias("month_start"), "crash_type"
    ).agg(
        total(sign).alias("gold_rows"),
        *(
            total(sign * col(n)).alias(n)
            for n in ("crash_records", "fatalities", "injuries")
        ),
        total(when(col("injuries").isNull(), sign)).alias("unknown_injury_rows"),
    )


def sync_from_gold(gold: TrackedTable, monthly: TrackedTable) -> list[Commit]:
    """Apply pending gold commits to the monthly table, in order.

    Each merge reuses the gold commit id, so the monthly table's commit log acts as a checkpoint
    and a restart never applies a change twice.
    """
    applied_ids = set(monthly.commit_ids())
    return [
        _apply_gold_commit(gold, monthly, commit_id)
        for commit_id in gold.commit_ids()
        if commit_id not in applied_ids
    ]


def _apply_gold_commit(
    gold: TrackedTable, monthly: TrackedTable, commit_id: str
) -> Commit:
    if not gold.find(commit_id).num_affected_rows:
        return monthly.commit_nothing(commit_id)
    return monthly.merge(
        commit_id,
        compute_monthly_deltas(gold.changes_of(commit_id)),
        dict.fromkeys(MEASURES, add),
        delete_when=lambda row: row["gold_rows"] == 0,
        periods=[SINGLE_PERIOD],
    )
