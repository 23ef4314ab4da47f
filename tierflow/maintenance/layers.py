"""Reconcile row counts across bronze, silver and gold.

Rows await curation until a run starts after their ingestion. They never reach gold if that run
failed to update gold and was never backfilled. Both functions return the same metrics per crash
month: one derives the expected values from the run schedule, and the other reads the actual values
from the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tierflow.functions.basics import alias_columns, total
from tierflow.functions.calendar import month_start
from tierflow.functions.record_fields import crash_day, total_injuries
from tierflow.maintenance.gold_repair import get_applied_run_ids
from tierflow.plans.gold import GoldTable
from tierflow.sources.schedule import Schedule
from tierflow.spec import INGEST_DATE, RUN_ID
from tierflow.storage.runs import RunTable


def reconcile_row_counts(bronze_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Return the expected row count per layer and the backlog between layers after these runs."""
    per_load = bronze_df.groupBy(
        month_start(crash_day()).alias("month_start"), INGEST_DATE
    ).agg(count("*").alias("in_bronze"), total(total_injuries()).alias("injuries"))
    row_count = col("in_bronze")
    is_curated = col(RUN_ID).isNotNull()
    is_in_gold = is_curated & col(RUN_ID).isin(
        [r.run_id for r in schedule if r.presented]
    )
    with_runs = per_load.withColumn(
        RUN_ID, schedule.run_id(schedule.first_run_no(INGEST_DATE))
    )
    metrics = {
        "in_silver": when(is_curated, row_count),
        "in_gold": when(is_in_gold, row_count),
        "injuries": when(~is_in_gold, col("injuries")),
    }
    return _aggregate_layer_counts(with_runs.withColumns(metrics))


def audit_layers(bronze_df: DataFrame, silver: RunTable, gold: GoldTable) -> DataFrame:
    """Return the actual row count per stored layer and the backlog between layers."""

    def select_metrics(df: DataFrame, date_col: Column, **metrics: Column) -> DataFrame:
        return df.select(
            month_start(date_col).alias("month_start"), *alias_columns(metrics)
        )

    silver_df = silver.store.read_as(
        "run_id string, crash_date date, injuries_total int"
    )
    crash_date = col("crash_date")
    injuries = col("injuries_total").cast("bigint")
    applied_injuries = when(col(RUN_ID).isin(get_applied_run_ids(gold)), injuries)
    layers = (
        select_metrics(
            bronze_df, crash_day(), in_bronze=lit(1), injuries=total_injuries()
        ),
        select_metrics(
            silver_df, crash_date, in_silver=lit(1), injuries=-applied_injuries
        ),
        select_metrics(gold.read(), crash_date, in_gold=col("crash_records")),
    )
    return _aggregate_layer_counts(reduce(_union_layers, layers))


def _union_layers(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)


def _aggregate_layer_counts(metrics_df: DataFrame) -> DataFrame:
    """Sum `in_bronze`, `in_silver`, `in_gold` and the `injuries` missing from gold by month."""
    bronze_count, silver_count, gold_count = map(
        total, ("in_bronze", "in_silver", "in_gold")
    )
    return metrics_df.groupBy("month_start").agg(
        bronze_count.alias("bronze_rows"),
        silver_count.alias("silver_rows"),
        gold_count.alias("gold_records"),
        (bronze_count - silver_count).alias("awaiting_curation"),
        (silver_count - gold_count).alias("never_presented"),
        total("injuries").alias("missing_injuries"),
    )
