"""Run the maintenance jobs on working copies built from a recorded history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tierflow.functions.basics import zero_if_null
from tierflow.maintenance.dedupe import TIE_BREAKERS, quarantine_duplicates
from tierflow.maintenance.erasure import erase
from tierflow.maintenance.gold_repair import (
    find_mismatched_totals,
    reprocess_date_range,
    restore_totals,
    roll_back_run,
)
from tierflow.maintenance.layers import reconcile_row_counts, audit_layers
from tierflow.maintenance.marks import (
    assign_loads_to_runs,
    repair_gaps,
    trace_watermarks,
    with_visible_at,
)
from tierflow.maintenance.refiling import relocate_misplaced_rows
from tierflow.operators.joins import lookup_join
from tierflow.plans.bronze import land, open_bronze
from tierflow.plans.gold import open_gold, present_run
from tierflow.plans.replay import (
    replay_curation,
    replay_gold,
    replay_refresh,
    restore_bronze,
)
from tierflow.plans.silver import curate_rows, open_silver, parse_bronze_rows
from tierflow.runtime.frames import collect_distinct_timestamps
from tierflow.runtime.scratch import Workspace, materialize
from tierflow.sources.archive import TWO_RUN_SCHEDULE, Archive
from tierflow.spec import INGEST_DATE, RECORD_ID, RUN_ID, TRAFFIC_SPEC
from tierflow.storage.stores import ParquetStore
from tierflow.times import MICROSECOND, now, utc

BAD_RUN_DETECTED_AT = utc("2024-06-01")
PERIOD_TO_REPROCESS = (date(2023, 10, 1), date(2023, 12, 31))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per crash month: in each layer, awaiting curation, and left by failed runs."""
    archive = Archive(spark, data_dir)
    return reconcile_row_counts(archive.bronze(), archive.schedule())


def audit_stored_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `reconcile_layers` metrics from tables written by replaying the recorded runs."""
    archive = Archive(spark, data_dir)
    schedule = archive.schedule()
    silver = replay_curation(archive, schedule)
    gold = open_gold(spark, Workspace(spark).table("gold"))
    for run in schedule:
        if run.presented:
            present_run(silver, gold, run.run_id)
    return audit_layers(archive.bronze(), silver, gold)


def reconcile_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair gold totals lost to a run's null sums, and return the mismatched rows."""
    archive = Archive(spark, data_dir)
    bronze_df = archive.bronze()
    schedule = archive.schedule()
    gold = replay_gold(bronze_df, schedule)
    mismatches = materialize(
        find_mismatched_totals(parse_bronze_rows(schedule.assign(bronze_df)), gold)
    )
    restore_totals(mismatches, gold, "reconcile")
    sum_pairs = (
        (F.col(name).alias(f"gold_{name}"), f"true_{name}")
        for name in TRAFFIC_SPEC.sums
    )
    return mismatches.select(
        *TRAFFIC_SPEC.group,
        TRAFFIC_SPEC.count,
        *(col for pair in sum_pairs for col in pair),
        "first_null_run",
    )


def rollback_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a run after later runs were applied, and return the changes to its gold groups."""
    archive = Archive(spark, data_dir)
    schedule = archive.schedule()
    silver, gold = replay_refresh(archive, schedule)
    version = gold.version()
    if bad_run := schedule.last_before(BAD_RUN_DETECTED_AT):
        roll_back_run(silver, gold, bad_run.run_id)
    before, after = F.col("before"), F.col("after")
    return gold.net_changes_since(version).select(
        *(f"before.{name}" for name in TRAFFIC_SPEC.group),
        when(after.isNull(), "deleted").otherwise("restated").alias("action"),
        (before[TRAFFIC_SPEC.count] - zero_if_null(after[TRAFFIC_SPEC.count])).alias(
            "removed_records"
        ),
        *(f"after.{name}" for name in (*TRAFFIC_SPEC.measures, RUN_ID)),
    )


def reprocess_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after two runs, with one quarter recomputed from source by a run named "fix"."""
    bronze_df = Archive(spark, data_dir).bronze()
    gold = replay_gold(bronze_df, TWO_RUN_SCHEDULE)
    reprocess_date_range(
        parse_bronze_rows(bronze_df), gold, *PERIOD_TO_REPROCESS, run_id="fix"
    )
    return gold.read().select(*TRAFFIC_SPEC.group, *TRAFFIC_SPEC.measures, RUN_ID)


def latest_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curation watermark for each run, with kept and skipped row counts."""
    archive = Archive(spark, data_dir)
    return trace_watermarks(archive.bronze(), archive.loads(), archive.schedule())


def watermark_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver with late-committing loads the recorded runs missed; return the added rows."""
    archive = Archive(spark, data_dir)
    bronze_df = archive.bronze()
    loads = archive.loads()
    schedule = archive.schedule()
    silver = open_silver(spark, Workspace(spark).table("silver"))
    with_commit_time = lookup_join(bronze_df, loads, [INGEST_DATE])
    visible_df = bronze_df.limit(0)
    for run in schedule:
        is_committed = coalesce("committed_at", INGEST_DATE) <= run.started_at
        visible_df = with_commit_time.filter(is_committed).drop("committed_at")
        curate_rows(visible_df, silver, run.run_id)
    repair_gaps(visible_df, silver, "repair")

    repaired = silver.store.read_as(
        "run_id string, crash_record_id string, ingest_date timestamp, "
        "crash_timestamp timestamp, injuries_total int"
    ).filter(F.col(RUN_ID) == "repair")
    assigned_loads = assign_loads_to_runs(bronze_df, loads, schedule).select(
        INGEST_DATE,
        F.col(RUN_ID).alias("missed_by"),
        F.col("mark_before").alias("mark"),
    )
    return lookup_join(repaired, assigned_loads, [INGEST_DATE]).select(
        RECORD_ID, INGEST_DATE, "missed_by", "mark", "crash_timestamp", "injuries_total"
    )


def partial_load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after curating partially written loads and backfilling the missing rows."""
    archive = Archive(spark, data_dir)
    bronze_df = archive.bronze()
    silver = open_silver(spark, Workspace(spark).table("silver"))
    with_visibility = with_visible_at(bronze_df, archive.load_parts())
    for run in archive.schedule():
        visible_df = with_visibility.filter(F.col("visible_at") <= run.started_at).drop(
            "visible_at"
        )
        curate_rows(visible_df, silver, run.run_id)
    repair_gaps(bronze_df, silver, "repair")
    return silver.store.read_as(
        "run_id string, ingest_date timestamp, crash_record_id string, "
        "crash_timestamp timestamp, injuries_total int"
    )


def dedupe_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze by record id, adding each record's original number of copies and loads."""
    workspace = Workspace(spark)
    bronze = open_bronze(spark, Archive(spark, data_dir).path("crash_bronze"))
    output = open_bronze(spark, workspace.folder("bronze"))
    duplicate_stats = quarantine_duplicates(
        bronze, output, ParquetStore(spark, workspace.folder("quarantine"))
    )
    return lookup_join(
        output.read_as(bronze.read().schema), duplicate_stats, [RECORD_ID]
    ).select(
        RECORD_ID,
        INGEST_DATE,
        *TIE_BREAKERS,
        *(coalesce(name, lit(1)).alias(name) for name in ("copies", "loads")),
    )


def refile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move misplaced bronze rows to the partition for their crash time, and return the moves."""
    return relocate_misplaced_rows(restore_bronze(Archive(spark, data_dir).bronze()))
