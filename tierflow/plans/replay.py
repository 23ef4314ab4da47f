"""Rebuild bronze, silver and gold by replaying the scheduled jobs over recorded history."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tierflow.plans.bronze import open_bronze
from tierflow.plans.gold import GoldTable, open_gold
from tierflow.plans.refresh import refresh
from tierflow.plans.silver import curate, open_silver, parse_bronze_rows
from tierflow.runtime.scratch import Workspace
from tierflow.runtime.session import overridden
from tierflow.sources.archive import Archive
from tierflow.sources.schedule import Schedule
from tierflow.storage.runs import RunTable
from tierflow.storage.stores import ParquetStore
from tierflow.storage.tracked import Commit


def restore_bronze(bronze_df: DataFrame, *, shuffle: bool = True) -> ParquetStore:
    """Copy previously ingested rows to a partitioned bronze store in scratch space.

    Without `shuffle`, each task writes the rows it reads, which is cheaper but produces more files.
    """
    spark = bronze_df.sparkSession
    bronze = open_bronze(spark, Workspace(spark).folder("bronze"))
    with overridden(spark, {} if shuffle else bronze.layout.copy_settings):
        bronze.append(bronze_df, shuffle=shuffle)
    return bronze


def replay_curation(archive: Archive, schedule: Schedule) -> RunTable:
    """Curate each run into a new silver table, using only rows ingested by the run's start time."""
    spark = archive.spark
    silver = Workspace(archive.spark).table("silver")
    for run in schedule:
        curate(
            spark,
            archive.path("crash_bronze"),
            silver,
            run.run_id,
            until=run.started_at,
        )
    return open_silver(spark, silver)


def replay_refresh(archive: Archive, schedule: Schedule) -> tuple[RunTable, GoldTable]:
    """Replay the refresh job for each run, using only rows ingested by the run's start time."""
    spark = archive.spark
    workspace = Workspace(archive.spark)
    bronze, silver, gold = archive.path("crash_bronze"), *map(
        workspace.table, ("silver", "gold")
    )
    for run in schedule:
        refresh(spark, bronze, silver, gold, run.run_id, until=run.started_at)
    return open_silver(spark, silver), open_gold(spark, gold)


def backfill_gold(
    bronze_df: DataFrame, schedule: Schedule, gold: GoldTable
) -> Iterator[Commit]:
    """Merge every run into gold without writing silver, yielding each commit.

    Produces the same gold rows and change feed as the refresh job, but scans bronze only once for
    all runs. Each commit uses its run's start time as `published_at`.
    """
    parsed_df = parse_bronze_rows(schedule.assign(bronze_df))
    periods_by_run = gold.summarize_runs(parsed_df, (run.run_id for run in schedule))
    for run in schedule:
        yield gold.add_summary(
            run.run_id, periods_by_run[run.run_id], published_at=run.started_at
        )


def replay_gold(bronze_df: DataFrame, schedule: Schedule) -> GoldTable:
    """Create a gold table in scratch space and backfill it with all scheduled runs."""
    spark = bronze_df.sparkSession
    gold = open_gold(spark, Workspace(spark).table("gold"))
    list(backfill_gold(bronze_df, schedule, gold))
    return gold
