"""Incremental refresh: update silver and then gold under one run id, catching up on failed runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import takewhile

from pyspark.sql import SparkSession

from tierflow.errors import require
from tierflow.plans.gold import open_gold, present_run
from tierflow.plans.silver import curate, open_silver
from tierflow.spec import TRAFFIC_SPEC, FeedSpec
from tierflow.storage.runs import RunReport
from tierflow.storage.tracked import Commit


@dataclass(frozen=True)
class RefreshReport:
    """A run's silver report and gold commit, plus the catch-up commits for earlier runs."""

    curated: RunReport
    presented: Commit
    caught_up: tuple[Commit, ...]


def refresh(
    spark: SparkSession,
    bronze_path: str,
    silver_table: str,
    gold_table: str,
    run_id: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    until: datetime | None = None,
    strict: bool = False,
    skip_nulls: bool = False,
) -> RefreshReport:
    """Bring silver and gold up to date with bronze. Each run is applied to gold exactly once.

    Earlier runs that were written to silver but never merged into gold are found by comparing the
    two tables' commit logs, and are applied first, in order.
    """
    require(bronze_path=bronze_path, silver_table=silver_table, gold_table=gold_table)
    silver_report = curate(
        spark, bronze_path, silver_table, run_id, spec, until=until, strict=strict
    )

    silver = open_silver(spark, silver_table)
    gold = open_gold(spark, gold_table, spec)
    apply_run = partial(
        present_run, silver, gold, skip_nulls=skip_nulls, applied_by=run_id
    )
    applied_ids = set(gold.commit_ids())
    earlier_run_ids = takewhile(lambda run: run != run_id, silver.run_ids())
    catch_up_commits = tuple(
        apply_run(run) for run in earlier_run_ids if run not in applied_ids
    )
    return RefreshReport(silver_report, apply_run(run_id), catch_up_commits)
