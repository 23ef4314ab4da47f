"""File maintenance and data repair tasks for the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tierflow.maintenance import gold_repair
from tierflow.maintenance.compaction import compact
from tierflow.maintenance.dedupe import quarantine_duplicates
from tierflow.maintenance.erasure import ErasureReport, erase
from tierflow.maintenance.marks import repair_gaps
from tierflow.maintenance.reclustering import recluster
from tierflow.maintenance.refiling import relocate_misplaced_rows
from tierflow.plans.bronze import open_bronze
from tierflow.plans.gold import GoldTable, open_gold
from tierflow.plans.silver import open_silver, split_by_parse_validity
from tierflow.quality.quarantine import open_quarantine, release
from tierflow.storage.runs import RunTable
from tierflow.storage.stores import ParquetStore, get_companion_target
from tierflow.storage.tracked import Commit
from tierflow.tasks.request import TaskRequest, Task


def _compact(spark: SparkSession, request: TaskRequest) -> None:
    """Compact small files in the bronze directory at --target_path."""
    compact(open_bronze(spark, request.target_path, request.spec))


def _repair_partitions(spark: SparkSession, request: TaskRequest) -> None:
    """Move misplaced rows in the bronze directory at --target_path to the correct partitions."""
    relocate_misplaced_rows(
        open_bronze(spark, request.target_path, request.spec), request.spec
    )


def _dedupe(spark: SparkSession, request: TaskRequest) -> None:
    """Deduplicate bronze by id into a new directory and quarantine the duplicates alongside it."""
    bronze = open_bronze(spark, request.source_path, request.spec)
    deduped_bronze = open_bronze(spark, request.target_path, request.spec)
    quarantine = ParquetStore(
        spark, get_companion_target(deduped_bronze.target, "quarantine")
    )
    quarantine_duplicates(bronze, deduped_bronze, quarantine, request.spec.key)


def _recluster(spark: SparkSession, request: TaskRequest) -> None:
    """Recluster silver (--source_path) and gold (--target_path)."""
    for table in _open_silver_and_gold(spark, request):
        table.recover()
        recluster(table.store)


def _backfill_gaps(spark: SparkSession, request: TaskRequest) -> int:
    """Backfill bronze rows skipped by silver's watermark; with --strict, only rows that parse."""
    landed = request.read(spark)
    silver = open_silver(spark, request.target_path)
    if request.strict:
        landed, _ = split_by_parse_validity(landed, request.spec)
    options = {"with_withdrawn": request.with_withdrawn}
    return repair_gaps(landed, silver, request.run_id, request.spec, **options)


def _reconcile(spark: SparkSession, request: TaskRequest) -> Commit:
    """Reconcile gold with silver, restoring totals that were overwritten by null sums."""
    silver, gold = _open_silver_and_gold(spark, request)
    mismatched_df = gold_repair.find_mismatched_totals(
        gold_repair.get_applied_silver_rows(silver, gold), gold
    )
    return gold_repair.restore_totals(mismatched_df, gold, request.run_id)


def _reprocess(spark: SparkSession, request: TaskRequest) -> Commit:
    """Recompute gold from silver for --first_day through --last_day."""
    silver, gold = _open_silver_and_gold(spark, request)
    applied_df = gold_repair.get_applied_silver_rows(silver, gold)
    return gold_repair.reprocess_date_range(
        applied_df, gold, request.first_day, request.last_day, request.run_id
    )


def _withdraw_run(spark: SparkSession, request: TaskRequest) -> Commit:
    """Roll back the run --run_id in silver and gold."""
    silver, gold = _open_silver_and_gold(spark, request)
    return gold_repair.roll_back_run(
        silver, gold, request.run_id, skip_nulls=request.skip_nulls
    )


def _release_quarantined_rows(spark: SparkSession, request: TaskRequest) -> Commit:
    """Repair silver's quarantined rows and add those that now parse to silver and gold."""
    silver, gold = _open_silver_and_gold(spark, request)
    quarantine = open_quarantine(
        spark, get_companion_target(request.source_path, "quarantine")
    )
    return release(quarantine, silver, gold, request.run_id)


def _erase(spark: SparkSession, request: TaskRequest) -> ErasureReport:
    """Erase the source ids from --bronze_path, --silver_table and gold, and block re-ingestion."""
    bronze = open_bronze(spark, request.bronze_path, request.spec)
    silver = open_silver(spark, request.silver_table)
    gold = open_gold(spark, request.target_path, request.spec)
    return erase(
        request.read(spark), bronze, silver, gold, skip_nulls=request.skip_nulls
    )


def _open_silver_and_gold(
    spark: SparkSession, request: TaskRequest
) -> tuple[RunTable, GoldTable]:
    silver = open_silver(spark, request.source_path)
    return silver, open_gold(spark, request.target_path, request.spec)


MAINTENANCE_TASKS: dict[str, Task] = {
    "compact": _compact,
    "refile": _repair_partitions,
    "dedupe": _dedupe,
    "recluster": _recluster,
}
REPAIR_TASKS: dict[str, Task] = {
    "gaps": _backfill_gaps,
    "reconcile": _reconcile,
    "reprocess": _reprocess,
    "withdraw": _withdraw_run,
    "release": _release_quarantined_rows,
    "erase": _erase,
}
