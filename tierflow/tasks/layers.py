"""Tasks that load feed records into bronze, silver, gold and downstream tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tierflow.operators.incremental import filter_after_watermark, prune_input_files
from tierflow.plans.adoption import adopt
from tierflow.plans.blocks import merge_run_into_block_summary, open_block_summary
from tierflow.plans.bronze import (
    LoadReport,
    bronze_layout,
    ingest_feed,
    ingest_recorded_pulls,
    land,
    open_bronze,
)
from tierflow.plans.gold import open_gold, present
from tierflow.plans.monthly import sync_from_gold, open_monthly
from tierflow.plans.refresh import RefreshReport, refresh
from tierflow.plans.silver import curate, open_silver
from tierflow.quality.quarantine import curate_with_quarantine, open_quarantine
from tierflow.records.current import CurrentRecords
from tierflow.records.history import merge_pull_into_history, open_history
from tierflow.sources.feed import Feed, record_pull
from tierflow.sources.pulls import each_pull, records_of
from tierflow.storage.catalog import register_external_table
from tierflow.storage.key_index import KeyIndex
from tierflow.storage.runs import RunReport
from tierflow.storage.stores import get_companion_target
from tierflow.storage.tracked import Commit
from tierflow.tasks.request import TaskRequest, Task
from tierflow.times import now


def _fetch(spark: SparkSession, request: TaskRequest) -> str:
    """Fetch --api_url and append its HTTP responses to a directory so ingestion can be replayed."""
    response_count = record_pull(
        spark, _build_feed(request), request.target_path, request.pulled_at or now()
    )
    return f"{response_count:,} answers"


def _ingest(spark: SparkSession, request: TaskRequest) -> list[LoadReport]:
    """Ingest new records into bronze from --api_url or stored HTTP responses."""
    options = {"pulled_at": request.pulled_at, "index": _open_key_index(spark, request)}
    if not request.api_url:
        locations = (request.source_path, request.target_path)
        return ingest_recorded_pulls(
            spark, *locations, request.spec, strict=request.strict, **options
        )
    return [
        ingest_feed(
            spark, _build_feed(request), request.target_path, request.spec, **options
        )
    ]


def _land_deliveries(spark: SparkSession, request: TaskRequest) -> list[LoadReport]:
    """Load new records from decoded deliveries into bronze, one pull at a time."""
    bronze = open_bronze(spark, request.target_path, request.spec)
    index = _open_key_index(spark, request)
    pulls = each_pull(request.read(spark), only=request.pulled_at)
    return [
        land(records_of(pull), bronze, pulled_at, request.spec, index=index)
        for pulled_at, pull in pulls
    ]


def _build_feed(request: TaskRequest) -> Feed:
    return Feed(request.api_url, request.pages, request.page_size, request.connections)


def _open_key_index(spark: SparkSession, request: TaskRequest) -> KeyIndex | None:
    return (
        KeyIndex(spark, request.key_index, request.spec.key)
        if request.key_index
        else None
    )


def _register_bronze_table(spark: SparkSession, request: TaskRequest) -> None:
    """Register the bronze directory as an external table, or refresh the existing table."""
    register_external_table(
        spark, request.target_path, request.source_path, bronze_layout(request.spec)
    )


def _curate(spark: SparkSession, request: TaskRequest) -> RunReport:
    """Cast new bronze rows to typed columns and append them to silver."""
    locations = (request.source_path, request.target_path)
    options = {"until": request.until, "strict": request.strict}
    return curate(spark, *locations, request.run_id, request.spec, **options)


def _validate(spark: SparkSession, request: TaskRequest) -> None:
    """Curate bronze into silver, quarantining unparseable rows in a companion table."""
    silver = open_silver(spark, request.target_path)
    quarantine = open_quarantine(
        spark, get_companion_target(request.target_path, "quarantine")
    )
    landed = prune_input_files(
        filter_after_watermark(request.read(spark), silver.mark())
    )
    curate_with_quarantine(landed, silver, quarantine, request.run_id, request.spec)


def _apply_run_to_gold(spark: SparkSession, request: TaskRequest) -> Commit:
    """Merge one silver run into gold."""
    locations = (request.source_path, request.target_path)
    return present(
        spark, *locations, request.run_id, request.spec, skip_nulls=request.skip_nulls
    )


def _refresh(spark: SparkSession, request: TaskRequest) -> RefreshReport:
    """Curate bronze into --silver_table, then merge all unapplied runs into gold."""
    locations = (request.source_path, request.silver_table, request.target_path)
    options = {
        "until": request.until,
        "strict": request.strict,
        "skip_nulls": request.skip_nulls,
    }
    return refresh(spark, *locations, request.run_id, request.spec, **options)


def _adopt_tables(spark: SparkSession, request: TaskRequest) -> RefreshReport:
    """Adopt a --silver_table and a gold table created by another tool, and refresh them."""
    locations = (request.source_path, request.silver_table, request.target_path)
    return adopt(spark, *locations, request.run_id, request.spec)


def _blocks(spark: SparkSession, request: TaskRequest) -> Commit:
    """Merge one silver run into the summary per street block and month."""
    run_df = open_silver(spark, request.source_path).finished_rows(request.run_id)
    return merge_run_into_block_summary(
        run_df, open_block_summary(spark, request.target_path), request.run_id
    )


def _refresh_monthly(spark: SparkSession, request: TaskRequest) -> list[Commit]:
    """Apply gold's new row changes to the monthly table."""
    gold = open_gold(spark, request.source_path)
    return sync_from_gold(gold, open_monthly(spark, request.target_path))


def _upsert(spark: SparkSession, request: TaskRequest) -> None:
    """Upsert deliveries into the current records, bootstrapping from --bronze_path if given."""
    request.require("target_path")
    deliveries_df = request.read(spark)
    current_records = CurrentRecords(spark, request.target_path, request.id_buckets)
    if request.bronze_path:
        current_records.start_from(request.read(spark, "bronze_path"))
    for pulled_at, pull in each_pull(deliveries_df, only=request.pulled_at):
        current_records.apply_pull(pull, pulled_at)


def _update_record_history(spark: SparkSession, request: TaskRequest) -> list[Commit]:
    """Merge new record versions from deliveries into the history table."""
    history = open_history(spark, request.target_path)
    pulls = each_pull(request.read(spark), only=request.pulled_at)
    return [
        merge_pull_into_history(pull, history, pulled_at) for pulled_at, pull in pulls
    ]


LOAD_TASKS: dict[str, Task] = {
    "fetch": _fetch,
    "ingest": _ingest,
    "land": _land_deliveries,
    "register": _register_bronze_table,
}
REFRESH_TASKS: dict[str, Task] = {
    "curate": _curate,
    "validate": _validate,
    "present": _apply_run_to_gold,
    "all": _refresh,
    "adopt": _adopt_tables,
    "blocks": _blocks,
    "monthly": _refresh_monthly,
}
RECORD_TASKS: dict[str, Task] = {"upsert": _upsert, "history": _update_record_history}
