"""Streaming tasks that use a directory as a file source.

Each resumes from --checkpoint, processes available data and stops, or keeps running with --every.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tierflow.runtime.session import overridden
from tierflow.storage.stores import get_companion_target
from tierflow.streaming import deliveries, layers, monitors
from tierflow.streaming.running import run_stream, read_file_stream
from tierflow.tasks.request import TaskRequest, Task

WriterFactory = Callable[[DataFrame, TaskRequest], DataStreamWriter]


def _make_streaming_task(
    writer_factory: WriterFactory, spark_conf: Mapping[str, str] | None = None
) -> Task:
    """Build a task that streams the source into a writer, with the schema fixed at startup."""

    @wraps(writer_factory)
    def task(spark: SparkSession, request: TaskRequest) -> None:
        request.require("source_path", "target_path", "run_id", "checkpoint")
        schema = request.read(spark).schema
        stream_df = read_file_stream(
            spark, request.source_path, schema, request.files_per_batch
        )
        with overridden(spark, spark_conf or {}):
            run_stream(
                writer_factory(stream_df, request), request.checkpoint, request.every
            )

    return task


def _build_ingest_writer(
    responses: DataFrame, request: TaskRequest
) -> DataStreamWriter:
    """Ingest stored HTTP responses into bronze, keeping the first record per id."""
    locations = (
        request.target_path,
        get_companion_target(request.target_path, "quarantine"),
    )
    return layers.ingest_job(responses, *locations, request.spec, request.key_index)


def _build_curate_writer(landed: DataFrame, request: TaskRequest) -> DataStreamWriter:
    """Curate bronze files into silver as they arrive, so late loads are not missed."""
    return layers.curate_job(landed, request.target_path, request.spec, request.run_id)


def _build_gold_writer(landed: DataFrame, request: TaskRequest) -> DataStreamWriter:
    """Incrementally maintain a gold table that matches a full recompute from bronze."""
    return layers.gold_job(landed, request.target_path, request.spec, request.run_id)


def _build_region_windows_writer(
    landed: DataFrame, request: TaskRequest
) -> DataStreamWriter:
    """Aggregate bronze records and injuries per region over sliding 24-hour windows."""
    return monitors.region_windows_job(landed, request.target_path, request.run_id)


def _build_street_slots_writer(
    landed: DataFrame, request: TaskRequest
) -> DataStreamWriter:
    """Keep bronze's totals per street and hour, which `report episodes` reads."""
    return monitors.street_slots_job(landed, request.target_path)


def _build_record_state_writer(
    sent: DataFrame, request: TaskRequest
) -> DataStreamWriter:
    """Publish the first and current values of each delivered record."""
    return deliveries.record_state_job(sent, request.target_path)


def _build_lateness_writer(sent: DataFrame, request: TaskRequest) -> DataStreamWriter:
    """Count deliveries per crash day and route late arrivals to a companion table."""
    late_table = get_companion_target(request.target_path, "diverted")
    return deliveries.lateness_job(sent, request.target_path, late_table)


STREAM_TASKS: dict[str, Task] = {
    "ingest": _make_streaming_task(_build_ingest_writer),
    "curate": _make_streaming_task(_build_curate_writer),
    "gold": _make_streaming_task(_build_gold_writer),
    "windows": _make_streaming_task(_build_region_windows_writer),
    "streets": _make_streaming_task(_build_street_slots_writer),
    "states": _make_streaming_task(
        _build_record_state_writer, deliveries.ROCKSDB_STATE_STORE_CONF
    ),
    "lateness": _make_streaming_task(_build_lateness_writer),
}
