"""Queries that replay historical data through the streaming jobs in batches.

Every job is stopped after each batch and resumed from its checkpoint for the next.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierflow.plans.bronze import open_bronze
from tierflow.plans.gold import open_gold
from tierflow.plans.silver import open_silver
from tierflow.runtime.frames import collect_distinct_timestamps
from tierflow.runtime.scratch import Workspace
from tierflow.sources.archive import Archive
from tierflow.spec import INGEST_DATE, RECORD_ID, REGION, RUN_ID, TRAFFIC_SPEC
from tierflow.storage.tracked import TrackedTable
from tierflow.streaming import deliveries, layers, monitors
from tierflow.streaming.running import replay_batches
from tierflow.times import utc

MIDDLE_BATCH_RANGE = (utc("2023-01-01"), utc("2024-01-01"))


def _build_out_of_order_batches(landed: DataFrame) -> list[DataFrame]:
    """Split bronze into three batches by ingest date, with the earliest loads last."""
    ingest_date, (start, end) = col(INGEST_DATE), MIDDLE_BATCH_RANGE
    predicates = (
        (ingest_date >= start) & (ingest_date < end),
        ingest_date >= end,
        ingest_date < start,
    )
    return [landed.filter(predicate) for predicate in predicates]


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze files into silver, including those with out-of-order ingest dates."""
    landed = Archive(spark, data_dir).bronze()
    silver = Workspace(spark).table("silver")
    replay_batches(
        _build_out_of_order_batches(landed),
        lambda stream: layers.curate_job(stream, silver),
    )
    return open_silver(spark, silver).store.read_as(
        "run_id string, ingest_date timestamp, group_id string, crash_record_id string, "
        "crash_timestamp timestamp, injuries_total int, injuries_fatal int, "
        "latitude double, longitude double"
    )


def stream_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily summary from a stream of bronze records, including all late arrivals."""
    columns = (INGEST_DATE, *TRAFFIC_SPEC.group, *TRAFFIC_SPEC.sums.values())
    landed = Archive(spark, data_dir).bronze().select(*columns)
    gold = Workspace(spark).table("gold")
    replay_batches(
        _build_out_of_order_batches(landed),
        lambda stream: layers.gold_job(stream, gold),
    )
    return open_gold(spark, gold).read().drop(*TRAFFIC_SPEC.calendar, RUN_ID)


def stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records and injuries per region over sliding 24-hour windows of crash time."""
    landed = Archive(spark, data_dir).bronze()
    table = Workspace(spark).table("region_windows")
    batches = _build_out_of_order_batches(
        landed.select(INGEST_DATE, REGION, "crash_date", "injuries_total")
    )
    replay_batches(batches, lambda stream: monitors.region_windows_job(stream, table))
    return TrackedTable(spark, table, monitors.REGION_WINDOWS_SPEC).read()


def stream_street_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records per street with a one-hour gap to find episodes such as pile-ups."""
    landed = Archive(spark, data_dir).bronze()
    table = Workspace(spark).table("street_slots")
    batches = _build_out_of_order_batches(
        landed.select(INGEST_DATE, "street_name", "crash_date", "injuries_total")
    )
    replay_batches(batches, lambda stream: monitors.street_slots_job(stream, table))
    return monitors.street_episodes(monitors.open_street_slots(spark, table).read())


def stream_record_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each record's first and current values across pulls that arrive out of order."""
    columns = (RECORD_ID, "pulled_at", "delivery_id", "report_type", "injuries_total")
    deliveries_df = Archive(spark, data_dir).deliveries()
    table = Workspace(spark).table("record_states")
    pull_times = collect_distinct_timestamps(deliveries_df, "pulled_at")
    batches = (
        deliveries_df.filter(col("pulled_at").isin(pull_times[i::3])).select(*columns)
        for i in (1, 2, 0)
    )
    job = partial(deliveries.record_state_job, table=table)
    replay_batches(batches, job, deliveries.ROCKSDB_STATE_STORE_CONF)
    return deliveries.read_record_states(spark, table)
