"""Streaming jobs that track per-record state and late-arriving rows in a delivery stream."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    to_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tierflow.functions.keys import is_valid_key
from tierflow.functions.record_fields import crash_time, total_injuries
from tierflow.operators.joins import lookup_join
from tierflow.runtime.frames import collect_bounded, create_small_df
from tierflow.spec import RECORD_ID
from tierflow.streaming.sinks import BATCH_NO, open_batch_log, write_batch
from tierflow.times import from_micros

# For jobs that keep one state entry per record, which is too large for the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECORD_STATE_SCHEMA = (
    "crash_record_id string, deliveries bigint, first_seen timestamp, last_seen timestamp, "
    "report_type string, first_injuries int, current_injuries int, worsened boolean"
)
PULL_COUNTS_SCHEMA = (
    "pulled_at timestamp, crash_date date, on_time_rows bigint, late_rows bigint, "
    "latest_event timestamp"
)
ON_TIME = "on_time"
LATE = "late"
LEFT_OUT = "left_out"


def record_state_job(deliveries: DataFrame, table: str) -> DataStreamWriter:
    """Write the state of the records updated in each micro-batch. Use `ROCKSDB_STATE_STORE_CONF`.

    The first and latest deliveries are computed with min and max, so arrival order doesn't matter.
    """
    record_version = struct(
        "pulled_at", "delivery_id", "report_type", total_injuries().alias("injuries")
    )
    first, latest = col("first"), col("latest")
    states_df = (
        deliveries.filter(is_valid_key(RECORD_ID))
        .select(RECORD_ID, record_version.alias("edition"))
        .groupBy(RECORD_ID)
        .agg(
            count("*").alias("deliveries"),
            F.min("edition").alias("first"),
            F.max("edition").alias("latest"),
        )
        .select(
            RECORD_ID,
            "deliveries",
            first.pulled_at.alias("first_seen"),
            latest.pulled_at.alias("last_seen"),
            latest.report_type.alias("report_type"),
            first.injuries.alias("first_injuries"),
            latest.injuries.alias("current_injuries"),
            coalesce(latest.injuries > first.injuries, lit(False)).alias("worsened"),
        )
    )

    def write_state_updates(updates_df: DataFrame, batch_id: int) -> None:
        write_batch(
            updates_df,
            open_batch_log(updates_df.sparkSession, table, RECORD_STATE_SCHEMA),
            batch_id,
        )

    return states_df.writeStream.outputMode("update").foreachBatch(write_state_updates)


def read_record_states(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest state written by `record_state_job` for each record."""
    state_log_df = open_batch_log(spark, table, RECORD_STATE_SCHEMA).read()
    state = struct(*state_log_df.drop(BATCH_NO).columns)
    latest_df = state_log_df.groupBy(RECORD_ID).agg(
        max_by(state, BATCH_NO).alias("state")
    )
    return latest_df.select("state.*")


def lateness_job(
    deliveries: DataFrame,
    counts_table: str,
    side_output_table: str,
    allowed_lateness: timedelta = timedelta(days=14),
) -> DataStreamWriter:
    """Count deliveries per crash date and route late or invalid rows to a side output table.

    A row is late if its crash time is more than `allowed_lateness` before the latest crash time in
    any earlier pull. It is excluded from the counts if its crash time can't be parsed or is after
    its pull time. Spark's built-in watermark would silently drop late rows, so the cutoff is
    derived from the stored counts, which also survive restarts. Pulls must arrive in time order,
    but a micro-batch may contain several pulls or part of one.
    """

    def count_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        status = col("verdict")
        counts_log = open_batch_log(spark, counts_table, PULL_COUNTS_SCHEMA)
        classified_df = _classify_lateness(
            batch_df,
            counts_log.read().filter(col(BATCH_NO) < batch_id),
            allowed_lateness,
        )
        daily_counts_df = (
            classified_df.filter(status != LEFT_OUT)
            .groupBy("pulled_at", to_date("event_time").alias("crash_date"))
            .agg(
                count_if(status == ON_TIME).alias("on_time_rows"),
                count_if(status == LATE).alias("late_rows"),
                F.max("event_time").alias("latest_event"),
            )
        )
        write_batch(
            classified_df.filter(status != ON_TIME),
            open_batch_log(spark, side_output_table),
            batch_id,
        )
        write_batch(daily_counts_df, counts_log, batch_id)

    return deliveries.writeStream.foreachBatch(count_batch)


def _classify_lateness(
    batch_df: DataFrame, prior_counts_df: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    event_time = col("event_time")
    events_df = batch_df.withColumn(
        "event_time", when(crash_time() <= col("pulled_at"), crash_time())
    )
    pulls = (
        events_df.select("pulled_at", event_time)
        .union(prior_counts_df.select("pulled_at", "latest_event"))
        .filter(event_time.isNotNull())
        .groupBy(unix_micros("pulled_at"))
        .agg(unix_micros(F.max(event_time)))
    )
    pulls = sorted(collect_bounded(pulls, "pulls"))
    running_max = accumulate((max_event_time for _, max_event_time in pulls), max)
    cutoffs = [
        (from_micros(pulled_at), from_micros(max_event_time) - allowed_lateness)
        for (pulled_at, _), max_event_time in zip(pulls[1:], running_max)
    ]
    cutoffs = create_small_df(
        batch_df.sparkSession, cutoffs, "pulled_at timestamp, cutoff timestamp"
    )
    is_late = event_time < col("cutoff")
    status = when(event_time.isNull(), LEFT_OUT).when(is_late, LATE).otherwise(ON_TIME)
    return lookup_join(events_df, cutoffs, ["pulled_at"]).withColumn("verdict", status)


def read_lateness_by_day(spark: SparkSession, counts_table: str) -> DataFrame:
    """Return the `lateness_job` counts and the first pull with late rows for each crash date."""
    first_late_pull = F.min(when(col("late_rows") > 0, col("pulled_at")))
    return (
        open_batch_log(spark, counts_table, PULL_COUNTS_SCHEMA)
        .read()
        .groupBy("crash_date")
        .agg(
            F.sum("on_time_rows").alias("on_time_rows"),
            F.sum("late_rows").alias("late_rows"),
            first_late_pull.alias("first_late_pull"),
        )
    )
