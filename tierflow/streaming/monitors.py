"""Event-time streaming aggregations over bronze records. Late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    unix_millis,
    window,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from tierflow.functions.basics import total
from tierflow.functions.record_fields import total_injuries, region, street
from tierflow.operators.placing import filter_valid_timestamps
from tierflow.storage.stores import Store
from tierflow.storage.tracked import TableSpec
from tierflow.streaming.sinks import merge_batch, open_batch_log, write_batch
from tierflow.times import MILLIS_PER_MINUTE

EPISODE_GAP_MILLIS = 60 * MILLIS_PER_MINUTE

REGION_WINDOWS_SPEC = TableSpec(
    schema="region string, window_start timestamp, crash_records bigint, injuries bigint",
    keys=("region", "window_start"),
    period=lambda: year("window_start"),
)
STREET_SLOTS_SCHEMA = (
    "street string, slot bigint, first_time timestamp, last_time timestamp, "
    "crash_records bigint, injuries bigint"
)


def region_windows_job(
    landed: DataFrame, table: str, stream_name: str = "stream"
) -> DataStreamWriter:
    """Aggregate records and injuries per region over 24-hour windows that slide every 6 hours.

    A late row updates all four of its windows. The state has one entry per region and window.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(batch_df, table, REGION_WINDOWS_SPEC, stream_name, batch_id)

    windowed_df = (
        filter_valid_timestamps(landed)
        .select(
            region().alias("region"), "crash_timestamp", total_injuries().alias("hurt")
        )
        .groupBy("region", window("crash_timestamp", "24 hours", "6 hours"))
        .agg(count("*").alias("crash_records"), total("hurt").alias("injuries"))
        .withColumn("window_start", col("window.start"))
    )
    return windowed_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def open_street_slots(spark: SparkSession, table: str) -> Store:
    """Open the output table of `street_slots_job`, partitioned by micro-batch."""
    return open_batch_log(spark, table, STREET_SLOTS_SCHEMA)


def street_slots_job(landed: DataFrame, table: str) -> DataStreamWriter:
    """Write partial aggregates per street and time slot for `street_episodes`.

    A slot is as long as the session gap, so its rows always belong to the same episode. Partial
    aggregates can be merged across batches, so a batch never reads earlier ones. A session window
    would instead shuffle all of a street's rows to one task, and could never evict its state.
    """
    slot = floor(unix_millis("crash_timestamp") / EPISODE_GAP_MILLIS)

    def write_slot_totals(batch_df: DataFrame, batch_id: int) -> None:
        slots = (
            filter_valid_timestamps(batch_df.filter(street().isNotNull()))
            .groupBy(street().alias("street"), slot.alias("slot"))
            .agg(
                F.min("crash_timestamp").alias("first_time"),
                F.max("crash_timestamp").alias("last_time"),
                count("*").alias("crash_records"),
                total(total_injuries()).alias("injuries"),
            )
        )
        write_batch(slots, open_street_slots(batch_df.sparkSession, table), batch_id)

    return landed.writeStream.foreachBatch(write_slot_totals)


def street_episodes(slots: DataFrame) -> DataFrame:
    """Sessionize each street's slots into episodes of two or more records.

    Consecutive records in an episode are at most `EPISODE_GAP_MILLIS` apart. Pre-aggregation limits
    each window partition to one row per time slot, regardless of the street's record count.
    """
    street_window = Window.partitionBy("street").orderBy("slot")
    gap_millis = unix_millis("first_time") - unix_millis(
        lag("last_time").over(street_window)
    )
    sessionized_df = (
        _aggregate_slots(slots, "slot")
        .withColumn("starts_episode", gap_millis > EPISODE_GAP_MILLIS)
        .withColumn("episode", count_if("starts_episode").over(street_window))
    )
    return (
        _aggregate_slots(sessionized_df, "episode")
        .filter(col("crash_records") > 1)
        .drop("episode")
    )


def _aggregate_slots(slots: DataFrame, group_column: str) -> DataFrame:
    return slots.groupBy("street", group_column).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("crash_records").alias("crash_records"),
        F.sum("injuries").alias("injuries"),
    )
