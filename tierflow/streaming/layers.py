"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from tierflow.errors import SchemaError
from tierflow.functions.basics import column
from tierflow.functions.calendar import calendar_fields
from tierflow.functions.json_text import extract_fields_as_text
from tierflow.functions.keys import hash_key
from tierflow.operators.columns import (
    conform_to_schema,
    add_audit_columns,
    add_missing_columns,
)
from tierflow.operators.incremental import find_new_records
from tierflow.plans.bronze import (
    BatchSize,
    append_new_records,
    to_bronze_format,
    open_bronze,
)
from tierflow.plans.gold import ID, gold_shape, latest_ingest_date, measures
from tierflow.plans.silver import append_run, open_silver, parse_bronze_rows
from tierflow.runtime.frames import cached
from tierflow.runtime.scratch import materialize, scratch_scope
from tierflow.sources.pages import OK, body_records
from tierflow.sources.records import parse_and_split_oversized
from tierflow.spec import INGEST_DATE, TRAFFIC_SPEC, FeedSpec
from tierflow.storage.key_index import KeyIndex
from tierflow.storage.rewrite import finish_pending_rewrites
from tierflow.storage.stock import take_stock
from tierflow.storage.stores import ParquetStore
from tierflow.streaming.sinks import (
    make_batch_name,
    claimed,
    merge_batch,
    open_batch_log,
    write_batch,
)
from tierflow.times import from_micros

SOURCE_POSITION = "source_position"
_SOURCE_FILE = "_source_file"


def ingest_job(
    responses_df: DataFrame,
    bronze_path: str,
    quarantine_table: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    key_index: str | None = None,
) -> DataStreamWriter:
    """Ingest the first record per key, ordered by `pulled_at`, `response_id` and page position.

    Records are deduplicated against bronze or the `key_index` table, so no streaming state builds
    up and duplicates are caught however late they arrive. Each row stores its `source_position`,
    which identifies it if its key is null. HTTP 200 responses whose body isn't a JSON array are
    quarantined, as are records with too many fields, which are stored in the `body` column.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        index = KeyIndex(spark, key_index, spec.key) if key_index else None
        with (
            scratch_scope(),
            cached(batch_df.withColumn("records", body_records())) as parsed_df,
            cached(_get_first_records(parsed_df, spec.key)) as deduped_df,
        ):
            records_df, oversized_df = parse_and_split_oversized(
                deduped_df, keep=("_stamp", SOURCE_POSITION)
            )
            quarantine_df = parsed_df.filter(
                (col("status") == OK) & col("records").isNull()
            )
            quarantine_df = quarantine_df.drop("records")
            if oversized_df is not None:
                oversized_df = oversized_df.withColumnsRenamed(
                    {"_stamp": "pulled_at", "record": "body"}
                )
                quarantine_df = quarantine_df.unionByName(
                    conform_to_schema(oversized_df, quarantine_df.schema)
                )
            write_batch(
                quarantine_df, open_batch_log(spark, quarantine_table), batch_id
            )
            _land_records(
                records_df, open_bronze(spark, bronze_path, spec), spec, index
            )

    return responses_df.writeStream.foreachBatch(ingest_batch)


def _get_first_records(responses_df: DataFrame, key: str) -> DataFrame:
    dedup_key = coalesce(
        concat(lit("key "), extract_fields_as_text("record", [key])[key]),
        col(SOURCE_POSITION),
    )
    return (
        responses_df.select(
            "pulled_at", "response_id", posexplode("records").alias("place", "record")
        )
        .withColumn(SOURCE_POSITION, concat_ws("/", "response_id", "place"))
        .groupBy(dedup_key)
        .agg(
            F.min(
                struct("pulled_at", "response_id", "place", SOURCE_POSITION, "record")
            ).alias("first")
        )
        .select("first.*")
        .withColumnRenamed("pulled_at", "_stamp")
    )


def _land_records(
    records_df: DataFrame, bronze: ParquetStore, spec: FeedSpec, index: KeyIndex | None
) -> None:
    finish_pending_rewrites(bronze)
    snapshot = take_stock(bronze)
    key_col = column(spec.key)
    incoming_df = to_bronze_format(
        records_df, spec, snapshot.rows.columns if snapshot else ()
    )
    incoming_df = add_missing_columns(
        incoming_df.withColumnRenamed("_stamp", INGEST_DATE), [spec.key]
    )
    min_ingest_date = from_micros(
        incoming_df.agg(unix_micros(F.min(INGEST_DATE))).first()[0]
    )
    if min_ingest_date is None:
        return
    batch_size = BatchSize.of(incoming_df, spec.key)
    if snapshot and snapshot.reaches(min_ingest_date):
        # This batch may be a replay, so deduplicate rows with a null key by source position.
        existing_df = add_missing_columns(snapshot.rows, (spec.key, SOURCE_POSITION))
        null_key_df = existing_df.filter(
            key_col.isNull() & (col(INGEST_DATE) >= min_ingest_date)
        )
        incoming_df = materialize(
            find_new_records(incoming_df, null_key_df, SOURCE_POSITION)
        )
    append_new_records(incoming_df, bronze, snapshot, spec.key, batch_size, index)


def curate_job(
    landed: DataFrame,
    silver_table: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    name: str = "stream",
) -> DataStreamWriter:
    """Append each micro-batch of a bronze file stream to silver as a separate run.

    The checkpoint tracks files rather than timestamps, so a slow load can't fall behind a
    high-water mark. The stream's schema is fixed at startup, so the job fails before processing a
    file with new columns.
    """

    def curate_batch(batch_df: DataFrame, batch_id: int) -> None:
        _reject_new_columns(batch_df)
        silver = open_silver(batch_df.sparkSession, silver_table)
        with claimed(silver.store, name):
            append_run(
                batch_df.drop(_SOURCE_FILE),
                silver,
                make_batch_name(name, batch_id),
                spec,
            )

    with_source_file_df = landed.withColumn(_SOURCE_FILE, col("_metadata.file_path"))
    return with_source_file_df.writeStream.foreachBatch(curate_batch)


def _reject_new_columns(batch_df: DataFrame) -> None:
    # The stream already holds this file list in memory, so it is safe to collect.
    if files := [
        unquote(path) for (path,) in batch_df.select(_SOURCE_FILE).distinct().collect()
    ]:
        file_cols = (
            batch_df.sparkSession.read.option("mergeSchema", True)
            .parquet(*files)
            .columns
        )
        if new_cols := sorted(set(file_cols) - set(batch_df.columns)):
            raise SchemaError(
                f"New files have {', '.join(new_cols)}; restart the stream to widen it"
            )


def gold_job(
    landed: DataFrame,
    gold_table: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    name: str = "stream",
) -> DataStreamWriter:
    """Incrementally update gold to match a full recompute of bronze, including late-arriving rows.

    No watermark is used; the state holds one entry per group rather than per record. Year, month
    and weekday are derived from the event date.
    """
    calendar_cols = dict(
        zip(spec.calendar, calendar_fields(spec.event_time), strict=True)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = make_batch_name(name, batch_id)
        updates_df = batch_df.withColumns({ID: hash_key(*spec.group), **calendar_cols})
        merge_batch(
            add_audit_columns(updates_df, run_id=run_id),
            gold_table,
            gold_shape(spec),
            name,
            batch_id,
        )

    totals_df = (
        parse_bronze_rows(landed, spec)
        .groupBy(*spec.group)
        .agg(*measures(spec), latest_ingest_date())
    )
    return totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
