"""Queries that run individual pipeline steps in isolation against the archived data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tierflow.functions.keys import hash_key
from tierflow.operators.columns import (
    conform_to_schema,
    move_columns_to_front,
    parse_numbers,
    parse_time_columns,
    add_audit_columns,
    stringify,
)
from tierflow.operators.incremental import filter_after_watermark, get_watermark
from tierflow.plans.bronze import land, to_bronze_format, open_bronze
from tierflow.plans.gold import open_gold
from tierflow.plans.refresh import refresh
from tierflow.plans.replay import replay_curation, restore_bronze
from tierflow.plans.silver import (
    SILVER_KEYS,
    curate_rows,
    open_silver,
    parse_bronze_rows,
)
from tierflow.runtime.frames import create_small_df
from tierflow.runtime.scratch import Workspace
from tierflow.sources.archive import CUTOVER, TWO_RUN_SCHEDULE, Archive
from tierflow.sources.pages import explode_records
from tierflow.sources.pulls import each_pull, records_of
from tierflow.sources.records import (
    COMPUTED_PREFIX,
    parse_records,
    normalize_column_names,
)
from tierflow.sources.schedule import Schedule
from tierflow.spec import GROUP_ID, INGEST_DATE, RECORD_ID, REGION, RUN_ID, TRAFFIC_SPEC
from tierflow.times import MICROSECOND


def scan_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing and new row counts per pull, starting without a bronze directory."""
    pulls = each_pull(Archive(spark, data_dir).deliveries())
    bronze = open_bronze(spark, Workspace(spark).folder("bronze"))
    loads = [land(records_of(pull), bronze, pulled_at) for pulled_at, pull in pulls]
    return create_small_df(
        spark,
        [
            (
                load.ingested_at,
                not load.existing_rows,
                load.existing_rows,
                load.new_rows,
            )
            for load in loads
        ],
        "pulled_at timestamp, first_load boolean, existing_rows bigint, new_rows bigint",
    )


def partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze in two appends and count the rows and loads in each partition."""
    bronze_df = Archive(spark, data_dir).bronze()
    bronze = restore_bronze(bronze_df.filter(col(INGEST_DATE) < CUTOVER))
    bronze.append(bronze_df.filter(col(INGEST_DATE) >= CUTOVER))
    return (
        bronze.read_as(bronze_df.schema)
        .groupBy(*bronze.layout.partition_by)
        .agg(
            count("*").alias("stored_rows"), count_distinct(INGEST_DATE).alias("loads")
        )
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's region, with the feed's prefix stripped from the column name."""
    records_df = explode_records(Archive(spark, data_dir).responses(), "pulled_at")
    fields = (RECORD_ID, COMPUTED_PREFIX + REGION)
    return normalize_column_names(parse_records(records_df, fields, keep=["pulled_at"]))


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each delivery's location to the JSON string stored in bronze."""
    deliveries_df = Archive(spark, data_dir).deliveries()
    return stringify(deliveries_df, TRAFFIC_SPEC.points).select(
        "delivery_id", *TRAFFIC_SPEC.points
    )


def derive_partition_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the bronze partition values for each delivery."""
    df = to_bronze_format(Archive(spark, data_dir).deliveries())
    return df.select(
        "delivery_id", TRAFFIC_SPEC.event_time, TRAFFIC_SPEC.year, TRAFFIC_SPEC.month
    )


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze record's ingest timestamp and run ID (null if not yet curated).

    Deliveries are ingested as one load after all archived loads, and every archived run is curated.
    """
    archive = Archive(spark, data_dir)
    silver = open_silver(spark, Workspace(spark).table("silver"))
    existing_df = archive.bronze()
    bronze = restore_bronze(existing_df)
    last_ingested_at = get_watermark(existing_df) or CUTOVER
    land(records_of(archive.deliveries()), bronze, last_ingested_at + MICROSECOND)
    bronze_df = bronze.read_as(existing_df.schema)
    for run in archive.schedule():
        curate_rows(
            bronze_df.filter(col(INGEST_DATE) <= run.started_at), silver, run.run_id
        )
    curated_df = silver.store.read_as(
        "crash_record_id string, ingest_date timestamp, run_id string"
    )
    return curated_df.unionByName(
        conform_to_schema(
            filter_after_watermark(bronze_df, silver.mark()), curated_df.schema
        )
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's crash and notification timestamps; unparseable values become null."""
    df = parse_time_columns(Archive(spark, data_dir).bronze(), TRAFFIC_SPEC.times)
    return df.select(RECORD_ID, *TRAFFIC_SPEC.times.values())


def derive_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the crash and notification dates that replace the raw strings in silver."""
    df = parse_time_columns(Archive(spark, data_dir).bronze(), TRAFFIC_SPEC.times)
    return df.select(RECORD_ID, *TRAFFIC_SPEC.times)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast counts and coordinates to numeric types; unparseable values become null."""
    df = parse_numbers(
        Archive(spark, data_dir).bronze(), TRAFFIC_SPEC.integers, TRAFFIC_SPEC.numbers
    )
    return df.select(RECORD_ID, *TRAFFIC_SPEC.integers, *TRAFFIC_SPEC.numbers)


def group_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct group in bronze with the hash key that identifies it in gold."""
    df = parse_time_columns(Archive(spark, data_dir).bronze(), TRAFFIC_SPEC.times)
    return (
        df.select(*TRAFFIC_SPEC.group)
        .distinct()
        .withColumn(GROUP_ID, hash_key(*TRAFFIC_SPEC.group))
    )


def keys_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview silver in its stored column order, with the location serialized as JSON."""
    df = add_audit_columns(
        parse_bronze_rows(Archive(spark, data_dir).bronze()), run_id="preview"
    )
    return stringify(move_columns_to_front(df, SILVER_KEYS), TRAFFIC_SPEC.points)


def high_watermark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows past silver's watermark after curating all pre-cutover loads."""
    archive = Archive(spark, data_dir)
    watermark = get_watermark(
        replay_curation(archive, Schedule(TWO_RUN_SCHEDULE.runs[:1])).read()
    )
    return filter_after_watermark(archive.bronze(), watermark).select(
        RECORD_ID, INGEST_DATE
    )


def catalog_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver by catalog name; return row count, group count and latest ingest time per run."""
    silver = replay_curation(Archive(spark, data_dir), TWO_RUN_SCHEDULE)
    return (
        spark.table(silver.store.name)
        .groupBy(RUN_ID)
        .agg(
            count("*").alias("stored_rows"),
            count_distinct(GROUP_ID).alias("groups"),
            F.max(INGEST_DATE).alias("latest_ingest_date"),
        )
    )


def run_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key columns from the silver partition written by the second of two runs."""
    silver = replay_curation(Archive(spark, data_dir), TWO_RUN_SCHEDULE)
    return silver.rows_of("r2").select(RUN_ID, INGEST_DATE, GROUP_ID, RECORD_ID)


def create_or_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build path-based gold in two runs, skipping null sums so totals match a full recompute."""
    bronze_path = Archive(spark, data_dir).path("crash_bronze")
    workspace = Workspace(spark)
    silver_path = workspace.folder("silver")
    gold_path = workspace.folder("gold")
    for run in TWO_RUN_SCHEDULE:
        refresh(
            spark,
            bronze_path,
            silver_path,
            gold_path,
            run.run_id,
            until=run.started_at,
            skip_nulls=True,
        )
    return open_gold(spark, gold_path).read().drop(*TRAFFIC_SPEC.calendar)
