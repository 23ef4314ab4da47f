"""End-to-end job runs over recorded history. Each builds its own tables in scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, substring_index, when

from tierflow.functions.basics import zero_if_null, total
from tierflow.operators.changes import CHANGE_TYPE, INSERT
from tierflow.operators.columns import (
    conform_to_schema,
    move_columns_to_front,
    add_audit_columns,
)
from tierflow.operators.incremental import (
    get_watermark,
    find_new_records,
    subtract_rows,
)
from tierflow.operators.joins import lookup_join
from tierflow.plans.blocks import merge_run_into_block_summary, open_block_summary
from tierflow.plans.bronze import (
    land,
    ingest_complete_pulls,
    to_bronze_format,
    open_bronze,
)
from tierflow.plans.gold import open_gold, summarize_by_feed_calendar
from tierflow.plans.monthly import sync_from_gold, open_monthly
from tierflow.plans.refresh import refresh
from tierflow.plans.replay import (
    backfill_gold,
    replay_curation,
    replay_gold,
    replay_refresh,
    restore_bronze,
)
from tierflow.plans.silver import (
    SILVER_KEYS,
    curate,
    parse_bronze_rows,
    with_clustering_keys,
    with_values,
)
from tierflow.runtime.frames import collect_distinct_timestamps, create_small_df
from tierflow.runtime.scratch import Workspace, materialize
from tierflow.sources.archive import CUTOVER, TWO_RUN_SCHEDULE, Archive
from tierflow.sources.records import parse_records
from tierflow.spec import (
    INGEST_DATE,
    INJURY_FIELDS,
    RECORD_ID,
    REGION,
    RUN_ID,
    TRAFFIC_SPEC,
)
from tierflow.storage.catalog import register_external_table
from tierflow.storage.clustered import read_with_file_numbers, write_clustered
from tierflow.storage.layout import Layout
from tierflow.storage.stores import CatalogTable
from tierflow.storage.tracked import COMMIT_ID
from tierflow.tasks.registry import run_task
from tierflow.tasks.request import TaskRequest
from tierflow.times import MICROSECOND, now, utc

GOLD_AS_OF_TIME = utc("2024-06-01")
REPLICA_LAST_SYNCED_AT = utc("2023-07-01")
CLUSTERED_FILES = 16

PARTITION = (TRAFFIC_SPEC.year, TRAFFIC_SPEC.month)
LANDING_SCHEMA = (
    "crash_record_id string, ingest_date timestamp, crash_year int, crash_month int"
)


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded pulls into a copy of the existing bronze data and read back the new rows."""
    archive = Archive(spark, data_dir)
    existing_df = archive.bronze()
    bronze = restore_bronze(existing_df)
    request = TaskRequest(
        "load", "ingest", archive.path("feed_responses"), bronze.target
    )
    matches_pull_time = col(INGEST_DATE).isin(
        [report.ingested_at for report in run_task(spark, request)]
    )
    output_columns = (
        *TRAFFIC_SPEC.times,
        *TRAFFIC_SPEC.categories,
        "injuries_total",
        "injuries_fatal",
        "num_units",
    )
    fields_ddl = ", ".join(
        f"{name} string" for name in (*output_columns, REGION, "work_zone", "location")
    )
    stored_df = bronze.read_as(f"{LANDING_SCHEMA}, {fields_ddl}").filter(
        matches_pull_time
    )
    baseline_df = conform_to_schema(
        existing_df.filter(matches_pull_time), stored_df.schema
    )
    return stored_df if baseline_df.isEmpty() else subtract_rows(stored_df, baseline_df)


def anti_join_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by returning the delivered records not yet in bronze, in bronze format."""
    archive = Archive(spark, data_dir)
    new_df = find_new_records(archive.deliveries(), archive.bronze(), RECORD_ID)
    return to_bronze_format(new_df).select(
        "delivery_id", "pulled_at", RECORD_ID, "crash_year", "location"
    )


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an external table's row counts per partition, before and after an append to its path."""
    bronze_df = Archive(spark, data_dir).bronze()
    workspace = Workspace(spark)
    bronze = open_bronze(spark, workspace.folder("bronze"))
    table_name = workspace.table("bronze")
    is_before_cutover = col(INGEST_DATE) < CUTOVER

    def load_and_count(df: DataFrame) -> DataFrame:
        bronze.append(df)
        table_df = register_external_table(
            spark, table_name, bronze.target, bronze.layout, bronze_df.schema
        )
        return table_df.groupBy(*PARTITION).agg(
            count("*").alias("rows_now"), F.max(INGEST_DATE).alias("latest_ingest_date")
        )

    initial_counts_df = load_and_count(bronze_df.filter(is_before_cutover))
    initial_counts_df = materialize(
        initial_counts_df.select(*PARTITION, col("rows_now").alias("rows_then"))
    )
    return lookup_join(
        load_and_count(bronze_df.filter(~is_before_cutover)),
        initial_counts_df,
        PARTITION,
    ).select(
        *PARTITION,
        zero_if_null("rows_then").alias("rows_at_registration"),
        "rows_now",
        "latest_ingest_date",
    )


def curate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after two runs, the first limited to rows ingested before the cutover."""
    silver_df = replay_curation(Archive(spark, data_dir), TWO_RUN_SCHEDULE).read()
    return silver_df.select(
        *SILVER_KEYS,
        RECORD_ID,
        *(
            name
            for raw, timestamp in TRAFFIC_SPEC.times.items()
            for name in (timestamp, raw)
        ),
        *TRAFFIC_SPEC.calendar,
        "crash_hour",
        *TRAFFIC_SPEC.categories,
        *INJURY_FIELDS,
        "num_units",
        "posted_speed_limit",
        *TRAFFIC_SPEC.numbers,
        col("location.type").alias("location_type"),
        get("location.coordinates", 0).alias("location_x"),
        get("location.coordinates", 1).alias("location_y"),
        REGION,
        "street_name",
    )


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver to files with disjoint key ranges and return each row with its file number."""
    df = move_columns_to_front(
        with_clustering_keys(
            TWO_RUN_SCHEDULE.assign(Archive(spark, data_dir).bronze())
        ),
        SILVER_KEYS,
    )
    silver = CatalogTable(
        spark, Workspace(spark).table("silver"), Layout(cluster_by=SILVER_KEYS)
    )
    write_clustered(df, silver, CLUSTERED_FILES, convert=with_values)
    return read_with_file_numbers(silver).select(*SILVER_KEYS, RECORD_ID, "file_no")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the records, fatalities and injuries in all of bronze by day, report type and crash type."""
    return add_audit_columns(
        summarize_by_feed_calendar(
            parse_bronze_rows(Archive(spark, data_dir).bronze())
        ),
        run_id="full",
    )


def present_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after an initial load from the silver table and one incremental merge."""
    _, gold = replay_refresh(Archive(spark, data_dir), TWO_RUN_SCHEDULE)
    return gold.read()


def publish_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column metadata for silver and gold, queried by table name in SQL after two runs."""
    tables = replay_refresh(Archive(spark, data_dir), TWO_RUN_SCHEDULE)
    columns = []
    for layer, table in zip(("silver", "gold"), tables, strict=True):
        df = spark.sql(f"SELECT * FROM {table.store.name}")
        row_count = df.count()
        for position, field in enumerate(df.schema, start=1):
            columns.append(
                (layer, field.name, position, field.dataType.simpleString(), row_count)
            )
    schema = "layer string, column_name string, position int, data_type string, table_rows bigint"
    outer_type = substring_index("data_type", "<", 1)
    return create_small_df(spark, columns, schema).withColumn("data_type", outer_type)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after the refresh job has processed every recorded run."""
    archive = Archive(spark, data_dir)
    _, gold = replay_refresh(archive, archive.schedule())
    return gold.read().drop(*TRAFFIC_SPEC.calendar)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold metrics after each recorded run, with failed runs stopping before the gold merge.

    Each successful run catches up on the failed runs and is then rerun, which is a no-op.
    """
    archive = Archive(spark, data_dir)
    workspace = Workspace(spark)
    bronze, silver, gold = archive.path("crash_bronze"), *map(
        workspace.table, ("silver", "gold")
    )
    run_results = []
    for run in archive.schedule():
        silver_report = curate(spark, bronze, silver, run.run_id, until=run.started_at)
        for _ in range(2 if run.presented else 0):
            refresh(spark, bronze, silver, gold, run.run_id, until=run.started_at)
        gold_counts = (
            open_gold(spark, gold)
            .read()
            .agg(count("*"), total(TRAFFIC_SPEC.count))
            .first()
        )
        run_results.append((silver_report, gold_counts))

    commits = open_gold(spark, gold).history()
    applied_by = {commit.commit_id: commit.applied_by for commit in commits}
    return create_small_df(
        spark,
        [
            (run.run_id, run.kept_rows, applied_by.get(run.run_id), *gold_counts)
            for run, gold_counts in run_results
        ],
        "run_id string, curated_rows bigint, applied_by string, "
        "gold_rows bigint, gold_records bigint",
    )


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from scratch by running the ingest, curate and present tasks per recorded pull."""
    archive = Archive(spark, data_dir)
    workspace = Workspace(spark)
    feed = archive.path("feed_responses")
    bronze = workspace.folder("bronze")
    silver = workspace.table("silver")
    gold = workspace.table("gold")
    for run_number, pulled_at in enumerate(
        collect_distinct_timestamps(archive.responses(), "pulled_at"), start=1
    ):
        (report,) = run_task(
            spark, TaskRequest("load", "ingest", feed, bronze, pulled_at=pulled_at)
        )
        if report.new_rows:
            run_task(
                spark,
                TaskRequest(
                    "refresh", "curate", bronze, silver, run_id=f"r{run_number}"
                ),
            )
            run_task(
                spark,
                TaskRequest(
                    "refresh", "present", silver, gold, run_id=f"r{run_number}"
                ),
            )
    return open_gold(spark, gold).read().drop(*TRAFFIC_SPEC.calendar)


def change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold's change feed per recorded run: inserts, and update preimages and postimages."""
    archive = Archive(spark, data_dir)
    changes_df = replay_gold(archive.bronze(), archive.schedule()).changes()
    return changes_df.select(
        col(COMMIT_ID).alias(RUN_ID), "id", CHANGE_TYPE, *TRAFFIC_SPEC.measures
    )


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of silver rows merged and gold rows changed by each recorded run."""
    archive = Archive(spark, data_dir)
    gold = replay_gold(archive.bronze(), archive.schedule())
    metric_columns = ("num_inserted_rows", "num_updated_rows", "num_affected_rows")
    history_df = gold.read_history().withColumnRenamed(COMMIT_ID, RUN_ID)
    run_counts_df = (
        gold.summaries.read()
        .groupBy(RUN_ID)
        .agg(F.sum(TRAFFIC_SPEC.count).alias("rows"))
    )
    silver_rows = zero_if_null("rows").alias("silver_rows")
    return lookup_join(history_df, run_counts_df, [RUN_ID]).select(
        RUN_ID, silver_rows, *metric_columns
    )


def gold_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all runs, then use time travel to return gold as published at `GOLD_AS_OF_TIME`."""
    archive = Archive(spark, data_dir)
    gold = replay_gold(archive.bronze(), archive.schedule())
    snapshot_df = gold.as_of(gold.version_at(GOLD_AS_OF_TIME))
    return snapshot_df.select(*TRAFFIC_SPEC.group, *TRAFFIC_SPEC.measures, RUN_ID)


def gold_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one net change per gold row for a downstream replica that is several runs behind."""
    archive = Archive(spark, data_dir)
    gold = replay_gold(archive.bronze(), archive.schedule())
    return gold.net_changes_since(
        gold.version_at(REPLICA_LAST_SYNCED_AT - MICROSECOND)
    ).select(
        *(f"after.{name}" for name in TRAFFIC_SPEC.group),
        CHANGE_TYPE,
        col("commits").alias("runs"),
        col("before.crash_records").alias("records_before"),
        col("after.crash_records").alias("records_after"),
        col("before.injuries").alias("injuries_before"),
        col("after.injuries").alias("injuries_after"),
    )


def monthly_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly table by applying gold's change feed after each recorded run."""
    archive = Archive(spark, data_dir)
    workspace = Workspace(spark)
    gold = open_gold(spark, workspace.table("gold"))
    monthly = open_monthly(spark, workspace.table("monthly"))
    for _ in backfill_gold(archive.bronze(), archive.schedule(), gold):
        sync_from_gold(gold, monthly)
    return monthly.read()


def additive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly block summary after two runs, with the second run's merge action per row."""
    bronze_df = Archive(spark, data_dir).bronze()
    summary = open_block_summary(spark, Workspace(spark).table("block_months"))
    merge_run_into_block_summary(
        parse_bronze_rows(bronze_df.filter(col(INGEST_DATE) < CUTOVER)), summary, "r1"
    )
    merge_run_into_block_summary(
        parse_bronze_rows(bronze_df.filter(col(INGEST_DATE) >= CUTOVER)), summary, "r2"
    )

    join_keys = summary.shape.keys
    inserts_df = summary.changes_of("r2").filter(col(CHANGE_TYPE) == INSERT)
    action = (
        when(col(RUN_ID) != "r2", "kept")
        .when(col(CHANGE_TYPE) == INSERT, "inserted")
        .otherwise("updated")
    )
    joined_df = lookup_join(
        summary.read(), inserts_df.select(*join_keys, CHANGE_TYPE), join_keys
    )
    return joined_df.select(*summary.columns, action.alias("action"))
