"""Tests for the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, reverse, sha1, spark_partition_id

from tests.builders import (
    FIRST_BATCH,
    SECOND_BATCH,
    to_multiset,
    list_data_files,
    day,
    create_df,
)
from tierflow.geo import queries as geo
from tierflow.operators import incremental
from tierflow.operators.clustering import repartition_by_salted_range
from tierflow.operators.incremental import (
    MAX_BROADCAST_BYTES,
    MAX_FILTERED_KEYS,
    filter_after_watermark,
    prune_input_files,
    find_new_records,
    prefilter_with_bloom_filter,
)
from tierflow.operators.joins import lookup_join
from tierflow.plans import queries as jobs
from tierflow.plans.bronze import bronze_layout, land, open_bronze
from tierflow.plans.silver import curate, open_silver, parse_bronze_rows
from tierflow.quality import queries as quality
from tierflow.reports import queries as reports
from tierflow.runtime.scratch import materialize_partitioned
from tierflow.runtime.session import SHUFFLE_PARTITIONS, configure, overridden
from tierflow.storage.layout import Layout
from tierflow.storage.stores import ParquetStore

# Make Spark treat a few megabytes as too large for a single task or a broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}
NUM_ROWS = 120_000


def get_physical_plan(df) -> str:
    """Return the physical plan, or the final adaptive plan if the DataFrame has been collected."""
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return (
            df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        )


def max_partition_fraction(df) -> float:
    return (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        / NUM_ROWS
    )


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which one third of the rows share a key."""
    with overridden(spark, LARGE_SCALE_CONF):
        key_expr = "if(pmod(id, 3) = 0, 0, id)"
        range_df = spark.range(0, NUM_ROWS, 1, 16)
        yield range_df.selectExpr(f"string({key_expr}) AS key", "sha1(hex(id)) AS load")


def test_watermark_filter_is_pushed_down_and_run_filter_prunes_partitions(
    spark, workspace
):
    bronze = open_bronze(spark, workspace.folder("bronze"))
    silver = workspace.table("silver")
    land(create_df(spark, FIRST_BATCH), bronze, day(1))
    curate(spark, bronze.target, silver, "r1")
    assert "GreaterThan(ingest_date" in get_physical_plan(
        parse_bronze_rows(filter_after_watermark(bronze.read(), day(1)))
    )
    assert re.search(
        r"PartitionFilters: \[.*= r1",
        get_physical_plan(open_silver(spark, silver).rows_of("r1")),
    )


def test_file_pruning_skips_older_files(spark, tmp_path):
    bronze = open_bronze(spark, str(tmp_path / "with space"))
    land(create_df(spark, FIRST_BATCH), bronze, day(1))
    old_files = list_data_files(bronze.target)
    land(create_df(spark, SECOND_BATCH), bronze, day(2))
    for path in list_data_files(bronze.target) - old_files:
        path.rename(path.with_name(f"it's 100% é {path.name}"))
    new_df, empty_df = (
        prune_input_files(filter_after_watermark(bronze.read(), day(n))) for n in (1, 2)
    )
    for path in old_files:
        # Corrupt the file so that reading it would fail the test.
        path.write_text("not Parquet")
    assert to_multiset(new_df, "crash_record_id") == dict.fromkeys("efg", 1)
    assert empty_df.isEmpty()


def test_file_pruning_keeps_all_matching_rows_above_file_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_NAMED_FILES", 2)
    spark.range(0, 50, 1, 5).write.parquet(str(tmp_path / "rows"))
    assert (
        prune_input_files(
            spark.read.parquet(str(tmp_path / "rows")).filter("id > 14")
        ).count()
        == 35
    )


@pytest.mark.parametrize(
    ("query", "field"),
    [
        (geo.grid_density, "latitude"),
        (reports.rolling_trend, "crash_date"),
        (reports.late_arrivals, "crash_date"),
    ],
)
def test_filtered_field_is_parsed_once(spark, awkward_dir, query, field):
    assert get_physical_plan(query(spark, awkward_dir)).count(f"RLIKE({field}#") == 1


def test_small_result_is_written_as_one_file(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path), Layout({"run": "string"}))
    counts_df = (
        spark.range(5000).groupBy(lit("r").alias("run"), sha1(F.hex("id"))).count()
    )
    store.append(counts_df, shuffle=False)
    assert len(list_data_files(store.target)) == 1


def test_daily_summary_prunes_columns_and_shuffles_once(spark, awkward_dir):
    plan = get_physical_plan(jobs.daily_summary(spark, awkward_dir))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert not re.search("location|crash_record_id|Python", plan)


@pytest.mark.parametrize(
    "query", [reports.worst_streets_per_region, quality.audit_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_physical_plan(query(spark, awkward_dir))
    )


def test_region_assignment_avoids_shuffle(spark, awkward_dir):
    plan = get_physical_plan(geo.assign_regions(spark, awkward_dir))
    assert not re.search("hashpartitioning|NestedLoop", plan)


def test_batch_is_broadcast_only_within_size_threshold(skewed):
    existing_df = skewed.select(reverse("key").alias("key"))
    assert "Broadcast" in get_physical_plan(
        find_new_records(skewed, existing_df, "key")
    )
    assert "Broadcast" not in get_physical_plan(
        find_new_records(skewed, existing_df, "key", MAX_BROADCAST_BYTES + 1)
    )


def test_bloom_filter_drops_unmatched_keys_before_shuffle(spark, skewed):
    existing_df = spark.range(NUM_ROWS * 3).selectExpr("string(id) AS key")
    filtered_df = prefilter_with_bloom_filter(existing_df, skewed, "key", NUM_ROWS)
    batch_keys_df = skewed.select("key").distinct()
    assert batch_keys_df.join(filtered_df, "key", "left_anti").isEmpty()
    assert filtered_df.count() - batch_keys_df.count() < NUM_ROWS * 3 / 1000
    assert (
        "Exchange" not in get_physical_plan(filtered_df).split("BroadcastExchange")[0]
    )
    assert (
        prefilter_with_bloom_filter(existing_df, skewed, "key", MAX_FILTERED_KEYS + 1)
        is existing_df
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_against_aggregate_uses_skew_join(skewed, how):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], how)
    result_df = joined_df.agg(*map(F.max, joined_df.columns))
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_shuffle_partitions_scale_with_cluster_unless_set_explicitly(
    spark, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1000)
    with overridden(spark, {SHUFFLE_PARTITIONS: "7"}):
        assert configure(spark).conf.get(SHUFFLE_PARTITIONS) == "7"
        spark.conf.unset(SHUFFLE_PARTITIONS)
        assert configure(spark).conf.get(SHUFFLE_PARTITIONS) == "4000"


def test_salted_range_partitioning_splits_hot_key(skewed):
    assert max_partition_fraction(repartition_by_salted_range(skewed, ["key"])) < 0.1


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    month_expr = "int(pmod(bigint(key), 101)) AS crash_month"
    df = skewed.selectExpr("*", "2024 AS crash_year", month_expr)
    bronze_layout().distribute(df).write.parquet(str(tmp_path / "tasks"))
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "tasks"))
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) / NUM_ROWS < 0.1


def test_materialize_partitioned_preserves_edge_case_keys_and_supports_pruning(spark):
    run_ids = ["007", "7", "7", "", None, "a/b=%41"]
    df = create_df(spark, [{"run_id": run_id, "text": run_id} for run_id in run_ids])
    materialized_df = materialize_partitioned(df, "run_id")
    assert to_multiset(materialized_df) == to_multiset(df)
    assert to_multiset(
        run_df := incremental.filter_by_run(materialized_df, "7"), "text"
    ) == {"7": 2}
    assert re.search(r"PartitionFilters: \[[^\]]*run_id", get_physical_plan(run_df))
    assert materialize_partitioned(df.limit(0), "run_id").isEmpty()
