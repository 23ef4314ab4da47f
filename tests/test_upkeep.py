"""Tests that compaction, partition repair, deduplication and reclustering lose no rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    to_multiset,
    list_data_files,
    day,
    create_df,
    record,
    stopping_at,
)
from tierflow.errors import RowCountMismatchError, RunStateError
from tierflow.maintenance.compaction import compact, get_partition_sizes
from tierflow.maintenance.reclustering import recluster
from tierflow.maintenance.refiling import relocate_misplaced_rows
from tierflow.plans.bronze import to_bronze_format, open_bronze
from tierflow.plans.silver import open_silver
from tierflow.storage.layout import Layout
from tierflow.storage.ledger import Ledger
from tierflow.storage.rewrite import rewrite_partitions
from tierflow.storage.runs import with_key_range
from tierflow.storage.stores import ParquetStore, open_store
from tierflow.tasks.registry import run_task
from tierflow.tasks.request import TaskRequest


@pytest.fixture
def bronze(spark, tmp_path):
    """Bronze store with three March files, one December file and two one-file invalid partitions."""
    store = open_bronze(spark, str(tmp_path / "bronze"))
    misplaced_records = [record("m", crash_month="13"), record("n", crash_month=None)]
    batches = [
        [record("a"), record("a"), record(None), record("old", "2023-12-31")],
        [record("a", hurt=0), record(None), *misplaced_records],
        [record("b"), record("b", report=None), record(""), record("")],
    ]
    for ingest_day, records in enumerate(batches, start=1):
        batch_df = to_bronze_format(create_df(spark, records))
        store.append(batch_df.withColumn("ingest_date", lit(day(ingest_day))))
    return store


def list_december_files(bronze):
    return {
        path
        for path in list_data_files(bronze.target)
        if "crash_month=12" in path.parts
    }


def test_compaction_leaves_one_file_per_small_partition(spark, bronze):
    original_rows = to_multiset(bronze.read())
    december_files = list_december_files(bronze)
    run_task(spark, TaskRequest("tidy", "compact", target_path=bronze.target))
    assert to_multiset(get_partition_sizes(bronze), "files") == {1: 4}
    assert (to_multiset(bronze.read()), list_december_files(bronze)) == (
        original_rows,
        december_files,
    )


def test_compaction_of_empty_store_is_noop(spark, tmp_path):
    store = ParquetStore(
        spark, str(tmp_path), Layout({"part": "int"}), "id bigint, part int"
    )
    assert compact(store).isEmpty()


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path), Layout({"part": "int"}))
    store.append(spark.range(0, 9000, 1, 9).withColumn("part", lit(1)), shuffle=False)
    compact(
        store, target_file_bytes=get_partition_sizes(store).first()["bytes"] // 3 + 1
    )
    assert to_multiset(get_partition_sizes(store), "files", "rows") == {(3, 9000): 1}


@pytest.mark.parametrize("moment", ["begin", "finish"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(bronze, moment):
    original_rows = to_multiset(bronze.read())
    with stopping_at(Ledger, moment):
        compact(bronze)
    assert to_multiset(bronze.read()) == original_rows
    if moment == "finish":
        # Worst case: the job failed after deleting the partition but before replacing it.
        bronze.clear([(2024, 3)])
    compact(bronze)
    assert to_multiset(bronze.read()) == original_rows


def test_rewrite_preserves_original_files_on_row_count_mismatch(bronze):
    original_files = list_data_files(bronze.target)
    with pytest.raises(RowCountMismatchError):
        rewrite_partitions(
            bronze, [(2024, 3)], bronze.read().filter("crash_record_id = 'a'"), 9
        )
    assert list_data_files(bronze.target) == original_files


def test_relocation_rewrites_only_affected_partitions(bronze):
    original_rows = to_multiset(bronze.read().drop("crash_month"))
    december_files = list_december_files(bronze)
    assert to_multiset(relocate_misplaced_rows(bronze), "from_month", "to_month") == {
        (13, 3): 1,
        (None, 3): 1,
    }
    assert to_multiset(bronze.read(), "crash_month") == {3: 11, 12: 1}
    assert (
        to_multiset(bronze.read().drop("crash_month")),
        list_december_files(bronze),
    ) == (original_rows, december_files)
    assert relocate_misplaced_rows(bronze).isEmpty()


def test_deduplication_splits_rows_between_target_and_quarantine(
    spark, bronze, tmp_path
):
    first_target = str(tmp_path / "once")
    second_target = str(tmp_path / "twice")
    run_task(spark, TaskRequest("tidy", "dedupe", bronze.target, first_target))
    run_task(spark, TaskRequest("tidy", "dedupe", first_target, second_target))
    deduplicated_df = open_bronze(spark, first_target).read()
    duplicates_df = spark.read.parquet(f"{first_target}_quarantine")

    assert to_multiset(deduplicated_df) + to_multiset(duplicates_df) == to_multiset(
        bronze.read()
    )
    assert set(
        to_multiset(duplicates_df, "crash_record_id", "report_type", "injuries_total")
    ) == {
        ("a", "SCENE", "1"),
        ("a", "SCENE", "0"),
        ("b", None, "1"),
    }
    assert to_multiset(open_bronze(spark, second_target).read()) == to_multiset(
        deduplicated_df
    )
    with pytest.raises(RunStateError):
        run_task(spark, TaskRequest("tidy", "dedupe", bronze.target, first_target))


def test_reclustering_rewrites_only_overlapping_partitions(spark, place):
    store = open_store(spark, place("clustered"), Layout({"part": "string"}, ("key",)))
    ids_df = spark.range(0, 400, 1, 4)
    for partition, key_expr in {
        "tidy": "id",
        "one key": "0L",
        "tangled": "pmod(id, 100)",
    }.items():
        store.append(
            ids_df.selectExpr("id", f"{key_expr} AS key", f"'{partition}' AS part"),
            shuffle=False,
        )
    original_rows = to_multiset(store.read())
    clustered_files = {
        path
        for path in list_data_files(store.location())
        if "part=tangled" not in path.parts
    }

    assert set(
        to_multiset(
            recluster(store), "part", "depth_before", "rewritten", "depth_after"
        )
    ) == {
        ("tidy", 1, False, 1),
        ("one key", 1, False, 1),
        ("tangled", 4, True, 1),
    }
    assert to_multiset(store.read()) == original_rows
    assert clustered_files < list_data_files(store.location())


def test_reclustering_skips_already_clustered_key_ranges_within_run(spark, place):
    silver = open_silver(spark, place("silver"))
    for ingest_date, key_expr in {
        "2024-01-01": "id",
        "2024-04-01": "pmod(id, 100)",
    }.items():
        columns = (
            f"TIMESTAMP '{ingest_date}' AS ingest_date",
            f"lpad({key_expr}, 3, '0') AS group_id",
        )
        rows = spark.range(0, 400, 1, 4).selectExpr("'r1' AS run_id", *columns)
        silver.store.append(with_key_range(rows), shuffle=False)
    original_files = list_data_files(silver.store.location())
    rows = to_multiset(silver.read())
    recluster(silver.store)
    unchanged_files = original_files & list_data_files(silver.store.location())
    assert [path.parent.name for path in unchanged_files] == ["key_range=20241"] * 4
    assert to_multiset(silver.read()) == rows
