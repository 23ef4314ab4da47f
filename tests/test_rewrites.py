"""Tests that deleting keys from a store preserves the remaining rows and their file layout."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from tests.builders import to_multiset, day, create_df, record, stopping_at
from tierflow.errors import RunStateError
from tierflow.maintenance.erasure import ErasureReport, erase
from tierflow.operators import incremental
from tierflow.operators.key_sets import KeySet
from tierflow.plans.bronze import land, open_bronze
from tierflow.plans.gold import open_gold, present_run
from tierflow.plans.silver import curate_rows, open_silver
from tierflow.runtime.files import Directory
from tierflow.runtime.session import overridden
from tierflow.storage import rewrite, stores
from tierflow.storage.clustered import FILE_COL, read_with_file_path
from tierflow.storage.layout import Layout
from tierflow.storage.ledger import Ledger
from tierflow.storage.rewrite import (
    finish_pending_rewrites,
    read_consistent,
    rewrite_without_keys,
)
from tierflow.storage.stores import ParquetStore, Store, CatalogTable

PARTITIONED_LAYOUT = Layout({"part": "int"})


def create_range_df(spark, *bounds):
    return spark.range(*bounds).selectExpr(
        "string(id) AS key", "nullif(int(id % 3), 0) AS part"
    )


@pytest.mark.parametrize(
    "stop", [(Store, "replace"), (Ledger, "finish"), (Directory, "move_files")]
)
def test_retained_rows_survive_interruption_at_any_step(spark, tmp_path, stop):
    store = ParquetStore(spark, str(tmp_path / "rows"), PARTITIONED_LAYOUT)
    store.append(create_range_df(spark, 30))
    existing_df = store.read()
    keys = KeySet(create_range_df(spark, 10), "key", existing_df)
    with stopping_at(*stop):
        rewrite_without_keys(store, [(None,), (1,), (2,)], existing_df, keys)
    with pytest.raises(RunStateError):
        read_consistent(store)

    finish_pending_rewrites(store)
    assert to_multiset(read_consistent(store)) == to_multiset(
        create_range_df(spark, 10, 30)
    )


@pytest.mark.parametrize("limit", [incremental.MAX_BROADCAST_BYTES, 500])
def test_erasure_preserves_file_grouping_of_retained_rows(
    spark, workspace, monkeypatch, limit
):
    def group_ids_by_file(store):
        files = (
            read_with_file_path(store)
            .groupBy(FILE_COL)
            .agg(collect_set("crash_record_id"))
            .collect()
        )
        return {frozenset(ids) for _, ids in files}

    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", limit)
    records = [record(str(n), f"2024-03-{1 + n % 28:02}") for n in range(200)]
    bronze = open_bronze(spark, workspace.folder("bronze"))
    silver = open_silver(spark, workspace.table("silver"))
    gold = open_gold(spark, workspace.table("gold"))
    land(create_df(spark, records), bronze, day(1))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        curate_rows(bronze.read(), silver, "r1")
    present_run(silver, gold, "r1")
    original_groups = group_ids_by_file(silver.store)
    erased_ids = set(map(str, range(20)))

    report = erase(create_df(spark, records[:20]), bronze, silver, gold)
    assert (report.bronze_rows, report.silver_rows, report.gold_rows) == (20, 20, 20)
    assert len(original_groups) > 1
    assert group_ids_by_file(silver.store) == {
        ids - erased_ids for ids in original_groups
    }
    assert to_multiset(bronze.read(), "crash_record_id") == dict.fromkeys(
        map(str, range(20, 200)), 1
    )
    assert gold.read().agg(F.sum("crash_records")).first()[0] == 180


def test_erasure_searches_each_layer_once_without_rereading_retained_rows(
    spark, workspace, place
):
    bronze = open_bronze(spark, workspace.folder("bronze"))
    silver = open_silver(spark, place("silver"))
    gold = open_gold(spark, place("gold"))
    land(
        create_df(spark, list(map(record, ["a", "a", "b", "b", "", None]))),
        bronze,
        day(1),
    )
    curate_rows(bronze.read(), silver, "007")
    present_run(silver, gold, "007")
    land(
        create_df(spark, [record("c", "2024-03-06"), record("d", "2024-03-06")]),
        bronze,
        day(2),
    )
    curate_rows(bronze.read(), silver, "waiting")

    to_erase_df = create_df(
        spark, list(map(record, ["a", "a", "c", "unknown", "", None]))
    )
    with (
        patch.object(
            KeySet, "matching", autospec=True, side_effect=KeySet.matching
        ) as matching_spy,
        patch.object(rewrite, "_read_staged", wraps=rewrite._read_staged) as read_spy,
    ):
        assert erase(to_erase_df, bronze, silver, gold) == ErasureReport(3, 3, 1)
    expected_ids = {"b": 2, "d": 1, "": 1, None: 1}
    assert (
        to_multiset(bronze.read(), "crash_record_id")
        == to_multiset(silver.read(), "crash_record_id")
        == expected_ids
    )
    assert to_multiset(gold.read(), "crash_records", "run_id") == {(4, "007"): 1}
    assert matching_spy.call_count == 2
    assert not any(
        call.args[1]["path"].endswith("carried") for call in read_spy.call_args_list
    )


@pytest.mark.parametrize("stop", [(Directory, "move_files"), (stores, "_partition_at")])
def test_table_recovers_non_empty_partitions_after_interrupted_move(
    spark, workspace, stop
):
    store = CatalogTable(
        spark, workspace.table("rows"), Layout({"name": "string", "part": "int"})
    )
    name_col = when(col("key") == "0", "emptied").when(
        col("part") != 2, "it's 10%3A/é=b: c"
    )
    df = create_range_df(spark, 30).withColumn("name", name_col)
    store.append(df)
    existing_df = store.read()
    keys = KeySet(create_range_df(spark, 10), "key", existing_df)
    with stopping_at(*stop):
        rewrite_without_keys(
            store, store.layout.partitions_of(existing_df), existing_df, keys
        )

    finish_pending_rewrites(store)
    assert to_multiset(read_consistent(store)) == to_multiset(df.filter("key >= 10"))
    assert spark.sql(f"SHOW PARTITIONS {store.target}").count() == 3


@pytest.mark.parametrize("kind", ["external", "bucketed", "orc"])
def test_rewrite_uses_table_writer_when_file_moves_are_unsupported(
    spark, workspace, kind
):
    layout = Layout(
        PARTITIONED_LAYOUT.partition_by,
        bucket_by=("key", 2) if kind == "bucketed" else None,
    )
    store = CatalogTable(spark, workspace.table("rows"), layout)
    df = create_range_df(spark, 30)
    if kind == "external":
        store.create(df.schema, workspace.folder("rows"))
    if kind == "orc":
        df.limit(0).write.format("orc").partitionBy("part").saveAsTable(store.target)
    store.append(df)
    existing_df = store.read()

    rewrite_without_keys(
        store,
        [(None,), (1,), (2,)],
        existing_df,
        KeySet(create_range_df(spark, 9), "key", existing_df),
    )
    assert not store.takes_files()
    assert to_multiset(store.read()) == to_multiset(create_range_df(spark, 9, 30))


def test_detects_small_files_without_reading_them(spark, tmp_path):
    for partition_value, num_files in {
        "007": 5,
        "7": 4,
        "__HIVE_DEFAULT_PARTITION__": 6,
    }.items():
        (partition_dir := tmp_path / f"run={partition_value}").mkdir()
        for i in range(num_files):
            # Deliberately invalid Parquet, so any attempt to read rows would fail.
            (partition_dir / f"{i}.parquet").write_bytes(b"x" * 100)
    store = ParquetStore(spark, str(tmp_path), Layout({"run": "string"}))
    thresholds = [
        rewrite._get_small_file_threshold(store, [(run,)])
        for run in ("007", "7", None, "new")
    ]
    assert thresholds == [125, 0, 150, 0]
