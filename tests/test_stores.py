"""Tests for Parquet stores, catalog tables and tracked tables."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sha1
from pyspark.sql.types import StructType

from tests.builders import to_multiset, list_data_files, create_df
from tierflow.errors import DuplicateKeyError, LimitExceededError, SchemaError
from tierflow.operators.changes import add
from tierflow.operators.drift import SchemaDrift, compare_schemas
from tierflow.plans.queries import clustered_write
from tierflow.runtime.frames import collect_bounded, create_small_df
from tierflow.runtime.scratch import materialize, shared_folder
from tierflow.storage.catalog import register_external_table
from tierflow.storage.layout import Layout
from tierflow.storage.stores import ParquetStore, open_store
from tierflow.storage.tracked import TableSpec, TrackedTable

RUN_PARTITIONED_LAYOUT = Layout({"run": "string"}, ("run", "key"))
COUNTERS_TABLE_SHAPE = TableSpec("key string, n int", ("key",), lambda: length("key"))


def test_append_evolves_schema_and_matches_columns_by_name(spark, place):
    store = open_store(spark, place("wide"), RUN_PARTITIONED_LAYOUT)
    assert store.read_if_exists() is None
    store.append(create_df(spark, [{"run": "007", "key": "a", "old": "1"}]))
    original_files = list_data_files(store.location())
    store.append(create_df(spark, [{"new.name": "2", "key": "b", "run": "8"}]))

    assert original_files < list_data_files(store.location())
    assert set(to_multiset(store.read(), "run", "key", "old", "new.name")) == {
        ("007", "a", "1", None),
        ("8", "b", None, "2"),
    }


def test_append_rejects_missing_key_column_and_type_mismatch(spark, place):
    store = open_store(spark, place("typed"), RUN_PARTITIONED_LAYOUT)
    df = create_df(spark, [{"run": "r", "key": "a", "n": "1"}])
    with pytest.raises(SchemaError, match="key"):
        store.append(df.drop("key"))
    assert store.read_if_exists() is None
    store.append(df)
    with pytest.raises(SchemaError, match="another type for n"):
        store.append(df.withColumn("n", lit(1)))


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, place):
    store = open_store(spark, place("killed"), RUN_PARTITIONED_LAYOUT)
    store.append(create_df(spark, [{"run": "r", "key": "a"}]))
    (data_file,) = list_data_files(store.location())
    # Hadoop leaves output here when a task commits but its job does not.
    orphaned_file = (
        data_file.parents[1]
        / "_temporary/0/task_2024_0001_m_000000/run=r/part-0.parquet"
    )
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.write_bytes(data_file.read_bytes())

    store.append(create_df(spark, [{"run": "r", "key": "b"}]))
    assert to_multiset(store.read(), "key") == {"a": 1, "b": 1}


def test_replace_clears_target_partitions_with_no_new_rows(spark, place):
    store = open_store(spark, place("parts"), RUN_PARTITIONED_LAYOUT)
    runs = ("a", "it's 5%/6", None, "d")
    store.append(create_df(spark, [{"run": run, "key": "old"} for run in runs]))
    store.replace(
        [("a",), ("it's 5%/6",), (None,)],
        create_df(spark, [{"run": "a", "key": "new"}]),
    )
    assert to_multiset(store.read(), "run", "key") == {("a", "new"): 1, ("d", "old"): 1}


def test_clear_handles_null_numeric_partition_values(spark, place):
    store = open_store(spark, place("months"), Layout({"year": "int", "month": "int"}))
    rows = [(year, month, "x") for year in (1, None) for month in (1, None)]
    store.append(create_small_df(spark, rows, "year int, month int, value string"))
    store.clear([(1, None), (None, 1), (7, 7)])
    assert to_multiset(store.read(), "year", "month") == {(1, 1): 1, (None, None): 1}


def test_replace_rejects_mismatched_partitioning(spark, place):
    df = create_df(spark, [{"run": "a", "key": "1"}])
    open_store(spark, place("flat")).append(df)
    with pytest.raises(SchemaError, match="partitioned"):
        open_store(spark, place("flat"), RUN_PARTITIONED_LAYOUT).replace(
            [("a",)], df.limit(0)
        )
    assert open_store(spark, place("flat")).read().count() == 1


def test_files_are_sorted_by_clustering_keys(spark, place):
    store = open_store(spark, place("sorted"), RUN_PARTITIONED_LAYOUT)
    df = spark.range(5000).select(lit("r").alias("run"), sha1(F.hex("id")).alias("key"))
    store.replace([("r",)], df)
    paths = list_data_files(store.location())
    keys_per_file = [pq.ParquetFile(path).read()["key"].to_pylist() for path in paths]
    keys = [key for file_keys in sorted(keys_per_file) for key in file_keys]
    assert len(keys) == 5000 and keys == sorted(keys)


def test_clustered_write_produces_balanced_files_with_disjoint_ranges(
    spark, awkward_dir
):
    rows = clustered_write(spark, awkward_dir).collect()
    file_numbers = range(1, max(row.file_no for row in rows) + 1)
    keys_per_file = [
        [row[:3] for row in rows if row.file_no == file_no] for file_no in file_numbers
    ]
    max_key_frequency = max(Counter(row[:3] for row in rows).values())
    assert (
        len(rows) == spark.read.parquet(f"{awkward_dir}/crash_bronze.parquet").count()
    )
    assert 4 <= len(keys_per_file) <= 16
    assert all(max(left) < min(right) for left, right in pairwise(keys_per_file))
    assert max(map(len, keys_per_file)) <= len(rows) / 4 + max_key_frequency


def test_external_table_syncs_with_location_and_keeps_data_on_drop(
    spark, workspace, tmp_path
):
    store = ParquetStore(spark, str(tmp_path / "landed"), RUN_PARTITIONED_LAYOUT)
    table_name = workspace.table("external")
    store.append(create_df(spark, [{"run": "a", "key": "1"}]))
    assert (
        register_external_table(
            spark, table_name, store.target, RUN_PARTITIONED_LAYOUT
        ).count()
        == 1
    )
    store.append(
        create_df(
            spark, [{"run": "a", "key": "2"}, {"run": "b", "key": "3", "new": "x"}]
        )
    )
    register_external_table(spark, table_name, store.target, RUN_PARTITIONED_LAYOUT)
    assert to_multiset(spark.table(table_name), "key", "new") == {
        ("1", None): 1,
        ("2", None): 1,
        ("3", "x"): 1,
    }
    spark.sql(f"DROP TABLE {table_name}")
    assert store.read().count() == 3


def test_rejects_table_name_registered_to_another_location(spark, workspace, tmp_path):
    first_store, second_store = (
        ParquetStore(spark, str(tmp_path / name), RUN_PARTITIONED_LAYOUT)
        for name in ("a b", "c")
    )
    for store in (first_store, second_store):
        store.append(create_df(spark, [{"run": "a", "key": "1"}]))
    for path in (first_store.target, f"file:{first_store.target}/"):
        register_external_table(
            spark, workspace.table("external"), path, RUN_PARTITIONED_LAYOUT
        )
    with pytest.raises(SchemaError, match="drop it"):
        register_external_table(
            spark,
            workspace.table("external"),
            second_store.target,
            RUN_PARTITIONED_LAYOUT,
        )


def test_schema_drift_ignores_column_order_and_nullability():
    def detect_drift(incoming_ddl, existing_ddl):
        return compare_schemas(
            StructType.fromDDL(incoming_ddl), StructType.fromDDL(existing_ddl)
        )

    assert not detect_drift("a int NOT NULL, b string", "b string, a int")
    assert detect_drift("a int, b int", "b string, c int") == SchemaDrift(
        ("a",), ("c",), ("b",)
    )


def test_tracked_table_retains_change_history(spark, place):
    table = TrackedTable(spark, place("counters"), COUNTERS_TABLE_SHAPE)

    def merge(commit_id, *rows):
        source_df = create_small_df(spark, rows, COUNTERS_TABLE_SHAPE.schema)
        return table.merge(
            commit_id, source_df, {"n": add}, delete_when=lambda row: row["n"] == 0
        )

    merge("first", (None, 1), ("a", 1), ("bb", 1))
    merge("second", (None, 1), ("bb", -1), ("brief", 1))
    with pytest.raises(DuplicateKeyError):
        merge("third", (None, 1), (None, 2))
    merge("third", (None, 1), ("brief", -1), ("c", 5))

    assert table.commit_ids() == ["first", "second", "third"]
    assert (
        to_multiset(table.read())
        == to_multiset(table.as_of(3))
        == {(None, 3): 1, ("a", 1): 1, ("c", 5): 1}
    )
    assert set(to_multiset(table.as_of(2))) == {(None, 2), ("a", 1), ("brief", 1)}
    net_changes_df = table.net_changes_since(1).select(
        "key", "change_type", "commits", "before.n", "after.n"
    )
    assert set(map(tuple, net_changes_df.collect())) == {
        (None, "update", 2, 1, 3),
        ("bb", "delete", 1, 1, None),
        ("c", "insert", 1, None, 5),
    }


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(shared_folder(spark).removeprefix("file:") in path for path in files)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(LimitExceededError):
        collect_bounded(spark.range(4), "things", limit=3)
