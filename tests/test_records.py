"""Tests for current-record upserts, SCD Type 2 history and corrections."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from string import ascii_letters

import pytest
from pyspark.sql.functions import udf

from tests.builders import (
    to_multiset,
    list_data_files,
    day,
    create_df,
    record,
    stopping_at,
)
from tierflow.errors import RunStateError, SchemaError
from tierflow.functions.calendar import year_month
from tierflow.operators import incremental
from tierflow.operators.columns import add_audit_columns
from tierflow.plans.bronze import to_bronze_format
from tierflow.records.amendments import (
    apply_corrections,
    compute_corrections,
    create_corrected_summary,
)
from tierflow.records.current import CurrentRecords
from tierflow.records.history import (
    HISTORY_SHAPE,
    merge_pull_into_history,
    open_history,
    get_current_versions,
)
from tierflow.runtime.scratch import materialize
from tierflow.storage import rewrite
from tierflow.storage.layout import Layout
from tierflow.storage.ledger import Ledger
from tierflow.storage.tracked import TrackedTable
from tierflow.times import utc


def pull(spark, day_number, *records):
    deliveries = (
        {"delivery_id": 10 * day_number + i, "pulled_at": day(day_number)}
        for i in range(10)
    )
    return create_df(
        spark, [payload | metadata for payload, metadata in zip(records, deliveries)]
    )


def create_landed_df(spark, *records):
    return add_audit_columns(
        to_bronze_format(create_df(spark, list(records))), ingested_at=day(20)
    )


def test_latest_delivery_replaces_duplicates_across_partitions(spark, place):
    current = CurrentRecords(spark, place("current"))
    duplicates = (record("a", "2023-01-01"), record("a", "2023-02-01"))
    current.start_from(create_landed_df(spark, *duplicates, record(None)))
    first_pull_df = pull(
        spark, 1, record("a", hurt=2), record("new"), record(None), record("")
    )
    second_pull_df = pull(
        spark, 2, record("a", hurt=3), record("a", hurt=None), record("new", hurt=7)
    )
    current.apply_pull(first_pull_df, day(1))
    current.apply_pull(second_pull_df, day(2))
    files = list_data_files(current.store.location())
    current.apply_pull(first_pull_df, day(1))

    assert list_data_files(current.store.location()) == files
    assert to_multiset(
        current.store.read(), "crash_record_id", "injuries_total", "action"
    ) == {
        ("a", None, "updated"): 1,
        ("new", "7", "inserted"): 1,
        (None, "1", "kept"): 1,
    }
    assert to_multiset(current.quarantine.read(), "crash_record_id") == {None: 1, "": 1}


@pytest.mark.parametrize("broadcast_limit", [incremental.MAX_BROADCAST_BYTES, 0])
def test_replayed_pull_deduplicates_record_across_partitions(
    spark, workspace, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", broadcast_limit)
    current = CurrentRecords(spark, workspace.folder("current"))
    current.start_from(
        create_landed_df(spark, record("a", "2023-01-01"), record("b"), record(None))
    )
    stale_df = materialize(current.store.read().filter("crash_year = 2023"))
    updates_df = pull(spark, 1, record("a", hurt=2))
    current.apply_pull(updates_df, day(1))
    current.store.append(stale_df)

    current.apply_pull(updates_df, day(1))
    rows = to_multiset(current.store.read(), "crash_record_id", "injuries_total")
    assert rows == {("a", "2"): 1, ("b", "1"): 1, (None, "1"): 1}


def test_pull_interrupted_during_partition_swap_loses_no_data(spark, place):
    current = CurrentRecords(spark, place("current"), buckets=1)
    current.start_from(
        create_landed_df(spark, record("a", "2023-01-01"), record("b"), record(None))
    )
    updates_df = pull(spark, 1, record("a", hurt=2))
    with stopping_at(Ledger, "finish"):
        current.apply_pull(updates_df, day(1))
    # Simulate the worst case: the partition is deleted but its replacement is not yet in place.
    current.store.clear([(2024, 3, 0)])

    current.apply_pull(updates_df, day(1))
    rows = to_multiset(current.store.read(), "crash_record_id", "injuries_total")
    assert rows == {("a", "2"): 1, ("b", "1"): 1, (None, "1"): 1}


def test_pull_does_not_rewrite_unaffected_id_buckets(spark, place):
    initial_df = create_landed_df(spark, *map(record, ascii_letters))
    CurrentRecords(spark, place("current"), buckets=8).start_from(initial_df)
    current = CurrentRecords(spark, place("current"))
    files_before = list_data_files(current.store.location())
    current.apply_pull(pull(spark, 1, record("q", hurt=2)), day(1))
    assert (
        len(files_before),
        len(files_before & list_data_files(current.store.location())),
    ) == (8, 7)
    assert to_multiset(current.store.read(), "injuries_total") == {"1": 51, "2": 1}


@pytest.mark.parametrize("broadcast_limit", [incremental.MAX_BROADCAST_BYTES, 0])
def test_pull_does_not_shuffle_unchanged_rows(
    spark, place, monkeypatch, broadcast_limit
):
    def distribute_spy(layout, rows):
        shuffled_counts.append(rows.count())
        return original_distribute(layout, rows)

    current = CurrentRecords(spark, place("current"))
    shuffled_counts = []
    original_distribute = Layout.distribute
    current.start_from(create_landed_df(spark, *map(record, ascii_letters)))
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr(Layout, "distribute", distribute_spy)
    current.apply_pull(
        pull(spark, 1, record("q", weather="FOG"), record("new")), day(1)
    )
    assert shuffled_counts == [2]
    rows = to_multiset(current.store.read(), "action", "weather")
    assert rows == {("kept", None): 51, ("updated", "FOG"): 1, ("inserted", None): 1}


def test_small_files_from_successive_pulls_are_compacted(spark, workspace, monkeypatch):
    monkeypatch.setattr(rewrite, "SMALL_FILES_PER_PARTITION", 2)
    current = CurrentRecords(spark, workspace.folder("current"), buckets=1)
    current.start_from(
        create_landed_df(spark, *(record(str(n**5)) for n in range(5_000)))
    )
    for day_number in range(1, 6):
        current.apply_pull(
            pull(spark, day_number, record(f"new {day_number}"), record("1")),
            day(day_number),
        )
        assert len(list_data_files(current.store.location())) <= 4
    assert to_multiset(current.store.read(), "action") == {
        "kept": 4_999,
        "updated": 1,
        "inserted": 5,
    }


def test_pull_reads_source_once_despite_duplicate_and_missing_ids(spark, workspace):
    def count_read(_delivery_id):
        rows_read.add(1)
        return True

    rows_read = spark.sparkContext.accumulator(0)
    current = CurrentRecords(spark, workspace.folder("current"))
    current.start_from(
        create_landed_df(spark, *map(record, ["a", "a", "b", "b", "", None]))
    )
    undated_record = record("a", hurt=None, crash_date=None, crash_month=None)
    pull_df = pull(
        spark, 1, record("a"), undated_record, record("new"), record(""), record(None)
    )
    current.apply_pull(
        pull_df.filter(udf(count_read, "boolean")("delivery_id")), day(1)
    )

    assert to_multiset(
        current.store.read(), "crash_record_id", "injuries_total", "action"
    ) == {
        ("a", None, "updated"): 1,
        ("new", "1", "inserted"): 1,
        ("b", "1", "kept"): 2,
        ("", "1", "kept"): 1,
        (None, "1", "kept"): 1,
    }
    assert to_multiset(current.quarantine.read(), "crash_record_id") == {None: 1, "": 1}
    assert rows_read.value == 5


def test_empty_table_accepts_empty_pull_then_insert(spark, workspace):
    current = CurrentRecords(spark, workspace.table("current"))
    pull_df = pull(spark, 2, record("a"))
    current.start_from(create_landed_df(spark, record("a")).limit(0))
    current.apply_pull(pull_df.limit(0), day(1))
    current.apply_pull(pull_df, day(2))
    assert to_multiset(current.store.read(), "crash_record_id", "action") == {
        ("a", "inserted"): 1
    }


def test_current_records_are_initialized_from_bronze_exactly_once(spark, place):
    current = CurrentRecords(spark, place("current"))
    initial_df = create_landed_df(spark, record("a"))
    with stopping_at(Ledger, "finish"):
        current.start_from(initial_df)
    current.start_from(initial_df)
    assert current.store.read().count() == 1
    current.apply_pull(pull(spark, 1, record("a", hurt=2)), day(1))
    current.start_from(initial_df)
    assert to_multiset(current.store.read(), "injuries_total") == {"2": 1}

    other = CurrentRecords(spark, place("other"))
    other.apply_pull(pull(spark, 1, record("b")), day(1))
    with pytest.raises(RunStateError):
        other.start_from(initial_df)


def test_reverted_value_creates_new_version_and_replay_is_idempotent(spark, workspace):
    history = open_history(spark, workspace.table("history"))
    for day_number, injuries in [(1, 1), (2, None), (3, None), (4, 1), (2, None)]:
        merge_pull_into_history(
            pull(spark, day_number, record("a", hurt=injuries)),
            history,
            day(day_number),
        )
    select_exprs = ("version", "day(valid_from)", "day(valid_to)", "injuries_total")
    versions = sorted(map(tuple, history.read().selectExpr(*select_exprs).collect()))
    assert versions == [(1, 1, 2, "1"), (2, 2, 4, None), (3, 4, None, "1")]


def extend_in_month(spark, history, month, *records):
    pulled_at = utc(datetime(2025, month, 1))
    metadata = {"delivery_id": month, "pulled_at": pulled_at}
    merge_pull_into_history(
        create_df(spark, [payload | metadata for payload in records]),
        history,
        pulled_at,
    )


def test_pull_does_not_read_versions_closed_in_earlier_months(spark, tmp_path):
    history = open_history(spark, str(tmp_path / "history"))
    extend_in_month(spark, history, 1, record("a", hurt=1), record("b"))
    extend_in_month(spark, history, 2, record("a", hurt=2))
    (closed_versions_file,) = (tmp_path / "history" / "period=202502").glob("*.parquet")
    # Deliberately corrupt the file so that the pull fails if it is read.
    closed_versions_file.write_bytes(b"unreadable")
    extend_in_month(spark, history, 3, record("a", hurt=3))
    assert to_multiset(get_current_versions(history), "crash_record_id", "version") == {
        ("a", 3): 1,
        ("b", 1): 1,
    }


def test_history_recovery_does_not_reopen_closed_versions(spark, place):
    history = open_history(spark, place("history"))
    extend_in_month(spark, history, 1, record("a", hurt=1), record("b", hurt=1))
    extend_in_month(spark, history, 2, record("a", hurt=2))
    with stopping_at(Ledger, "finish"):
        extend_in_month(spark, history, 3, record("b", hurt=2))
    extend_in_month(spark, history, 3, record("b", hurt=2))
    versions = (
        history.read()
        .selectExpr("crash_record_id", "version", "month(valid_to)")
        .collect()
    )
    assert sorted(map(tuple, versions)) == [
        ("a", 1, 2),
        ("a", 2, None),
        ("b", 1, 3),
        ("b", 2, None),
    ]


def test_history_rejects_partitioning_that_mixes_open_and_closed_versions(
    spark, tmp_path
):
    target = str(tmp_path / "history")
    period_by_valid_from = lambda: year_month("valid_from")
    history = TrackedTable(
        spark, target, replace(HISTORY_SHAPE, period=period_by_valid_from)
    )
    extend_in_month(spark, history, 1, record("a"))
    with pytest.raises(SchemaError, match="rebuild"):
        extend_in_month(spark, open_history(spark, target), 2, record("a"))


def test_history_rejects_out_of_order_pull(spark, workspace):
    history = open_history(spark, workspace.table("history"))
    merge_pull_into_history(pull(spark, 2, record("a")), history, day(2))
    with pytest.raises(RunStateError, match="older"):
        merge_pull_into_history(pull(spark, 1, record("a", hurt=5)), history, day(1))
    assert len(history.commit_ids()) == 1


def test_corrections_move_record_and_delete_empty_group(spark, workspace):
    duplicate = record("a", "2024-03-01")
    unchanged = record("b", hurt=2)
    existing_df = create_landed_df(spark, duplicate, duplicate, unchanged)
    deltas_df = compute_corrections(
        existing_df, pull(spark, 1, record("a", hurt=5), unchanged, record("c"))
    )
    summary = create_corrected_summary(existing_df, workspace.table("summary"))
    for _ in range(2):
        assert apply_corrections(deltas_df, summary, "amendments").num_deleted_rows == 1
    totals = to_multiset(summary.read(), "crash_date", "crash_records", "injuries")
    assert totals == {(date(2024, 3, 5), 2, 7): 1}
