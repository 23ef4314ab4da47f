"""Tests for ingesting records into the bronze layer."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import (
    FIRST_BATCH,
    SECOND_BATCH,
    create_responses_df,
    to_multiset,
    list_data_files,
    day,
    create_df,
    record,
)
from tierflow.operators import incremental
from tierflow.operators.incremental import find_new_records, subtract_rows
from tierflow.plans.bronze import (
    FAILED_PAGES,
    WIDE_RECORDS,
    ingest_pull,
    land,
    open_bronze,
    open_side_table,
)
from tierflow.times import utc

KEY = "crash_record_id"


@pytest.fixture
def bronze(spark, tmp_path):
    return open_bronze(spark, str(tmp_path / "bronze"))


def test_incremental_load_appends_only_new_records_without_rewriting_files(
    spark, bronze, caplog
):
    land(create_df(spark, [*FIRST_BATCH, record(None), record("")]), bronze, day(1))
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in list_data_files(bronze.target)
    }
    next_batch = [*SECOND_BATCH, record("e"), record(None), record(""), record("A")]
    report = land(create_df(spark, next_batch), bronze, day(2))

    counts = (
        report.existing_rows,
        report.new_rows,
        report.dropped_rows,
        report.null_id_rows,
    )
    assert counts == (6, 6, 2, 1)
    assert to_multiset(bronze.read(), KEY) == {
        **dict.fromkeys([*"abcdfgA", ""], 1),
        "e": 2,
        None: 2,
    }
    assert to_multiset(
        bronze.read().filter(f"{KEY} = 'b'"), "injuries_total", "weather"
    ) == {("3", None): 1}
    assert {path: path.stat().st_mtime_ns for path in file_mtimes} == file_mtimes
    assert {path.parent.parts[-2:] for path in list_data_files(bronze.target)} == {
        ("crash_year=2023", "crash_month=12"),
        ("crash_year=2024", "crash_month=3"),
    }
    assert "added weather" in caplog.text


def test_empty_pull_writes_no_bronze_data(spark, bronze, caplog):
    report = ingest_pull(create_responses_df(spark, [], "{}", None), bronze, day(1))
    assert (report.incoming_rows, report.failed_pages) == (0, 2)
    assert not Path(bronze.target).exists()
    assert "2 pages gave no JSON array" in caplog.text
    assert {
        url[-1]
        for url in to_multiset(open_side_table(bronze, FAILED_PAGES).read(), "url")
    } == set("23")


def test_record_with_too_many_fields_is_quarantined(spark, bronze):
    wide_record = dict.fromkeys(map(str, range(10_001)), "x")
    ingest_pull(create_responses_df(spark, [record("a"), wide_record]), bronze, day(1))
    assert to_multiset(bronze.read(), KEY) == {"a": 1}
    assert (
        json.loads(open_side_table(bronze, WIDE_RECORDS).read().first().record)
        == wide_record
    )


def test_record_without_fields_is_ingested(spark, bronze):
    ingest_pull(create_responses_df(spark, [{}]), bronze, day(1))
    ingest_pull(create_responses_df(spark, [record("a")]), bronze, day(2))
    assert to_multiset(bronze.read(), KEY, "crash_year") == {
        (None, None): 1,
        ("a", 2024): 1,
    }


def test_load_accepts_empty_directory_but_raises_on_corrupt_file(spark, bronze):
    Path(bronze.target).mkdir()
    assert land(create_df(spark, FIRST_BATCH), bronze, day(1)).new_rows == 4
    # Deliberately corrupted for the test.
    min(list_data_files(bronze.target)).with_name("broken.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(Py4JJavaError, match="broken.parquet"):
        land(create_df(spark, FIRST_BATCH), bronze, day(2))


def test_interrupted_load_resumes_without_losing_or_duplicating_rows(spark, bronze):
    land(create_df(spark, FIRST_BATCH), bronze, day(1))
    batch = [
        record(None),
        record("x"),
        record(None),
        record("x"),
        record("x", hurt=5),
        record("a"),
    ]
    land(create_df(spark, batch[:2]), bronze, day(2))

    assert land(create_df(spark, batch), bronze, day(2)).new_rows == 3
    files = list_data_files(bronze.target)
    assert land(create_df(spark, batch), bronze, day(2)).new_rows == 0
    assert list_data_files(bronze.target) == files
    assert to_multiset(bronze.read(), KEY) == {
        **dict.fromkeys("abcd", 1),
        None: 2,
        "x": 3,
    }


def test_existing_timestamp_ntz_data_remains_readable_after_load(spark, bronze):
    existing_df = create_df(spark, [record("a", ingest_date=day(1), crash_year="2024")])
    existing_df = existing_df.withColumn(
        "ingest_date", existing_df.ingest_date.cast("timestamp_ntz")
    )
    existing_df.write.partitionBy("crash_year", "crash_month").parquet(bronze.target)
    land(create_df(spark, FIRST_BATCH), bronze, day(2))
    assert to_multiset(bronze.read().selectExpr("day(ingest_date)")) == {1: 1, 2: 3}


@pytest.mark.parametrize("broadcast_limit", [incremental.MAX_BROADCAST_BYTES, 0])
def test_new_records_match_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", broadcast_limit)
    existing_df = create_df(spark, [{KEY: key} for key in ("a", "a", None, "")])
    incoming_df = create_df(
        spark, [{KEY: key} for key in ("a", "a ", "b", "b", None, "")]
    )
    assert to_multiset(find_new_records(incoming_df, existing_df, KEY)) == {
        "a ": 1,
        "b": 2,
        None: 1,
    }


@pytest.mark.parametrize("filter_level", [incremental.MAX_FILTER_LEVEL, 0])
def test_load_with_key_prefilter_is_exact(spark, bronze, monkeypatch, filter_level):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(incremental, "MAX_FILTER_LEVEL", filter_level)
    for day_number, keys in enumerate((range(300), range(200, 500)), start=1):
        land(
            create_df(spark, list(map(record, (*map(str, keys), None, "")))),
            bronze,
            day(day_number),
        )
    assert to_multiset(bronze.read(), KEY) == {
        **dict.fromkeys(map(str, range(500)), 1),
        None: 2,
        "": 1,
    }


def test_all_rows_are_new_when_key_column_is_missing(spark, caplog):
    keyed_df = create_df(spark, [{KEY: "a"}])
    keyless_df = create_df(spark, [{"other": "a"}])
    assert find_new_records(keyed_df, keyless_df, KEY) is keyed_df
    assert find_new_records(keyless_df, keyed_df, KEY) is keyless_df
    assert "no column crash_record_id" in caplog.text


def test_subtract_rows_returns_multiset_difference(spark):
    left_df = create_df(
        spark, [{"v": "hot"}] * 2503 + [{"v": None}] * 2 + [{"v": "gone"}]
    )
    right_df = create_df(
        spark, [{"v": value} for value in ("hot", "hot", None, "gone", "gone", "other")]
    )
    assert to_multiset(subtract_rows(left_df, right_df)) == {"hot": 2501, None: 1}
