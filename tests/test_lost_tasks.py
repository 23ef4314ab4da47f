"""Tests that output rows and reported counts stay exact when tasks fail partway and are retried."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.builders import FIRST_BATCH, SECOND_BATCH, to_multiset, day, create_df
from tierflow.operators.columns import add_audit_columns
from tierflow.plans.bronze import land, open_bronze
from tierflow.plans.silver import open_silver, parse_bronze_rows


def dying_once(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, failing each task's first attempt after it yields all its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of the task")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def test_bronze_loads_are_exact_after_task_retries(spark, tmp_path):
    bronze = open_bronze(spark, str(tmp_path))
    first_report = land(dying_once(create_df(spark, FIRST_BATCH)), bronze, day(1))
    second_report = land(dying_once(create_df(spark, SECOND_BATCH)), bronze, day(2))
    assert (
        first_report.new_rows,
        second_report.incoming_rows,
        second_report.new_rows,
    ) == (4, 4, 3)
    assert to_multiset(bronze.read(), "crash_record_id") == dict.fromkeys("abcdefg", 1)


def test_silver_run_is_exact_after_write_task_retries(spark, place):
    silver = open_silver(spark, place("silver"))
    df = add_audit_columns(
        parse_bronze_rows(create_df(spark, FIRST_BATCH)),
        ingested_at=day(1),
        run_id="r1",
    )
    assert silver.add_run("r1", df, convert=dying_once).kept_rows == 4
    assert to_multiset(silver.read(), "crash_record_id") == dict.fromkeys("abcd", 1)
