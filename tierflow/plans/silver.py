"""Silver curation: parse the bronze rows ingested since the last run and append them to silver."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tierflow.errors import ValueParseError, require
from tierflow.functions.basics import any_of, column
from tierflow.functions.json_text import parse_point
from tierflow.functions.keys import hash_key
from tierflow.functions.parsing import parse_int, parse_number, parse_time
from tierflow.operators.columns import (
    move_columns_to_front,
    parse_numbers,
    parse_time_columns,
    add_audit_columns,
    add_missing_columns,
)
from tierflow.operators.incremental import filter_after_watermark, prune_input_files
from tierflow.plans.bronze import open_bronze
from tierflow.runtime.session import configure
from tierflow.spec import GROUP_ID, INGEST_DATE, RUN_ID, TRAFFIC_SPEC, FeedSpec
from tierflow.storage.rewrite import read_consistent
from tierflow.storage.runs import RunReport, RunTable
from tierflow.times import utc

log = logging.getLogger(__name__)

SILVER_KEYS = (RUN_ID, INGEST_DATE, GROUP_ID)


def open_silver(spark: SparkSession, table: str) -> RunTable:
    """Open the silver table by name or path. It does not have to exist yet."""
    require(silver_table=table)
    return RunTable(configure(spark), table, SILVER_KEYS)


def parse_bronze_rows(bronze_df: DataFrame, spec: FeedSpec = TRAFFIC_SPEC) -> DataFrame:
    """Parse the timestamp, numeric and point columns of bronze rows and add `group_id`.

    Unparseable values and missing fields become null. Other columns pass through unchanged.
    """
    return with_values(with_clustering_keys(bronze_df, spec), spec)


def with_clustering_keys(
    bronze_df: DataFrame, spec: FeedSpec = TRAFFIC_SPEC
) -> DataFrame:
    """Parse timestamps and add `group_id`, the only part of `parse_bronze_rows` clustering needs."""
    parsed_df = parse_time_columns(
        add_missing_columns(bronze_df, spec.fields), spec.times
    )
    return parsed_df.withColumn(GROUP_ID, hash_key(*spec.group))


def with_values(rows: DataFrame, spec: FeedSpec = TRAFFIC_SPEC) -> DataFrame:
    """Parse the numeric and point columns, the second step of `parse_bronze_rows`."""
    rows = parse_numbers(rows, spec.integers, spec.numbers)
    return rows.withColumns({name: parse_point(name) for name in spec.points})


def append_run(
    bronze_df: DataFrame, silver: RunTable, run_id: str, spec: FeedSpec = TRAFFIC_SPEC
) -> RunReport:
    """Parse bronze rows and append them to silver as one run, logging any schema drift."""
    keyed_df = move_columns_to_front(
        add_audit_columns(with_clustering_keys(bronze_df, spec), run_id=run_id),
        SILVER_KEYS,
    )
    return silver.add_run(
        run_id, keyed_df, convert=lambda rows: with_values(rows, spec)
    )


def split_by_parse_validity(
    bronze_df: DataFrame, spec: FeedSpec = TRAFFIC_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by whether every non-null timestamp and number parses."""
    df = add_missing_columns(bronze_df, spec.fields)
    has_parse_error = any_of(is_invalid for _, _, is_invalid in _parse_checks(spec))
    return df.filter(~has_parse_error), df.filter(has_parse_error)


def collect_parse_errors(spec: FeedSpec = TRAFFIC_SPEC) -> Column:
    """Return a row's parse errors as an array of (`column_name`, `raw_value`, `expected`) structs."""
    error_exprs = (
        when(
            is_invalid,
            struct(
                lit(name).alias("column_name"),
                column(name).alias("raw_value"),
                lit(expected_type).alias("expected"),
            ),
        )
        for name, expected_type, is_invalid in _parse_checks(spec)
    )
    return array_compact(array(*error_exprs))


def _parse_checks(spec: FeedSpec) -> Iterator[tuple[str, str, Column]]:
    """Yield (name, expected type, parse failure predicate) for each timestamp and numeric field."""
    for names, parse, expected_type in (
        (spec.times, parse_time, "timestamp"),
        (spec.integers, parse_int, "int"),
        (spec.numbers, parse_number, "double"),
    ):
        for name in names:
            yield name, expected_type, column(name).isNotNull() & parse(name).isNull()


def curate(
    spark: SparkSession,
    source_path: str,
    target_table: str,
    run_id: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    until: datetime | None = None,
    strict: bool = False,
) -> RunReport:
    """Append the bronze rows ingested after silver's watermark to silver, under `run_id`.

    `until` excludes rows ingested after that time, for incremental backfills. Rerunning a
    completed run is a no-op.
    """
    require(source_path=source_path, target_table=target_table, run_id=run_id)
    bronze_df = read_consistent(open_bronze(spark, source_path, spec))
    if until is not None:
        bronze_df = bronze_df.filter(col(INGEST_DATE) <= utc(until))
    silver = open_silver(spark, target_table)
    if not silver.report(run_id) and (watermark := silver.mark()):
        bronze_df = prune_input_files(filter_after_watermark(bronze_df, watermark))
    return curate_rows(bronze_df, silver, run_id, spec, strict=strict)


def curate_rows(
    bronze_df: DataFrame,
    silver: RunTable,
    run_id: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    strict: bool = False,
) -> RunReport:
    """Like `curate`, but for a bronze DataFrame and an open silver table.

    With `strict`, an unparseable timestamp or number fails the run before anything is written.
    """
    if report := silver.report(run_id):
        log.info("Run %s is in %s already", run_id, silver.store.target)
        return report
    watermark = silver.mark()
    new_df = filter_after_watermark(bronze_df, watermark)
    if strict:
        _raise_on_parse_errors(new_df, spec)
    report = append_run(new_df, silver, run_id, spec)
    log.info(
        "Run %s kept %d rows stamped after %s", run_id, report.kept_rows, watermark
    )
    return report


def _raise_on_parse_errors(bronze_df: DataFrame, spec: FeedSpec) -> None:
    _, invalid_df = split_by_parse_validity(bronze_df, spec)
    if error := invalid_df.select(inline(collect_parse_errors(spec))).first():
        raise ValueParseError(
            f"{error.column_name} is {error.raw_value!r}, which is no {error.expected}"
        )
