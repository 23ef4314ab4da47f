"""Bronze ingestion: append new records to bronze as raw strings.

Bronze is append-only. A record whose key already exists is dropped even if it was amended, which
allows gold to be maintained with purely additive merges.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode_outer, lit, max_by, year

from tierflow.errors import FeedPullError, require
from tierflow.functions.basics import column, quoted
from tierflow.functions.parsing import parse_int, parse_time
from tierflow.operators.columns import (
    conform_to_schema,
    add_audit_columns,
    stringify,
    add_missing_columns,
)
from tierflow.operators.drift import warn_on_drift
from tierflow.operators.incremental import (
    fits_in_memory,
    prune_input_files,
    key_bytes,
    find_new_records,
    prefilter_with_bloom_filter,
    subtract_rows,
)
from tierflow.runtime.frames import cached, collect_distinct_timestamps, compute_metrics
from tierflow.runtime.scratch import materialize, materialize_with_metrics
from tierflow.runtime.session import configure
from tierflow.sources.feed import Feed
from tierflow.sources.pages import body_records
from tierflow.sources.paging import Pulls
from tierflow.sources.pulls import BY_PULL, PULL, each_pull, pull_name, with_pull_name
from tierflow.sources.records import parse_and_split_oversized, normalize_column_names
from tierflow.spec import (
    GROUP_ID,
    INGEST_DATE,
    KEY_RANGE,
    RUN_ID,
    TRAFFIC_SPEC,
    FeedSpec,
)
from tierflow.storage.key_index import KeyIndex
from tierflow.storage.layout import Layout
from tierflow.storage.rewrite import finish_pending_rewrites
from tierflow.storage.stock import Stock, add_stock, take_stock
from tierflow.storage.stores import ParquetStore, get_companion_target
from tierflow.times import now, utc

log = logging.getLogger(__name__)

FAILED_PAGES = "failed_pages"
WIDE_RECORDS = "wide_records"
SIDE_TABLE_SCHEMAS = {
    FAILED_PAGES: f"pulled_at timestamp, url string, page_offset bigint, status int, {PULL} string",
    WIDE_RECORDS: f"pulled_at timestamp, url string, record string, {PULL} string",
}


class BatchSize(NamedTuple):
    """A batch's row count, null key count, and the in-memory size of a table of its keys."""

    rows: int
    null_keys: int
    key_bytes: int

    @classmethod
    def of(cls, batch_df: DataFrame, key: str) -> BatchSize:
        """Compute size metrics for a batch, reading only its key column."""
        keys_df = add_missing_columns(batch_df, [key]).select(column(key))
        key_col = column(key)
        metrics = compute_metrics(
            keys_df, null_keys=count_if(key_col.isNull()), key_bytes=key_bytes(key_col)
        )
        return cls(**metrics)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load. `existing_rows` is the bronze row count before the load."""

    ingested_at: datetime
    existing_rows: int
    incoming_rows: int
    new_rows: int
    null_id_rows: int
    failed_pages: int = 0

    @property
    def dropped_rows(self) -> int:
        """Number of incoming rows skipped because they had already been ingested."""
        return self.incoming_rows - self.new_rows


def bronze_layout(spec: FeedSpec = TRAFFIC_SPEC) -> Layout:
    """Return the bronze layout, partitioned by year and month."""
    return Layout({spec.year: "int", spec.month: "int"})


def open_bronze(
    spark: SparkSession, path: str, spec: FeedSpec = TRAFFIC_SPEC
) -> ParquetStore:
    """Open the bronze store at `path`, which does not have to exist yet."""
    require(bronze_path=path)
    return ParquetStore(configure(spark), path, bronze_layout(spec))


def to_bronze_format(
    records_df: DataFrame,
    spec: FeedSpec = TRAFFIC_SPEC,
    stored_columns: Iterable[str] = (),
) -> DataFrame:
    """Convert decoded records to bronze format, with points as JSON strings and partition columns."""
    derived_columns = (
        INGEST_DATE,
        RUN_ID,
        GROUP_ID,
        KEY_RANGE,
        spec.year,
        *spec.times.values(),
    )
    normalized_df = normalize_column_names(
        records_df, (*spec.fields, *stored_columns), (*derived_columns, "_metadata")
    )
    df = add_missing_columns(normalized_df, (spec.event_time, spec.month))
    return stringify(df, (*spec.points, spec.month)).withColumns(
        {
            spec.year: year(parse_time(spec.event_time)),
            spec.month: parse_int(spec.month),
        }
    )


def land(
    records_df: DataFrame,
    bronze: ParquetStore,
    ingested_at: datetime,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    index: KeyIndex | None = None,
) -> LoadReport:
    """Append records whose key was not in bronze before this load, timestamped `ingested_at`.

    The timestamp identifies the load, so retries with the same records and timestamp are
    idempotent: a partial load writes only the missing rows, and a completed load writes nothing.
    """
    ingested_at = utc(ingested_at)
    finish_pending_rewrites(bronze)
    snapshot = take_stock(bronze)
    batch_df = to_bronze_format(
        records_df, spec, snapshot.rows.columns if snapshot else ()
    )
    batch_df = add_audit_columns(batch_df, ingested_at=ingested_at)
    size = BatchSize.of(batch_df, spec.key)
    existing_rows = snapshot.count if snapshot else 0
    if existing_rows and size.rows:
        warn_on_drift(batch_df.schema, snapshot.rows.schema, bronze.target)

    is_current_load = col(INGEST_DATE) == ingested_at
    if not size.rows:
        new_rows = 0
    elif (
        snapshot
        and snapshot.reaches(ingested_at)
        and not snapshot.rows.filter(is_current_load).isEmpty()
    ):
        allowed_df = _exclude_erased_keys(batch_df, bronze, spec.key, size)
        new_rows = _resume_load(
            allowed_df, bronze, snapshot.rows, ingested_at, spec.key
        )
    else:
        new_rows = append_new_records(batch_df, bronze, snapshot, spec.key, size, index)
    counts = (existing_rows, new_rows, size.rows)
    log.info("%s had %d rows; landed %d of %d", bronze.target, *counts)
    return LoadReport(ingested_at, existing_rows, size.rows, new_rows, size.null_keys)


def append_new_records(
    batch_df: DataFrame,
    bronze: ParquetStore,
    snapshot: Stock | None,
    key: str,
    size: BatchSize,
    index: KeyIndex | None = None,
) -> int:
    """Append timestamped rows whose key is neither in `snapshot` nor erased, and return the count.

    With an `index`, no bronze files are read. Without one, bronze keys are filtered during the scan
    against the batch's keys or a Bloom filter built from them. If the batch is too large for
    either, all bronze keys are shuffled.
    """
    existing_df = snapshot and snapshot.rows
    if snapshot and index:
        index.follow(snapshot)
        existing_df = materialize(index.matching(batch_df, size.key_bytes))
    elif snapshot and not fits_in_memory(size.key_bytes):
        keyed_df = add_missing_columns(existing_df, [key])
        existing_df = prefilter_with_bloom_filter(
            keyed_df, batch_df, key, size.rows - size.null_keys
        )
    new_df = find_new_records(
        _exclude_erased_keys(batch_df, bronze, key, size),
        existing_df,
        key,
        size.key_bytes,
    )
    updated_snapshot = add_stock(bronze, snapshot, new_df)
    if index and snapshot:
        index.add(new_df, updated_snapshot)
    return (updated_snapshot.count if updated_snapshot else 0) - (
        snapshot.count if snapshot else 0
    )


def open_erased_keys(bronze: ParquetStore, key: str) -> ParquetStore:
    """Open the tombstone table of keys that were erased from bronze and must not be re-ingested."""
    return ParquetStore(
        bronze.spark,
        get_companion_target(bronze.target, "erased"),
        schema=f"{quoted(key)} string",
    )


def open_side_table(bronze: ParquetStore, name: str) -> ParquetStore:
    """Open bronze's `FAILED_PAGES` or `WIDE_RECORDS` side table, partitioned by pull."""
    return ParquetStore(
        bronze.spark,
        get_companion_target(bronze.target, name),
        BY_PULL,
        SIDE_TABLE_SCHEMAS[name],
    )


def _overwrite_side_table(
    df: DataFrame, bronze: ParquetStore, name: str, pull_times: Iterable[datetime]
) -> int:
    """Overwrite the side table partitions for the given pulls and return the written row count."""
    store = open_side_table(bronze, name)
    partitions = [(pull_name(pull_time),) for pull_time in pull_times]
    df = conform_to_schema(with_pull_name(df), store.schema)
    return store.replace(partitions, df, shuffle=False)["rows"]


def _exclude_erased_keys(
    batch_df: DataFrame, bronze: ParquetStore, key: str, size: BatchSize
) -> DataFrame:
    return find_new_records(
        batch_df, open_erased_keys(bronze, key).read_if_exists(), key, size.key_bytes
    )


def _resume_load(
    batch_df: DataFrame,
    bronze: ParquetStore,
    existing_df: DataFrame,
    ingested_at: datetime,
    key: str,
) -> int:
    """Append the rows that a previous attempt of this load did not write.

    Matching on keys is not enough: null keys never match, and only some duplicates of a key may
    have been written. Instead, take the multiset difference between the batch and the existing rows
    with this load's timestamp.
    """
    is_current_load = col(INGEST_DATE).eqNullSafe(ingested_at)
    written_df = conform_to_schema(
        prune_input_files(existing_df.filter(is_current_load)), batch_df.schema
    )
    other_loads_df = conform_to_schema(
        existing_df.filter(~is_current_load), batch_df.schema
    )
    # Written rows with no counterpart in the batch came from another load with the same timestamp.
    other_loads_df = other_loads_df.unionByName(subtract_rows(written_df, batch_df))
    missing_df, metrics = materialize_with_metrics(
        subtract_rows(find_new_records(batch_df, other_loads_df, key), written_df)
    )
    return bronze.append(missing_df) if metrics["rows"] else 0


def ingest_pull(
    responses_df: DataFrame,
    bronze: ParquetStore,
    pulled_at: datetime,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    strict: bool = False,
    index: KeyIndex | None = None,
) -> LoadReport:
    """Ingest new records from one pull's HTTP responses, preserving all source fields.

    Pages that returned no JSON array are recorded in a side table. With `strict`, they also fail
    the pull and nothing is ingested. Records with too many fields go to a separate side table.
    """
    pull_df = responses_df.withColumn("records", body_records()).drop("body")
    metadata_columns = {
        "pulled_at": lit(utc(pulled_at)),
        "is_array": col("records").isNotNull(),
    }
    # Spark caches thousands of rows per batch, so cache one row per record rather than per page.
    pull_df = pull_df.withColumns(metadata_columns).select(
        *metadata_columns,
        "url",
        "attempt",
        "status",
        explode_outer("records").alias("record"),
    )
    # Cache on disk: a pull can far exceed executor memory, which is needed for parsing its pages.
    with cached(pull_df, StorageLevel.DISK_ONLY):
        if failed_count := _overwrite_side_table(
            _find_failed_pages(pull_df), bronze, FAILED_PAGES, [pulled_at]
        ):
            message = f"{failed_count} pages gave no JSON array; see {bronze.target}_{FAILED_PAGES}"
            if strict:
                raise FeedPullError(message)
            log.warning(message)
        raw_df = pull_df.filter(col("record").isNotNull()).select(
            "pulled_at", "url", "record"
        )
        parsed_df, oversized_df = parse_and_split_oversized(raw_df)
        if oversized_df is not None:
            oversized_count = _overwrite_side_table(
                oversized_df, bronze, WIDE_RECORDS, [pulled_at]
            )
            log.warning(
                "%d records are too wide; see %s_%s",
                oversized_count,
                bronze.target,
                WIDE_RECORDS,
            )
        with cached(parsed_df, StorageLevel.DISK_ONLY) as records_df:
            report = land(records_df, bronze, pulled_at, spec, index=index)
    return replace(report, failed_pages=failed_count)


def _find_failed_pages(pull_df: DataFrame) -> DataFrame:
    pages_df = pull_df.groupBy("pulled_at", "url").agg(
        count_if("is_array").alias("arrays"),
        max_by("status", "attempt").alias("status"),
    )
    return pages_df.filter(col("arrays") == 0)


def ingest_recorded_pulls(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    pulled_at: datetime | None = None,
    strict: bool = False,
    index: KeyIndex | None = None,
) -> list[LoadReport]:
    """Ingest recorded HTTP responses for each pull in time order, or only the one at `pulled_at`."""
    require(source_path=source_path, target_path=target_path)
    bronze = open_bronze(spark, target_path, spec)
    return [
        ingest_pull(responses_df, bronze, pull_time, spec, strict=strict, index=index)
        for pull_time, responses_df in each_pull(
            ParquetStore(spark, source_path).read(), only=pulled_at
        )
    ]


def ingest_complete_pulls(
    pulls: Pulls,
    bronze: ParquetStore,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    skip_failed: bool = False,
    index: KeyIndex | None = None,
) -> list[LoadReport]:
    """Ingest new records from complete pulls in time order, with one load per pull timestamp.

    Failed pulls are not ingested, and the page where each failed is recorded in a side table.
    Unless `skip_failed` is set, any failed pull raises `FeedPullError` before anything is ingested.
    """
    failed_pages_df = pulls.failed_pages().withColumnRenamed("feed", "url")
    pull_times = collect_distinct_timestamps(pulls.pages, "pulled_at")
    responses_df = pulls.complete_answers()
    try:
        if not skip_failed:
            pulls.require_complete()
        return [
            ingest_pull(df, bronze, pull_time, spec, index=index)
            for pull_time, df in each_pull(responses_df)
        ]
    finally:
        # Write this last, because ingesting a pull clears the side table partition for its timestamp.
        _overwrite_side_table(failed_pages_df, bronze, FAILED_PAGES, pull_times)


def ingest_feed(
    spark: SparkSession,
    feed: Feed,
    target_path: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    pulled_at: datetime | None = None,
    index: KeyIndex | None = None,
) -> LoadReport:
    """Pull a live feed and ingest its new records, all or nothing. `pulled_at` defaults to now."""
    bronze = open_bronze(spark, target_path, spec)
    (report,) = ingest_complete_pulls(
        feed.pull(spark, pulled_at or now()), bronze, spec, index=index
    )
    return report
