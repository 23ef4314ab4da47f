"""Select unprocessed records for incremental loads: by key, by watermark or by run."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    unix_micros,
)

from tierflow.functions.basics import column, sql_literal, total
from tierflow.operators import bloom
from tierflow.operators.joins import lookup_join
from tierflow.spec import INGEST_DATE, RUN_ID
from tierflow.times import from_micros, utc

log = logging.getLogger(__name__)

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_HASH_ENTRY = 48
# A Bloom filter at this level takes at most 64 MB when broadcast. With MAX_FILTERED_KEYS keys, it
# still rejects 90% of non-matching keys.
MAX_FILTER_LEVEL = 20
MAX_FILTERED_KEYS = 40 * 2**MAX_FILTER_LEVEL
COPIES_PER_CHUNK = 1_000
MAX_NAMED_FILES = 20_000


def key_bytes(key: Column) -> Column:
    """Return an aggregate for the maximum size, in bytes, of a hash table of these string keys."""
    return total(octet_length(key) + BYTES_PER_HASH_ENTRY)


def fits_in_memory(hash_table_bytes: float) -> bool:
    """Return whether a hash table of this size, as estimated by `key_bytes`, can be broadcast."""
    return hash_table_bytes <= MAX_BROADCAST_BYTES


def prefilter_by_batch_keys(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: str,
    batch_key_bytes: int | None = None,
) -> DataFrame:
    """Drop existing rows that can't match the batch, where possible without a shuffle.

    A batch is usually much smaller than the existing table. If its keys are small enough to
    broadcast, they filter the table during the scan. Otherwise only rows with null keys are dropped,
    and the caller's join shuffles the rest. Pass `batch_key_bytes` if `key_bytes` has already been
    computed for the batch.
    """
    has_key = column(key).isNotNull()
    if batch_key_bytes is None:
        batch_key_bytes = batch_df.agg(key_bytes(column(key))).first()[0]
    if not fits_in_memory(batch_key_bytes):
        return existing_df.filter(has_key)
    return existing_df.join(
        broadcast(batch_df.select(column(key)).filter(has_key)), key, "left_semi"
    )


def prefilter_with_bloom_filter(
    existing_df: DataFrame, batch_df: DataFrame, key: str, num_keys: int
) -> DataFrame:
    """Drop most existing rows that can't match a batch whose keys are too large to broadcast.

    A size-bounded Bloom filter is broadcast instead of the keys. `num_keys` is an upper bound on the
    batch's key count. If it exceeds the filter's capacity, the rows are returned unfiltered.
    """
    if num_keys > MAX_FILTERED_KEYS:
        return existing_df
    level = min(bloom.level_for(num_keys), MAX_FILTER_LEVEL)
    bloom_df = broadcast(bloom.build_filter(batch_df, key, level))
    return (
        bloom.probe(existing_df, key, bloom_df, level, "_passes")
        .filter("_passes")
        .drop("_passes")
    )


def find_new_records(
    incoming_df: DataFrame,
    existing_df: DataFrame | None,
    key: str,
    incoming_key_bytes: int | None = None,
) -> DataFrame:
    """Return incoming rows whose key doesn't exist yet. Null keys never match; duplicates are kept."""
    if existing_df is None:
        return incoming_df
    if key not in incoming_df.columns or key not in existing_df.columns:
        log.warning(
            "One side has no column %s, so every incoming row counts as new", key
        )
        return incoming_df
    keys_df = prefilter_by_batch_keys(
        existing_df.select(column(key)), incoming_df, key, incoming_key_bytes
    )
    return lookup_join(incoming_df, keys_df.distinct(), [key], "left_anti")


def subtract_rows(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """Return the multiset difference: each row of `taken` removes one identical row from `rows`.

    Equivalent to `exceptAll`, except that a heavily duplicated row is expanded in chunks across
    many tasks, rather than in the memory of a single task.
    """
    cols = [column(name) for name in rows.columns]
    positive_df = rows.withColumn("_copies", lit(1))
    negative_df = taken.withColumn("_copies", lit(-1))
    signed_df = positive_df.unionByName(negative_df)
    copies = col("_copies")
    chunk_start = col("_first")
    chunk_size = lit(COPIES_PER_CHUNK).cast("bigint")
    return (
        signed_df.groupBy(*cols)
        .agg(F.sum(copies).alias("_copies"))
        .filter(copies > 0)
        .withColumn("_first", explode(sequence(lit(1), copies, chunk_size)))
        .repartition(chunk_start, *cols)
        .withColumn(
            "_copy",
            explode(sequence(chunk_start, least(copies, chunk_start + chunk_size - 1))),
        )
        .select(*cols)
    )


def get_watermark(
    existing_df: DataFrame | None, name: str = INGEST_DATE
) -> datetime | None:
    """Return the latest timestamp in column `name`, or None if there are no existing rows."""
    if existing_df is None:
        return None
    return from_micros(existing_df.agg(unix_micros(F.max(name))).first()[0])


def filter_after_watermark(
    rows: DataFrame, watermark: datetime | None, name: str = INGEST_DATE
) -> DataFrame:
    """Return the rows strictly after the watermark, or all rows if it is None.

    The watermark is a literal, so the scan can use Parquet statistics to skip older data.
    """
    return (
        rows if watermark is None else rows.filter(column(name) > lit(utc(watermark)))
    )


def prune_input_files(rows: DataFrame) -> DataFrame:
    """Restrict a filtered file scan to the files that contain matching rows.

    One pass over the filter columns finds those files. Without it, every later pass opens all
    files and decodes all their columns when Spark can't use statistics, as with INT96 or
    timezone-naive timestamps. If more than `MAX_NAMED_FILES` files match, the scan is unchanged.
    """
    files = rows.select("_metadata.file_name").distinct().take(MAX_NAMED_FILES + 1)
    if len(files) > MAX_NAMED_FILES:
        return rows
    file_names_sql = ", ".join(sql_literal(name) for (name,) in files)
    return rows.filter(
        f"_metadata.file_name IN ({file_names_sql})" if files else "false"
    )


def filter_by_run(rows: DataFrame, run_id: str) -> DataFrame:
    """Return the rows of one run. On a table partitioned by run, this reads a single partition."""
    return rows.filter(col(RUN_ID) == run_id)
