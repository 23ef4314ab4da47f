"""Compact the small files that repeated appends leave in a partition into a few large ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from tierflow.operators.joins import lookup_join
from tierflow.runtime.frames import collect_bounded, create_small_df
from tierflow.runtime.scratch import materialize
from tierflow.storage.rewrite import finish_pending_rewrites, rewrite_partitions
from tierflow.storage.stores import Store

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
# Partitions are rewritten in batches of about a terabyte to bound the shuffle and the staged copy.
FILES_PER_REWRITE = 8_000


def get_partition_sizes(store: Store) -> DataFrame:
    """Return the `files`, `bytes` and `rows` of each partition without reading column data."""
    partition_cols = list(store.layout.partition_by)
    if (df := store.read_if_exists()) is None:
        return store.read().selectExpr(
            *partition_cols, "0L AS files", "0L AS bytes", "0L AS rows"
        )
    return (
        df.select(*partition_cols, "_metadata.file_path", "_metadata.file_size")
        .groupBy(*partition_cols, "file_path", "file_size")
        .count()
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def compact(store: Store, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite only the partitions that have more files than their size requires.

    Rows and ingest timestamps are unchanged, so curation doesn't reprocess them. Old files are
    deleted only after the staged copy's row count is verified. Returns the result of
    `get_partition_sizes` from before compaction.
    """
    finish_pending_rewrites(store)
    sizes_before = materialize(get_partition_sizes(store))
    sizes = sizes_before.withColumn("wanted", ceil(col("bytes") / target_file_bytes))
    fragmented = collect_bounded(
        sizes.filter(col("files") > col("wanted")), "partitions"
    )

    batch, num_files = [], 0
    for partition in fragmented:
        if batch and num_files + partition.wanted > FILES_PER_REWRITE:
            _compact_partitions(store, batch)
            batch, num_files = [], 0
        batch.append(partition)
        num_files += partition.wanted
    _compact_partitions(store, batch)
    return sizes_before


def _compact_partitions(store: Store, partition_stats: list[Row]) -> None:
    partition_cols = store.layout.partition_by
    partitions, task_ranges, num_tasks = [], [], 0
    for row in partition_stats:
        partitions.append(tuple(row[name] for name in partition_cols))
        task_ranges.append((*partitions[-1], num_tasks, row.wanted))
        num_tasks += row.wanted

    def repartition_by_output_file(staged: DataFrame) -> DataFrame:
        key_ddl = ", ".join(f"{name} {dtype}" for name, dtype in partition_cols.items())
        ranges_df = create_small_df(
            store.spark, task_ranges, f"{key_ddl}, _first int, _files int"
        )
        row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        task_id = (col("_first") + pmod("_place", "_files")).cast("int")
        joined = lookup_join(
            staged.withColumn("_place", row_hash), ranges_df, list(partition_cols)
        )
        return joined.repartitionById(num_tasks, task_id).drop(
            "_place", "_first", "_files"
        )

    df = store.read().filter(store.layout.within(partitions))
    expected_rows = sum(row.rows for row in partition_stats)
    rewrite_partitions(store, partitions, df, expected_rows, repartition_by_output_file)
    log.info(
        "Compacted %d partitions of %s into %d files",
        len(partitions),
        store.target,
        num_tasks,
    )
