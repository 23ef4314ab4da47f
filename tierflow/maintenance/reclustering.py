"""Restore a table's clustering where appends have left files with overlapping key ranges."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tierflow.operators.joins import lookup_join
from tierflow.runtime.frames import collect_bounded
from tierflow.runtime.scratch import materialize
from tierflow.storage.clustered import get_file_key_ranges
from tierflow.storage.rewrite import finish_pending_rewrites, rewrite_partitions
from tierflow.storage.stores import Store

log = logging.getLogger(__name__)

MAX_OVERLAP_DEPTH = 2


def compute_overlap_depths(store: Store) -> DataFrame:
    """Return the `files` and `rows` counts and the overlap `depth` of each partition.

    Depth is the maximum number of files whose key ranges overlap, and so the number a lookup may
    have to open; 1 is ideal. Ranges that only share a boundary, as when a hot key spans several
    files, don't count as overlapping.
    """
    partition_cols = list(store.layout.partition_by)
    endpoints = array(
        struct(col("low").alias("key"), lit(1).alias("step")),
        struct(col("high").alias("key"), lit(-1).alias("step")),
    )
    # Sweep line over the range endpoints. The window processes only two rows per file.
    open_files = F.sum("step").over(Window.partitionBy(*partition_cols).orderBy("key"))
    is_range_start = col("step") == 1
    return (
        get_file_key_ranges(store)
        .select(*partition_cols, "rows", inline(endpoints))
        .withColumn("open_files", open_files)
        .groupBy(*partition_cols)
        .agg(
            count_if(is_range_start).alias("files"),
            F.sum(when(is_range_start, col("rows"))).alias("rows"),
            greatest(F.max("open_files"), lit(1)).alias("depth"),
        )
    )


def recluster(store: Store, max_depth: int = MAX_OVERLAP_DEPTH) -> DataFrame:
    """Rewrite partitions whose overlap depth exceeds `max_depth`, sorted by clustering key.

    A partition is the smallest unit Spark can overwrite: a quarter of a run's timestamps in silver,
    and a year of dates in gold. Returns one row per partition, with a `rewritten` flag and its file
    count, depth and row count before and after.
    """
    finish_pending_rewrites(store)
    partition_cols = list(store.layout.partition_by)
    before_df = materialize(
        compute_overlap_depths(store).withColumn("rewritten", col("depth") > max_depth)
    )
    overlapping_stats = collect_bounded(before_df.filter("rewritten"), "partitions")
    partitions = [
        tuple(row[name] for name in partition_cols) for row in overlapping_stats
    ]
    rewrite_df = store.read().filter(store.layout.within(partitions))
    rewrite_partitions(
        store, partitions, rewrite_df, sum(row.rows for row in overlapping_stats)
    )
    log.info("Reclustered %d partitions of %s", len(partitions), store.target)

    def add_suffix(stats_df: DataFrame, suffix: str) -> DataFrame:
        return stats_df.withColumnsRenamed(
            {n: f"{n}_{suffix}" for n in ("files", "depth", "rows")}
        )

    return lookup_join(
        add_suffix(before_df, "before"),
        add_suffix(compute_overlap_depths(store), "after"),
        partition_cols,
    )
