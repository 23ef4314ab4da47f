"""Write files with disjoint key ranges and inspect the key ranges of existing files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tierflow.operators.clustering import repartition_by_disjoint_range
from tierflow.runtime.frames import collect_bounded, create_small_df
from tierflow.storage.stores import Store

FILE_COL = "file"


def write_clustered(
    df: DataFrame,
    store: Store,
    max_files: int,
    convert: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Append `df` as at most `max_files` files with disjoint ranges of the store's keys.

    The input is evaluated twice, first to compute the range boundaries. Put expensive projections
    that the keys don't depend on in `convert`, which is applied only after the shuffle.
    """
    return store.append(
        convert(repartition_by_disjoint_range(df, store.layout.keys, max_files)),
        shuffle=False,
    )


def read_with_file_path(store: Store) -> DataFrame:
    """Read the store, adding each row's source file path as `file`."""
    return store.read().withColumn(FILE_COL, col("_metadata.file_path"))


def get_file_key_ranges(store: Store) -> DataFrame:
    """Return each file's partition, row count (`rows`) and clustering key range (`low`, `high`)."""
    cluster_key = struct(*store.layout.cluster_by)
    return (
        read_with_file_path(store)
        .groupBy(*store.layout.partition_by, FILE_COL)
        .agg(
            count("*").alias("rows"),
            F.min(cluster_key).alias("low"),
            F.max(cluster_key).alias("high"),
        )
    )


def read_with_file_numbers(store: Store) -> DataFrame:
    """Read the store, adding `file_no`, a 1-based file index ordered by each file's first key."""
    first_rows_df = read_with_file_path(store).filter(col("_metadata.row_index") == 0)
    files = collect_bounded(
        first_rows_df.orderBy(*store.layout.keys, FILE_COL).select(FILE_COL), "files"
    )
    numbered_files = [(path, file_no) for file_no, (path,) in enumerate(files, start=1)]
    file_numbers_df = create_small_df(
        store.spark, numbered_files, f"{FILE_COL} string, file_no int"
    )
    return read_with_file_path(store).join(file_numbers_df, FILE_COL).drop(FILE_COL)
