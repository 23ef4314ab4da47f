"""Exact ranks, running sums and quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    row_number,
    spark_partition_id,
    sqrt,
    when,
)

from tierflow.functions.basics import ColumnOrName, total
from tierflow.operators.joins import lookup_join
from tierflow.runtime.frames import collect_bounded, create_small_df
from tierflow.runtime.scratch import materialize


def rank_with_running_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add a global rank, `place`, and the `running_sum` and `grand_total` of an integer column.

    Rows are range-partitioned by `order_by`, which must define a total order. Each partition is
    ranked independently, then offset by the row count and sum of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to keep them the same in both passes.
    partitioned_df = df.repartitionByRange(*order_by)
    ranged_df = materialize(partitioned_df.withColumn("_range", spark_partition_id()))
    partition_stats = collect_bounded(
        ranged_df.groupBy("_range").agg(F.count("*"), total(value_col)), "ranges"
    )
    offsets, row_offset, sum_offset = [], 0, 0
    for partition_id, count, subtotal in sorted(partition_stats):
        offsets.append((partition_id, row_offset, sum_offset))
        row_offset = row_offset + count
        sum_offset = sum_offset + subtotal
    offsets = create_small_df(
        df.sparkSession, offsets, "_range int, _rows bigint, _sum bigint"
    )

    cumulative_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    partition_window = cumulative_window.partitionBy("_range")
    return ranged_df.join(offsets, "_range").select(
        *df.columns,
        (col("_rows") + row_number().over(partition_window)).alias("place"),
        (col("_sum") + F.sum(value_col).over(partition_window)).alias("running_sum"),
        lit(sum_offset).cast("bigint").alias("grand_total"),
    )


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute `p<percentile>` columns per group, using the nearest rank, ceil(percentile * n / 100).

    Values must be non-negative integers. The first pass builds a histogram to find the bucket that
    contains each rank, and the second counts the values in only those buckets. Values are bucketed
    by integer square root, so the size of both windows depends on the square root of the largest
    value rather than on the size of the group.
    """
    bucketed_df = df.select(*group_cols, value_col).withColumn(
        "_bucket", floor(sqrt(value_col))
    )
    histogram_df = _with_preceding_count(
        bucketed_df.groupBy(*group_cols, "_bucket").count(), group_cols, "_bucket"
    )
    rank_in_bucket = expr("(_percent * _size + 99) div 100") - col("_before")
    targets_df = materialize(
        histogram_df.withColumn(
            "_size", F.sum("count").over(Window.partitionBy(*group_cols))
        )
        .withColumn("_percent", explode(lit(list(percentiles))))
        .withColumn("_position", rank_in_bucket)
        .filter(col("_position").between(1, col("count")))
        .select(*group_cols, "_bucket", "_percent", "_position")
    )
    target_cols = (*group_cols, "_percent", "_position")
    matched_df = lookup_join(bucketed_df, targets_df, [*group_cols, "_bucket"], "inner")
    value_counts_df = matched_df.groupBy(*target_cols, value_col).count()
    percentiles_df = _with_preceding_count(
        value_counts_df, target_cols, value_col
    ).filter((col("_position") - col("_before")).between(1, col("count")))

    def build_percentile_column(percentile: int) -> Column:
        return F.max(when(col("_percent") == percentile, col(value_col))).alias(
            f"p{percentile}"
        )

    return percentiles_df.groupBy(*group_cols).agg(
        *map(build_percentile_column, percentiles)
    )


def _with_preceding_count(
    counts_df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(order_by)
    )
    return counts_df.withColumn("_before", cumulative_count - col("count"))
