"""Physical layout of a directory or table: partitioning, clustering and bucketing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.basics import all_of, any_of, column
from tierflow.operators.clustering import repartition_by_salted_range
from tierflow.runtime.frames import collect_bounded

# The values of the partition columns. Null is a valid partition value.
Partition = tuple[int | str | None, ...]
# Parquet split size small enough for a single task to sort in memory.
COPY_BYTES = "16m"


@dataclass(frozen=True)
class Layout:
    """Partitioning, clustering and bucketing configuration for a store.

    Attributes:
        partition_by: Maps each partition column to its type, "int" or "string".
        cluster_by: Clustering keys that order the files within a partition.
        bucket_by: Bucket column and number of hash buckets. Only tables preserve bucketing.
    """

    partition_by: Mapping[str, str] = field(default_factory=dict)
    cluster_by: tuple[str, ...] = ()
    bucket_by: tuple[str, int] | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        """The partition and clustering columns required by every write, in sort order."""
        return tuple(dict.fromkeys((*self.partition_by, *self.cluster_by)))

    @property
    def shuffle_settings(self) -> dict[str, str]:
        """Session settings for writing the output of `distribute`."""
        if self.cluster_by or not self.partition_by:
            return {}
        # Limit AQE coalescing, or one task would write every partition of a small load serially.
        return {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}

    @property
    def copy_settings(self) -> dict[str, str]:
        """Session settings for writing directly from a file scan, without `distribute`."""
        # Read each clustered file in its own task so that copying does not widen its key range.
        return {
            "spark.sql.files.maxPartitionBytes": COPY_BYTES,
            "spark.sql.files.openCostInBytes": (
                COPY_BYTES if self.cluster_by else "256k"
            ),
        }

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition to minimize output files while spreading skewed partitions across tasks."""
        if self.bucket_by:
            bucket_col, num_buckets = self.bucket_by
            return df.repartition(num_buckets, column(bucket_col))
        if self.cluster_by:
            return repartition_by_salted_range(df, self.keys)
        if self.partition_by:
            return df.hint("rebalance", *self.partition_by)
        return df

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in `df`."""
        partitions_df = df.select(*self.partition_by).distinct()
        return [tuple(row) for row in collect_bounded(partitions_df, "partitions")]

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Build a filter for exactly these partitions, so Spark prunes before listing files."""
        *parent_cols, leaf_col = map(F.col, self.partition_by)
        leaf_values = defaultdict(set)
        for *prefix, value in partitions:
            leaf_values[tuple(prefix)].add(value)
        return any_of(
            all_of(
                [
                    *(col.eqNullSafe(v) for col, v in zip(parent_cols, prefix)),
                    _null_safe_isin(leaf_col, values),
                ]
            )
            for prefix, values in leaf_values.items()
        )


def _null_safe_isin(col: Column, values: set) -> Column:
    in_values = col.isin(sorted(values - {None}))
    return in_values | col.isNull() if None in values else in_values
