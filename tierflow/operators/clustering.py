"""Range-partition rows so that nearby keys are written to the same file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tierflow.operators.columns import require_columns


def repartition_by_salted_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by the keys, with a salt that splits skewed keys across tasks.

    The salt is the input partition ID. Unlike a random salt, it is stable across task retries, and
    unlike a hash, it also splits identical rows.
    """
    require_columns(df, keys)
    salt_col = "_input_partition"
    return (
        df.withColumn(salt_col, spark_partition_id())
        .repartitionByRange(*keys, salt_col)
        .drop(salt_col)
    )


def repartition_by_disjoint_range(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition into at most `num_partitions` disjoint key ranges of roughly equal size.

    Rows with equal keys share a partition, so a reader finds any key in exactly one file.
    """
    require_columns(df, keys)
    return df.repartitionByRange(num_partitions, *keys)
