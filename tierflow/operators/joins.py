"""Skew-tolerant joins that stay parallel when a hot key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tierflow.functions.basics import all_of, column
from tierflow.runtime.scratch import materialize_with_metrics

ROWS_PER_SALT_BUCKET = 1_000


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with at most a few rows per key, using null-safe equality.

    `how` is "left", "inner", "left_semi" or "left_anti". Spark broadcasts the table if it is under
    the broadcast threshold and shuffles both sides otherwise.

    Adaptive query execution can split a hot key in `df` across tasks only when both sides come
    directly from a shuffle. A plain equi-join would reuse the shuffle of the aggregation that built
    the table, putting the whole hot key in one task. Null-safe join keys hash differently from
    grouping keys, which forces a separate shuffle of the table.
    """
    key_aliases = {key: f"_lookup_{i}" for i, key in enumerate(on)}
    condition = all_of(
        column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()
    )
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_many_to_many(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join on a key that may have many distinct rows on both sides, salting hot keys.

    Such a key has few input bytes but many matches, so Spark doesn't detect it as skewed. Its right
    rows are hashed into salt buckets of about `rows_per_lane` rows, and its left rows are replicated
    to every bucket.
    """
    buckets_per_key = ceil(count("*") / rows_per_lane).alias("_lanes")
    hot_keys_df, metrics = materialize_with_metrics(
        right_df.groupBy(key).agg(buckets_per_key).filter(col("_lanes") > 1)
    )
    if not metrics["rows"]:
        return left_df.join(right_df, key)

    num_buckets = coalesce("_lanes", lit(1))
    salt = pmod(xxhash64(*right_df.columns), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_df = lookup_join(right_df, hot_keys_df, [key]).select(
        *right_df.columns, salt.alias("_lane")
    )
    replicated_df = lookup_join(left_df, hot_keys_df, [key]).select(
        *left_df.columns, all_salts.alias("_lane")
    )
    return replicated_df.join(salted_df.hint("merge"), [key, "_lane"]).drop("_lane")
