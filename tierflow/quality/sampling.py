"""Deterministic stratified sampling of records for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, sha1

from tierflow.functions.keys import is_valid_key
from tierflow.operators.joins import lookup_join
from tierflow.spec import INGEST_DATE, RECORD_ID


def draw_sample(
    rows: DataFrame,
    key: str = RECORD_ID,
    strata: Sequence[str] = (INGEST_DATE, "crash_type"),
    size: int = 20,
) -> DataFrame:
    """Return the `size` keys with the lowest SHA-1 hashes per stratum, with sampling weights.

    Ordering by hash makes the sample independent of row order and duplicates. Spark applies the
    limit within each task before the shuffle, so a skewed stratum sends only `size` rows per task.
    """
    keys_df = rows.filter(is_valid_key(key)).select(*strata, key).distinct()
    hash_rank = row_number().over(Window.partitionBy(*strata).orderBy(sha1(key)))
    sample_df = keys_df.withColumn("draw_no", hash_rank).filter(col("draw_no") <= size)
    stratum_sizes_df = keys_df.groupBy(*strata).agg(count("*").alias("stratum_ids"))
    weight = col("stratum_ids") / least("stratum_ids", lit(size))
    return lookup_join(sample_df, stratum_sizes_df, strata, "inner").withColumn(
        "weight", weight
    )
