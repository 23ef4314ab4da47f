"""Deduplicate bronze by record key. Duplicates come from overlapping pages and repeated loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, xxhash64

from tierflow.errors import RowCountMismatchError, RunStateError
from tierflow.functions.basics import column, total
from tierflow.functions.keys import is_valid_key
from tierflow.operators.columns import add_missing_columns
from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize, materialize_with_metrics
from tierflow.spec import INGEST_DATE, RECORD_ID
from tierflow.storage.stores import Store

log = logging.getLogger(__name__)

TIE_BREAKERS = ("crash_date", "report_type", "crash_type", "injuries_total")


def quarantine_duplicates(
    bronze: Store,
    output: Store,
    quarantine: Store,
    key: str = RECORD_ID,
    tie_breakers: Sequence[str] = TIE_BREAKERS,
) -> DataFrame:
    """Write the earliest row for each key to `output` and its duplicates to `quarantine`.

    Both stores must be new. Ties are broken by `tie_breakers`, ascending with nulls last. Rows
    without a valid key are all kept. Returns the duplicated keys with their `copies` and `loads`
    counts.

    The row to keep is chosen by aggregating a few narrow columns and is identified by its file
    position. This avoids a window that sorts a hot key in one task, and distinguishes exact
    duplicates.
    """
    for store in (output, quarantine):
        if store.read_if_exists() is not None:
            raise RunStateError(
                f"{store.target} exists; writing to it again would double its rows"
            )
    bronze_df = bronze.read().withColumn("_place", _file_row_position())
    sort_keys = [
        expr for name in tie_breakers for expr in (column(name).isNull(), column(name))
    ]
    valid_df = add_missing_columns(bronze_df, tie_breakers).filter(is_valid_key(key))
    # Choosing the row to keep needs a sort but counting doesn't, so drop the many unique keys first.
    duplicate_keys = valid_df.groupBy(key).count().filter(col("count") > 1).select(key)
    duplicate_stats, metrics = materialize_with_metrics(
        lookup_join(valid_df, materialize(duplicate_keys), [key], "left_semi")
        .groupBy(key)
        .agg(
            F.min(struct(INGEST_DATE, *sort_keys, "_place"))["_place"].alias("_winner"),
            count("*").alias("copies"),
            count_distinct(INGEST_DATE).alias("loads"),
        )
        .filter(col("copies") > 1),
        surplus=total(col("copies") - 1),
    )
    joined = lookup_join(bronze_df, duplicate_stats.select(key, "_winner"), [key])
    should_keep = col("_winner").isNull() | (col("_winner") == col("_place"))
    output.append(joined.filter(should_keep).drop("_place", "_winner"))
    num_removed = quarantine.append(
        joined.filter(~should_keep).drop("_place", "_winner")
    )
    if num_removed != metrics["surplus"]:
        raise RowCountMismatchError(
            f"Found {metrics['surplus']:,} copies but removed {num_removed:,}"
        )
    log.info("Set aside %d copies of %d keys", num_removed, metrics["rows"])
    return duplicate_stats.drop("_winner")


def _file_row_position() -> Column:
    return struct(xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index")
