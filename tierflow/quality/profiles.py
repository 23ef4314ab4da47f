"""Profile raw columns across the whole table and between loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tierflow.functions.basics import column, zero_if_null, total
from tierflow.operators.joins import lookup_join
from tierflow.runtime.frames import create_small_df
from tierflow.runtime.scratch import materialize
from tierflow.sources.schedule import Schedule
from tierflow.spec import INGEST_DATE, RUN_ID

CATEGORY_COLUMNS = (
    "report_type",
    "crash_type",
    "collision_kind",
    "weather",
    "lighting",
    "hit_and_run",
)


def profile_text_columns(rows: DataFrame) -> DataFrame:
    """Return null, empty and exact distinct counts, length range and mode per string column.

    All columns are counted by value in one scan, so a frequent value is one row after the shuffle.
    """
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    value_counts = (
        rows.unpivot(
            [], [column(name) for name in string_columns], "column_name", "value"
        )
        .groupBy("column_name", "value")
        .count()
    )
    # Placeholder rows keep every column in the result when the table is empty.
    zero_counts = [(name, None, 0) for name in string_columns]
    zero_counts = create_small_df(
        rows.sparkSession, zero_counts, "c string, v string, n bigint"
    )

    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            total(when(value.isNull(), count)).alias("null_rows"),
            total(when(value == "", count)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(-most_frequent["rank"]).alias("top_rows"),
        )
    )


def profile_schema_evolution(table: DataFrame, schedule: Schedule) -> DataFrame:
    """Return the first and last run to populate each column, with non-null and null counts."""
    names = [name for name in table.columns if name != RUN_ID]
    run_counts_df = table.groupBy(RUN_ID).agg(
        F.count("*").alias("_rows"),
        *(F.count(column(name)).alias(name) for name in names),
    )
    non_null_counts_df = run_counts_df.unpivot(
        [RUN_ID, "_rows"], None, "column_name", "filled"
    )
    populated_run_no = when(col("filled") > 0, col("run_no"))
    return (
        non_null_counts_df.join(schedule.to_frame(table.sparkSession), RUN_ID)
        .groupBy("column_name")
        .agg(
            min_by(RUN_ID, populated_run_no).alias("added_by"),
            max_by(RUN_ID, populated_run_no).alias("last_sent_by"),
            F.sum("filled").alias("filled_rows"),
            F.sum(col("_rows") - col("filled")).alias("null_rows"),
        )
    )


def drift_by_load(
    landed: DataFrame, names: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compare each load after the first with all prior loads, per categorical column.

    `distance` is the total variation distance between the two distributions. It equals the sum of
    the increases in share, so only values present in a load need a row, not every value ever seen.
    """
    value_counts_df = materialize(
        landed.unpivot(INGEST_DATE, list(names), "column_name", "value")
        .groupBy(INGEST_DATE, "column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    load_keys = (INGEST_DATE, "column_name")
    # In both windows, each partition has at most one row per load.
    prior_window = Window.orderBy(INGEST_DATE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    load_sizes_df = (
        value_counts_df.groupBy(*load_keys)
        .agg(F.sum("rows").alias("size"))
        .withColumn(
            "earlier_size", F.sum("size").over(prior_window.partitionBy("column_name"))
        )
        .filter(col("earlier_size").isNotNull())
    )
    earlier_rows = F.sum("rows").over(prior_window.partitionBy("column_name", "value"))

    is_new = col("earlier_rows").isNull()
    share_delta = col("rows") / col("size") - zero_if_null("earlier_rows") / col(
        "earlier_size"
    )
    return (
        lookup_join(
            value_counts_df.withColumn("earlier_rows", earlier_rows),
            load_sizes_df,
            load_keys,
            "inner",
        )
        .groupBy(*load_keys)
        .agg(
            count_if(is_new).alias("new_values"),
            total(when(is_new, col("rows"))).alias("new_value_rows"),
            least(F.sum(greatest(share_delta, lit(0.0))), lit(1.0)).alias("distance"),
        )
    )
