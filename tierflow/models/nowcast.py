"""Estimate each month's final record count by the chain-ladder method of claims reserving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from tierflow.functions.basics import alias_columns, total
from tierflow.functions.calendar import month_index, month_start
from tierflow.operators.placing import filter_valid_dates
from tierflow.runtime.scratch import materialize_with_metrics
from tierflow.spec import INGEST_DATE


def nowcast_months(landed: DataFrame) -> DataFrame:
    """Scale each crash month's count by the cumulative development factor for its age.

    Factors are estimated from older months. Months before the first load are excluded: they were
    backfilled all at once, so they carry no information about reporting delays.
    """
    month_exprs = {
        "month_start": month_start("crash_date"),
        "landed": month_index(INGEST_DATE),
    }
    arrivals_df, ingest_range = materialize_with_metrics(
        filter_valid_dates(landed).groupBy(*alias_columns(month_exprs)).count(),
        first=F.min("landed"),
        last=F.max("landed"),
    )
    month, age, delay, step = month_index("month_start"), *map(
        col, ("age", "delay", "step")
    )
    triangle_df = arrivals_df.filter(
        month.between(lit(ingest_range["first"]), lit(ingest_range["last"]))
    ).select(
        "month_start",
        (lit(ingest_range["last"]) - month).alias("age"),
        greatest(col("landed") - month, lit(0)).alias("delay"),
        "count",
    )

    # Step k is the development from age k to k + 1, estimated from months older than k.
    # The unpartitioned window processes only one row per month of age.
    link_ratio = try_divide(
        total(when(delay <= step + 1, col("count"))),
        total(when(delay <= step, col("count"))),
    )
    factors_df = (
        triangle_df.filter(age > 0)
        .withColumn("step", explode(sequence(lit(0), age - 1)))
        .groupBy(step)
        .agg(coalesce(link_ratio, lit(1.0)).alias("growth"))
        .select(
            step.alias("age"),
            product("growth").over(Window.orderBy(-step)).alias("factor"),
        )
    )
    factor = coalesce("factor", lit(1.0))
    return (
        triangle_df.groupBy("month_start", age)
        .agg(F.sum("count").alias("reported"))
        .join(factors_df, "age", "left")
        .select(
            "month_start",
            age,
            "reported",
            factor.alias("factor"),
            (col("reported") * factor).alias("expected_final"),
        )
    )
