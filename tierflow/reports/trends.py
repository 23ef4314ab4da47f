"""Daily, monthly and yearly trends in record counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dayofweek,
    get,
    greatest,
    lit,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    year,
)

from tierflow.functions.basics import zero_if_null, total
from tierflow.functions.calendar import month_index, month_start
from tierflow.functions.record_fields import total_injuries, region
from tierflow.operators.placing import filter_valid_dates
from tierflow.runtime.scratch import materialize_with_metrics
from tierflow.spec import INGEST_DATE

BASELINE_WEEKS = 8
SPIKE_SCORE_THRESHOLD = 3
SPIKE_RATIO_THRESHOLD = 1.5


def _aggregate_by_region(landed: DataFrame, period: Column) -> DataFrame:
    return (
        filter_valid_dates(landed)
        .groupBy(region().alias("region"), period)
        .agg(
            count("*").alias("crash_records"), total(total_injuries()).alias("injuries")
        )
    )


def trailing_totals(landed: DataFrame) -> DataFrame:
    """Count daily records and injuries per region, with rolling 7 and 28 calendar day totals."""
    daily_window = Window.partitionBy("region").orderBy(unix_date("crash_date"))

    def rolling_sum(days: int, col_name: str) -> Column:
        return F.sum(col_name).over(daily_window.rangeBetween(1 - days, 0))

    return _aggregate_by_region(landed, col("crash_date")).withColumns(
        {
            "records_7d": rolling_sum(7, "crash_records"),
            "records_28d": rolling_sum(28, "crash_records"),
            "injuries_28d": rolling_sum(28, "injuries"),
        }
    )


def compare_with_prior_year(landed: DataFrame, outlines: DataFrame) -> DataFrame:
    """Compare each region's monthly totals year over year, and add year-to-date injuries."""
    monthly_window = Window.partitionBy("region").orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy("region", year("month_start")).orderBy(
        "month_start"
    )

    def prior_year_total(col_name: str) -> Column:
        return zero_if_null(F.sum(col_name).over(monthly_window.rangeBetween(-12, -12)))

    region_names = outlines.select(col("region_code").alias("region"), "region_name")
    monthly_totals = _aggregate_by_region(
        landed, month_start("crash_date").alias("month_start")
    )
    return monthly_totals.join(region_names, "region", "left").select(
        "region",
        "month_start",
        "region_name",
        "crash_records",
        "injuries",
        prior_year_total("crash_records").alias("prior_records"),
        prior_year_total("injuries").alias("prior_injuries"),
        try_divide("crash_records", prior_year_total("crash_records")).alias(
            "records_ratio"
        ),
        F.sum("injuries").over(ytd_window).alias("injuries_ytd"),
    )


def find_spikes(landed: DataFrame) -> DataFrame:
    """Score each day against the median of the same weekday over the previous eight weeks.

    The score is the excess in Poisson standard deviations. The first eight weeks aren't scored.
    """
    epoch_day = unix_date("crash_date")
    daily_counts, metrics = materialize_with_metrics(
        filter_valid_dates(landed)
        .groupBy("crash_date")
        .agg(count("*").alias("crash_records")),
        first_day=F.min(epoch_day),
    )
    weekday_window = Window.partitionBy(dayofweek("crash_date")).orderBy(epoch_day)
    baseline_window = weekday_window.rangeBetween(-7 * BASELINE_WEEKS, -7)
    baseline_counts = collect_list("crash_records").over(baseline_window)

    # Sort descending so that days without records act as zeros past the end of the array.
    sorted_counts = sort_array("earlier", asc=False)
    upper, lower = (
        zero_if_null(get(sorted_counts, BASELINE_WEEKS // 2 - i)) for i in (1, 0)
    )
    observed = col("crash_records")
    expected = (upper + lower) / 2
    score = (observed - expected) / sqrt(greatest(expected, lit(1)))
    return (
        daily_counts.withColumn("earlier", baseline_counts)
        .filter(epoch_day - lit(metrics["first_day"]) >= 7 * BASELINE_WEEKS)
        .select(
            "crash_date",
            observed,
            expected.alias("expected"),
            score.alias("score"),
            (
                (score >= SPIKE_SCORE_THRESHOLD)
                & (observed >= SPIKE_RATIO_THRESHOLD * expected)
            ).alias("is_spike"),
        )
    )


def count_arrivals_by_delay(landed: DataFrame) -> DataFrame:
    """Count records as `arrived`, by crash month and ingestion delay in calendar months."""
    delay = greatest(month_index(INGEST_DATE) - month_index("crash_date"), lit(0))
    return (
        filter_valid_dates(landed)
        .groupBy(
            month_start("crash_date").alias("month_start"), delay.alias("months_late")
        )
        .agg(count("*").alias("arrived"))
    )


def completeness_over_time(landed: DataFrame) -> DataFrame:
    """Compute each crash month's completeness by ingestion delay, to show when totals stabilize."""
    month_window = Window.partitionBy("month_start")
    cumulative = F.sum("arrived").over(month_window.orderBy("months_late"))
    return count_arrivals_by_delay(landed).withColumns(
        {
            "arrived_so_far": cumulative,
            "share_so_far": cumulative / F.sum("arrived").over(month_window),
        }
    )
