"""Record and injury breakdowns by type, hour of the week, speed limit and reporting delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dayofweek,
    grouping_id,
    hour,
    try_divide,
    when,
    year,
)

from tierflow.functions.basics import all_of, zero_if_null
from tierflow.functions.record_fields import (
    crash_time,
    notification_delay_millis,
    total_injuries,
)
from tierflow.operators.joins import lookup_join
from tierflow.operators.ranking import exact_percentiles
from tierflow.plans.gold import measures
from tierflow.plans.silver import parse_bronze_rows
from tierflow.runtime.scratch import materialize
from tierflow.spec import INJURY_GRADES, TRAFFIC_SPEC
from tierflow.times import MILLIS_PER_MINUTE

SEVERITIES = ("fatal", "severe", "slight", "unhurt", "unknown")
LAG_PERCENTILES = (50, 90, 99)


def subtotals(landed: DataFrame) -> DataFrame:
    """Compute a cube of the gold measures over year, report type and crash type.

    `level` is the grouping ID: these dimensions add 4, 2 and 1 respectively when rolled up. The
    input is pre-aggregated so that the cube doesn't expand the raw records eightfold.
    """
    dimensions = (TRAFFIC_SPEC.year, *TRAFFIC_SPEC.categories)
    return (
        parse_bronze_rows(landed)
        .groupBy(*dimensions)
        .agg(*measures())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            *(F.sum(name).alias(name) for name in TRAFFIC_SPEC.measures),
        )
        .select("level", *dimensions, *TRAFFIC_SPEC.measures)
    )


def by_hour_of_week(landed: DataFrame) -> DataFrame:
    """Compute the share of records and the injury rate for each of the week's 168 hours."""
    crash_ts, injuries = col("time"), col("hurt")
    counts = (
        landed.select(crash_time().alias("time"), total_injuries().alias("hurt"))
        .groupBy(dayofweek(crash_ts).alias("weekday"), hour(crash_ts).alias("hour"))
        .agg(
            count("*").alias("records"),
            count_if(injuries >= 0).alias("known"),
            count_if(injuries > 0).alias("injured"),
        )
    )
    hours = landed.sparkSession.range(7 * 24, numPartitions=1)
    hours = hours.selectExpr(
        "int(id div 24 + 1) AS weekday", "int(pmod(id, 24)) AS hour"
    )
    # An unpartitioned window is safe here because there are only 168 rows.
    total_records = F.sum("records").over(Window.partitionBy())
    return hours.join(counts, ["weekday", "hour"], "left").select(
        "weekday",
        "hour",
        zero_if_null("records").alias("crash_records"),
        try_divide(zero_if_null("records"), total_records).alias("share"),
        zero_if_null("known").alias("known_records"),
        zero_if_null("injured").alias("injury_records"),
        try_divide("injured", "known").alias("injury_rate"),
    )


def severity_by_speed_limit(landed: DataFrame) -> DataFrame:
    """Count records by their most severe injury for each posted speed limit."""
    fatal, severe, evident, reported = grades = [col(name) for name in INJURY_GRADES]
    severity = (
        when(fatal > 0, "fatal")
        .when(severe > 0, "severe")
        .when((evident > 0) | (reported > 0), "slight")
        .when(all_of(grade == 0 for grade in grades), "unhurt")
        .otherwise("unknown")
    )
    rate = (col("fatal_records") + col("severe_records")) / col("crash_records")
    return (
        parse_bronze_rows(landed)
        .select("posted_speed_limit", severity.alias("worst"))
        .groupBy("posted_speed_limit")
        .agg(
            count("*").alias("crash_records"),
            *(
                count_if(col("worst") == name).alias(f"{name}_records")
                for name in SEVERITIES
            ),
        )
        .withColumn("fatal_or_severe_rate", rate)
    )


def notification_delays(landed: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of notification lag per crash year and report type.

    Reports dated before their crash are counted as `negative_lags` and otherwise excluded.
    """
    group_cols = ("crash_year", "report_type")
    lag = col("lag")
    # Materialize a narrow projection so the three passes below don't each parse both timestamps.
    lags = materialize(
        landed.select(
            year(crash_time()).alias("crash_year"),
            "report_type",
            notification_delay_millis().alias("lag"),
        )
    ).filter(lag.isNotNull())
    totals = lags.groupBy(*group_cols).agg(
        count_if(lag >= 0).alias("lags"),
        count_if(lag < 0).alias("negative_lags"),
        (avg(when(lag >= 0, lag)) / MILLIS_PER_MINUTE).alias("mean_minutes"),
    )
    percentiles = exact_percentiles(
        lags.filter(lag >= 0), group_cols, "lag", LAG_PERCENTILES
    )
    return lookup_join(totals, percentiles, group_cols).select(
        *totals.columns,
        *(
            (col(f"p{p}") / MILLIS_PER_MINUTE).alias(f"p{p}_minutes")
            for p in LAG_PERCENTILES
        ),
    )
