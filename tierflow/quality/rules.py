"""Cross-field consistency rules for raw records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    dayofweek,
    get,
    hour,
    month,
    try_divide,
    when,
)

from tierflow.functions.basics import all_of, alias_columns, total
from tierflow.functions.calendar import calendar_fields
from tierflow.plans.gold import ID, summarize_by_feed_calendar
from tierflow.plans.silver import parse_bronze_rows
from tierflow.spec import INGEST_DATE, INJURY_GRADES, RECORD_ID, TRAFFIC_SPEC, FeedSpec

COORDINATE_TOLERANCE_DEGREES = 1e-7


def key_conflicts(landed: DataFrame, spec: FeedSpec = TRAFFIC_SPEC) -> DataFrame:
    """Find groups whose rows have conflicting year, month or weekday values from the feed.

    `variants` counts the distinct combinations. `wrong_rows` counts the rows that don't match the
    group's date, and is null if that date is null.
    """
    expected_calendar = zip(
        spec.calendar, calendar_fields(spec.event_time), strict=True
    )
    is_consistent = all_of(
        col(name).eqNullSafe(expected) for name, expected in expected_calendar
    )
    mismatch_count = total(when(~is_consistent, col(spec.count)))
    return (
        summarize_by_feed_calendar(parse_bronze_rows(landed, spec), spec)
        .groupBy(ID, *spec.group)
        .agg(
            count("*").alias("variants"),
            F.sum(spec.count).alias(spec.count),
            when(col(spec.event_time).isNotNull(), mismatch_count).alias("wrong_rows"),
        )
        .filter(col("variants") > 1)
    )


def consistency_rules() -> dict[str, Column]:
    """Return named predicates over parsed rows; each is null if a required input is null."""
    crash_time = col("crash_timestamp")
    injury_grade_sum = sum(col(grade).cast("bigint") for grade in INJURY_GRADES)
    injuries = col("injuries_total")
    fatalities = col("injuries_fatal")
    return {
        "injury_sum": injuries == injury_grade_sum,
        "not_negative": when(
            injuries.isNotNull() & fatalities.isNotNull(),
            (injuries >= 0) & (fatalities >= 0),
        ),
        "notified_after": col("timestamp_police_notified") >= crash_time,
        "month": col("crash_month") == month(crash_time),
        "weekday": col("crash_day_of_week") == dayofweek(crash_time),
        "hour": col("crash_hour") == hour(crash_time),
    }


def score_loads(landed: DataFrame) -> DataFrame:
    """Count `passed`, `failed` and `unchecked` rows per load and rule, with the failure rate."""
    rules = consistency_rules()
    # Aggregate before unpivoting, since a load has few distinct combinations of rule results.
    results_df = (
        parse_bronze_rows(landed).groupBy(INGEST_DATE, *alias_columns(rules)).count()
    )
    rule_passed = col("holds")
    row_count = col("count")
    return (
        results_df.unpivot([INGEST_DATE, "count"], list(rules), "rule", "holds")
        .groupBy(INGEST_DATE, "rule")
        .agg(
            total(when(rule_passed, row_count)).alias("passed"),
            total(when(~rule_passed, row_count)).alias("failed"),
            total(when(rule_passed.isNull(), row_count)).alias("unchecked"),
        )
        .withColumn("failure_rate", try_divide("failed", col("passed") + col("failed")))
    )


def check_locations(landed: DataFrame) -> DataFrame:
    """Parse each record's location and add a `status` comparing it with latitude and longitude."""
    x = get("location.coordinates", 0)
    y = get("location.coordinates", 1)
    longitude = col("longitude")
    latitude = col("latitude")

    def matches_coordinates(expected_x: Column, expected_y: Column) -> Column:
        return (F.abs(x - expected_x) <= COORDINATE_TOLERANCE_DEGREES) & (
            F.abs(y - expected_y) <= COORDINATE_TOLERANCE_DEGREES
        )

    status = (
        when(col("location").isNull(), "absent")
        .when(x.isNull() | y.isNull(), "malformed")
        .when(longitude.isNull() | latitude.isNull(), "unchecked")
        .when(matches_coordinates(longitude, latitude), "match")
        .when(matches_coordinates(latitude, longitude), "swapped")
        .otherwise("mismatch")
    )
    return parse_bronze_rows(landed).select(
        RECORD_ID,
        col("location.type").alias("location_type"),
        array_size("location.coordinates").alias("coordinate_count"),
        x.alias("location_x"),
        y.alias("location_y"),
        status.alias("status"),
    )
