"""Approximate percentiles of the delay from crash to ingestion, using quantile sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping,
    percentile_approx,
    unix_micros,
)

from tierflow.functions.record_fields import crash_time, region
from tierflow.runtime.frames import create_small_df
from tierflow.spec import INGEST_DATE

PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 2_000
MICROS_PER_HOUR = 3_600_000_000


def landing_delays(landed: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 ingestion delay in hours, per region and overall."""
    delay_hours = (
        unix_micros(INGEST_DATE) - unix_micros(crash_time())
    ) / MICROS_PER_HOUR
    # A null row doesn't affect the aggregates, but guarantees an overall row for empty input.
    placeholder = create_small_df(
        landed.sparkSession, [(None, None)], "region string, hours double"
    )
    return (
        placeholder.union(landed.select(region(), delay_hours))
        .rollup("region")
        .agg(
            (grouping("region") == 1).alias("overall"),
            count("hours").alias("crash_records"),
            percentile_approx("hours", [p / 100 for p in PERCENTILES], ACCURACY).alias(
                "estimates"
            ),
        )
        .filter(col("overall") | (col("crash_records") > 0))
        .select(
            "overall",
            "region",
            "crash_records",
            *(
                get("estimates", i).alias(f"p{p}_hours")
                for i, p in enumerate(PERCENTILES)
            ),
        )
    )
