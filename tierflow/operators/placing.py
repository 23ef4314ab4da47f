"""Filter raw crash records to those with a valid timestamp, street address or coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tierflow.functions.parsing import parse_number
from tierflow.functions.record_fields import block, crash_time, street
from tierflow.operators.columns import with_columns_no_pushdown


def filter_valid_timestamps(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a parseable crash time, adding it as `crash_timestamp`."""
    parsed_df = with_columns_no_pushdown(raw_df, crash_timestamp=crash_time())
    return parsed_df.filter(col("crash_timestamp").isNotNull())


def filter_valid_dates(raw_df: DataFrame) -> DataFrame:
    """Apply `filter_valid_timestamps` and set `crash_date` to the date of `crash_timestamp`."""
    return filter_valid_timestamps(raw_df).withColumn(
        "crash_date", to_date("crash_timestamp")
    )


def filter_valid_addresses(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a valid street and block, adding them as `street` and `block`."""
    parsed_df = with_columns_no_pushdown(raw_df, street=street(), block=block())
    return parsed_df.filter(col("street").isNotNull() & (col("block") >= 0))


def filter_valid_coordinates(raw_df: DataFrame) -> DataFrame:
    """Parse coordinates as doubles and keep in-range rows. Drop (0, 0), the feed's null sentinel."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    parsed_df = with_columns_no_pushdown(
        raw_df, latitude=parse_number("latitude"), longitude=parse_number("longitude")
    )
    return parsed_df.filter(in_range & ((latitude != 0) | (longitude != 0)))
