"""Street and block rankings by injury count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, greatest, lit, row_number

from tierflow.functions.basics import total
from tierflow.functions.parsing import parse_int
from tierflow.functions.record_fields import total_injuries, region, street
from tierflow.operators.placing import filter_valid_addresses
from tierflow.operators.ranking import rank_with_running_sum

HARM_FIELDS = ("injuries_fatal", "injuries_incapacitating")


def worst_streets(landed: DataFrame, places: int = 5) -> DataFrame:
    """Return the top `places` streets by injury count in each region and year.

    Spark applies the top-N limit within each task before it shuffles for the ranking.
    """
    rank_window = Window.partitionBy("region", "crash_year").orderBy(
        desc("injuries"), desc("crash_records"), "street"
    )
    return (
        landed.groupBy(region().alias("region"), "crash_year", street().alias("street"))
        .agg(
            count("*").alias("crash_records"), total(total_injuries()).alias("injuries")
        )
        .dropna(subset=["region", "crash_year", "street"])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("region", "crash_year", "place", "street", "crash_records", "injuries")
    )


def rank_blocks_by_harm(landed: DataFrame) -> DataFrame:
    """Rank street blocks by their number of fatal and incapacitating injuries.

    `in_network` flags the smallest set of blocks that accounts for at least half of the total.
    """
    severe_injuries = sum(
        total(greatest(parse_int(name), lit(0))) for name in HARM_FIELDS
    )
    blocks = (
        filter_valid_addresses(landed)
        .groupBy("street", "block")
        .agg(count("*").alias("crash_records"), severe_injuries.alias("harm"))
        .filter(col("harm") > 0)
    )
    running_sum = col("running_sum")
    grand_total = col("grand_total")
    return rank_with_running_sum(
        blocks, [desc("harm"), "street", "block"], "harm"
    ).select(
        *blocks.columns,
        "place",
        (running_sum / grand_total).alias("cumulative_share"),
        ((running_sum - col("harm")) * 2 < grand_total).alias("in_network"),
    )
