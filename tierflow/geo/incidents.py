"""Find records with different ids that are close enough in time and space to be one incident."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_millis

from tierflow.functions.keys import is_valid_key
from tierflow.operators.placing import filter_valid_coordinates, filter_valid_timestamps
from tierflow.operators.proximity import (
    ProximityThreshold,
    cluster_by_proximity,
    find_nearby_pairs,
)
from tierflow.spec import RECORD_ID
from tierflow.times import MILLIS_PER_MINUTE

SAME_INCIDENT_THRESHOLD = ProximityThreshold(metres=50, millis=30 * MILLIS_PER_MINUTE)


def _select_report_points(landed: DataFrame) -> DataFrame:
    record_id = col(RECORD_ID).alias("owner")
    epoch_millis = unix_millis("crash_timestamp").alias("t")
    keyed_records = landed.filter(is_valid_key(RECORD_ID))
    return filter_valid_timestamps(filter_valid_coordinates(keyed_records)).select(
        record_id, epoch_millis, "latitude", "longitude"
    )


def pair_reports(
    landed: DataFrame, reach: ProximityThreshold = SAME_INCIDENT_THRESHOLD
) -> DataFrame:
    """Return id pairs with rows within `reach`, and those rows' minimum distance and time gap."""
    return find_nearby_pairs(_select_report_points(landed), reach).select(
        col("a").alias("id_a"),
        col("b").alias("id_b"),
        "metres",
        (col("millis") / MILLIS_PER_MINUTE).alias("minutes"),
    )


def group_reports(
    landed: DataFrame, reach: ProximityThreshold = SAME_INCIDENT_THRESHOLD
) -> DataFrame:
    """Return each id near another, with the minimum id and size of its connected component."""
    return cluster_by_proximity(_select_report_points(landed), reach).toDF(
        RECORD_ID, "incident_id", "reports"
    )
