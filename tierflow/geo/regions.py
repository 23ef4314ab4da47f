"""Validate each record's region from the source feed against the region boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierflow.functions.record_fields import region
from tierflow.operators.placing import filter_valid_coordinates
from tierflow.operators.polygons import find_containing_polygon
from tierflow.spec import RECORD_ID


def wrong_regions(landed: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return geolocated records whose stored region differs from the containing region."""
    points = filter_valid_coordinates(landed).select(
        RECORD_ID, "latitude", "longitude", region().alias("stored_region")
    )
    points_with_region = find_containing_polygon(
        points, outlines, "region_code", "found_region"
    )
    return points_with_region.filter(
        ~col("stored_region").eqNullSafe(col("found_region"))
    )
