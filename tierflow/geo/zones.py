"""Cluster geolocated records into compact zones, each with a centroid for stationing crews.

MLlib's k-means iterates over a weighted grid, whose size depends on the area covered rather than
the record count. A few passes over the exact coordinates then refine the centroids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    floor,
    lit,
    max_by,
    struct,
    try_divide,
)

from tierflow.errors import ConvergenceError
from tierflow.operators.placing import filter_valid_coordinates
from tierflow.runtime.frames import cached, collect_bounded, create_small_df
from tierflow.runtime.scratch import materialize_with_metrics

KM_PER_DEGREE = 111.195
GRID_KM = 0.2
# A centroid has converged once it is within this distance of the mean of its points.
CONVERGENCE_TOLERANCE_KM = 0.04
MAX_PASSES = 200
# Restart k-means with the next seed if the unexplained variance ratio exceeds this.
MAX_UNEXPLAINED_VARIANCE = 0.2
SEEDS = (1, 2, 3, 4, 5)

ZONES_SCHEMA = (
    "zone int, latitude double, longitude double, crash_records bigint, rms_km double"
)

# Longitude and latitude.
Position = tuple[float, float]


@dataclass(frozen=True)
class _Zone:
    centre: Position
    records: int
    mean: Position
    squared_km: float
    farthest: Position


@dataclass(frozen=True)
class _ProjectedPoints:
    """Distinct positions, each with a `weight`, under an equirectangular projection."""

    positions: DataFrame
    km_per_longitude: float

    def squared_km(
        self, a: Position | tuple[Column, Column], b: Position
    ) -> float | Column:
        dx_km = (a[0] - b[0]) * self.km_per_longitude
        dy_km = (a[1] - b[1]) * KM_PER_DEGREE
        return dx_km * dx_km + dy_km * dy_km


def divide_into_zones(landed: DataFrame, count: int = 12) -> DataFrame:
    """Return each zone's centroid, record count and RMS distance, numbered from west to east."""
    positions, metrics = materialize_with_metrics(
        filter_valid_coordinates(landed)
        .groupBy("longitude", "latitude")
        .agg(F.count("*").alias("weight")),
        latitude=_weighted_mean(col("latitude")),
    )
    if not metrics["rows"]:
        return create_small_df(landed.sparkSession, [], ZONES_SCHEMA)
    points = _ProjectedPoints(
        positions, KM_PER_DEGREE * math.cos(math.radians(metrics["latitude"]))
    )

    if metrics["rows"] <= count:
        zones = _assign_to_centroids(
            points, [row[:2] for row in collect_bounded(positions, "positions", count)]
        )
    else:
        attempts = []
        for seed in SEEDS:
            attempts.append(
                _refine_centroids(
                    points, _fit_initial_centroids(points, count, seed), count
                )
            )
            if (
                _unexplained_variance_ratio(points, attempts[-1])
                <= MAX_UNEXPLAINED_VARIANCE
            ):
                break
        zones = min(
            attempts, key=lambda attempt: _unexplained_variance_ratio(points, attempt)
        )

    rows = [
        (
            zone_id,
            *reversed(zone.centre),
            zone.records,
            math.sqrt(zone.squared_km / zone.records),
        )
        for zone_id, zone in enumerate(zones, start=1)
    ]
    return create_small_df(landed.sparkSession, rows, ZONES_SCHEMA)


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(value * col("weight")), F.sum("weight"))


def _fit_initial_centroids(
    points: _ProjectedPoints, count: int, seed: int
) -> list[Position]:
    x_km = col("longitude") * points.km_per_longitude
    y_km = col("latitude") * KM_PER_DEGREE
    grid = points.positions.groupBy(floor(x_km / GRID_KM), floor(y_km / GRID_KM)).agg(
        array_to_vector(array(_weighted_mean(x_km), _weighted_mean(y_km))).alias(
            "features"
        ),
        F.sum("weight").alias("weight"),
    )
    k_means = KMeans(
        k=count,
        weightCol="weight",
        tol=CONVERGENCE_TOLERANCE_KM / 2,
        maxIter=200,
        seed=seed,
    )
    with cached(grid.select("features", "weight")) as cells:
        centroids = k_means.fit(cells).clusterCenters()
    return [
        (float(x) / points.km_per_longitude, float(y) / KM_PER_DEGREE)
        for x, y in centroids
    ]


def _refine_centroids(
    points: _ProjectedPoints, centroids: list[Position], count: int
) -> list[_Zone]:
    """Run Lloyd's algorithm until all centroids converge and no zone is empty."""
    for _ in range(MAX_PASSES):
        zones = _assign_to_centroids(points, centroids)
        max_squared_shift = max(
            points.squared_km(zone.centre, zone.mean) for zone in zones
        )
        if len(zones) == count and max_squared_shift <= CONVERGENCE_TOLERANCE_KM**2:
            return zones
        zones_by_radius = sorted(
            zones, key=lambda zone: points.squared_km(zone.mean, zone.farthest)
        )[::-1]
        centroids = [zone.mean for zone in zones]
        centroids += [zone.farthest for zone in zones_by_radius[: count - len(zones)]]
    raise ConvergenceError(f"The zones still move after {MAX_PASSES} passes")


def _assign_to_centroids(
    points: _ProjectedPoints, centroids: list[Position]
) -> list[_Zone]:
    """Assign each position to its nearest centroid in one pass, omitting empty zones."""
    centroids = sorted(set(centroids))
    coordinates = (col("longitude"), col("latitude"))
    distances = (
        struct(
            points.squared_km(coordinates, centroid).alias("squared_km"),
            lit(index).alias("zone"),
        )
        for index, centroid in enumerate(centroids)
    )
    zone_stats = (
        points.positions.withColumn("nearest", array_min(array(*distances)))
        .groupBy("nearest.zone")
        .agg(
            F.sum("weight"),
            array(*map(_weighted_mean, coordinates)),
            F.sum(col("nearest.squared_km") * col("weight")),
            array(
                *(
                    max_by(coordinate, "nearest.squared_km")
                    for coordinate in coordinates
                )
            ),
        )
    )
    return [
        _Zone(centroids[index], record_count, tuple(mean), squared_km, tuple(farthest))
        for index, record_count, mean, squared_km, farthest in sorted(
            collect_bounded(zone_stats, "zones")
        )
    ]


def _unexplained_variance_ratio(points: _ProjectedPoints, zones: list[_Zone]) -> float:
    """Return the within-cluster sum of squares as a fraction of the total sum of squares."""
    total_records = sum(zone.records for zone in zones)
    global_mean = tuple(
        sum(z.mean[axis] * z.records for z in zones) / total_records for axis in (0, 1)
    )
    within_ss = sum(zone.squared_km for zone in zones)
    between_ss = sum(
        z.records
        * (points.squared_km(z.mean, global_mean) - points.squared_km(z.mean, z.centre))
        for z in zones
    )
    return within_ss / (within_ss + between_ss) if within_ss else 0.0
