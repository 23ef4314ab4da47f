"""Spatiotemporal proximity joins and clustering.

A point has an `owner`, a time `t` in milliseconds, a `latitude` and a `longitude`. Points are
indexed on a grid over time and 3D Cartesian space, which has no discontinuity at the poles or the
antimeridian. The points of one owner in one cell form a bucket (`bundle_size` is its point count).
Each point is compared first with the bounding boxes of the buckets in nearby cells, and only then
with their contents, so points with the same owner are never compared with each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    when,
    xxhash64,
)

from tierflow.functions.basics import all_of, total
from tierflow.operators.components import connected_components
from tierflow.operators.joins import join_many_to_many, lookup_join
from tierflow.runtime.scratch import materialize, materialize_with_metrics
from tierflow.runtime.session import SHUFFLE_PARTITIONS

EARTH_RADIUS_METRES = 6_371_000
# Cell width as a multiple of the threshold, so that most points probe only a few cells.
CELL_SIZE_MULTIPLIER = 8
# Above this many comparisons, pairs that are already connected are pruned first.
MAX_BLIND_COMPARISONS = 10_000_000
# Larger buckets are split into chunks of about this many points.
CHUNK_SIGHTINGS = 200
# Widens the grid's limits slightly, so that rounding errors can't drop a pair at the threshold.
TOLERANCE_FACTOR = 1 + 1e-6

POSITION_COLUMNS = ("t", "latitude", "longitude")
OTHER_POSITION_COLUMNS = tuple(f"other_{name}" for name in POSITION_COLUMNS)


@dataclass(frozen=True)
class ProximityThreshold:
    """The maximum distance and time difference at which two points count as nearby."""

    metres: float
    millis: int

    @property
    def per_axis(self) -> dict[str, float]:
        """The maximum difference between nearby points on each grid axis."""
        return {
            **dict.fromkeys("xyz", self.metres * TOLERANCE_FACTOR),
            "t": self.millis,
        }

    def holds(self) -> Column:
        """Return whether a point is within the threshold of the one in its `other_` columns."""
        return (_time_diff_millis() <= self.millis) & (
            _haversine_metres() <= self.metres
        )


def find_nearby_pairs(points_df: DataFrame, threshold: ProximityThreshold) -> DataFrame:
    """Return owner pairs `a` < `b` that have nearby points, with the minimum `metres` and `millis`."""
    indexed_df = _assign_grid_cells(
        materialize(points_df.select("owner", *POSITION_COLUMNS).distinct()), threshold
    )
    return (
        _join_candidate_buckets(
            _find_candidate_buckets(indexed_df, threshold),
            indexed_df,
            threshold,
            "inner",
        )
        .groupBy(
            least("owner", "other").alias("a"), greatest("owner", "other").alias("b")
        )
        .agg(
            F.min(_haversine_metres()).alias("metres"),
            F.min(_time_diff_millis()).alias("millis"),
        )
    )


def cluster_by_proximity(
    points_df: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Return the `connected_components` of owners with nearby points, without enumerating pairs.

    All points in a small enough box are within the threshold of each other, so one owner represents
    the box. A single nearby pair then connects two boxes, so the number of edges in a dense cluster
    grows linearly with its size rather than quadratically.
    """
    box_width = threshold.metres / TOLERANCE_FACTOR / math.sqrt(3)
    box_dims = {**dict.fromkeys("xyz", box_width), "t": threshold.millis}
    box = array(*(floor(col(axis) / length) for axis, length in box_dims.items()))
    boxed_df = _assign_grid_cells(
        materialize(points_df.select("owner", *POSITION_COLUMNS).distinct()), threshold
    )
    boxed_df = boxed_df.select(
        col("owner").alias("member"), *POSITION_COLUMNS, box.alias("box")
    )
    representatives_df = boxed_df.groupBy("box").agg(
        F.min("member").alias("leader"), count("*").alias("members")
    )
    relabelled_df = materialize(
        lookup_join(
            boxed_df, representatives_df.filter(col("members") > 1), ["box"]
        ).select(
            "member", coalesce("leader", "member").alias("owner"), *POSITION_COLUMNS
        )
    )

    indexed_df = _assign_grid_cells(relabelled_df.drop("member"), threshold)
    is_unresolved = ~threshold.holds() & (col("bundle_size") > 1)
    candidates_df, metrics = materialize_with_metrics(
        _find_candidate_buckets(indexed_df, threshold),
        comparisons=total(when(is_unresolved, col("bundle_size"))),
    )
    edges_df = relabelled_df.select("member", "owner").union(
        candidates_df.filter(threshold.holds()).select("owner", "other")
    )
    if not metrics["comparisons"]:
        return connected_components(edges_df)

    # A bucket whose sample point is outside the threshold may still contain a point within it.
    unresolved_df = candidates_df.filter(is_unresolved).drop(*OTHER_POSITION_COLUMNS)
    if metrics["comparisons"] > MAX_BLIND_COMPARISONS:
        unresolved_df = _filter_unconnected_pairs(
            unresolved_df, connected_components(edges_df)
        )
    confirmed_df = _join_candidate_buckets(
        unresolved_df, indexed_df, threshold, "left_semi"
    )
    return connected_components(edges_df.union(confirmed_df.select("owner", "other")))


def _filter_unconnected_pairs(
    candidates_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    df = candidates_df
    for endpoint in ("owner", "other"):
        df = lookup_join(
            df,
            components_df.select("node", "component").toDF(endpoint, f"{endpoint}_in"),
            [endpoint],
        )
    is_unconnected = coalesce("owner_in", "owner") != coalesce("other_in", "other")
    return df.filter(is_unconnected).select(*candidates_df.columns)


def _assign_grid_cells(
    points_df: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    latitude = radians("latitude")
    longitude = radians("longitude")
    cartesian_df = points_df.withColumns(
        {
            "x": cos(latitude) * cos(longitude) * EARTH_RADIUS_METRES,
            "y": cos(latitude) * sin(longitude) * EARTH_RADIUS_METRES,
            "z": sin(latitude) * EARTH_RADIUS_METRES,
        }
    )
    cell = xxhash64(
        *(_slot(col(axis), limit) for axis, limit in threshold.per_axis.items())
    )
    return cartesian_df.withColumn("cell", cell)


def _slot(coordinate: Column, limit: float) -> Column:
    return floor(coordinate / (CELL_SIZE_MULTIPLIER * limit))


def _find_candidate_buckets(
    indexed_df: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Pair each point with every bucket of an `other` owner that may contain a nearby point.

    Cells earlier in time aren't probed, since the earlier point of a pair finds the later one. The
    `other_` columns hold an arbitrary sample point from the bucket.
    """
    limits = threshold.per_axis
    buckets_df = indexed_df.groupBy("cell", col("owner").alias("other")).agg(
        count("*").alias("bundle_size"),
        *(first(name).alias(f"other_{name}") for name in POSITION_COLUMNS),
        *(
            (F.min(axis) - limit).alias(f"{axis}_from")
            for axis, limit in limits.items()
        ),
        *((F.max(axis) + limit).alias(f"{axis}_to") for axis, limit in limits.items()),
    )
    probes_df = indexed_df
    for axis, limit in limits.items():
        lower_bound = col(axis) if axis == "t" else col(axis) - limit
        slots = sequence(_slot(lower_bound, limit), _slot(col(axis) + limit, limit))
        probes_df = probes_df.withColumn(f"{axis}_slot", explode(slots))
    probes_df = probes_df.select(
        "owner",
        *POSITION_COLUMNS,
        *"xyz",
        xxhash64(*(f"{axis}_slot" for axis in limits)).alias("cell"),
    )
    in_bbox = all_of(
        col(axis).between(col(f"{axis}_from"), col(f"{axis}_to")) for axis in limits
    )
    return (
        join_many_to_many(probes_df, buckets_df, "cell")
        .filter((col("owner") != col("other")) & in_bbox)
        .select(
            "owner",
            *POSITION_COLUMNS,
            "cell",
            "other",
            "bundle_size",
            *OTHER_POSITION_COLUMNS,
        )
    )


def _join_candidate_buckets(
    candidates_df: DataFrame,
    indexed_df: DataFrame,
    threshold: ProximityThreshold,
    how: str,
) -> DataFrame:
    """Join `_find_candidate_buckets` rows to their bucket's nearby points at the same time or later.

    Two large buckets have few bytes but need many comparisons. They are split into chunks and spread
    over a fixed number of partitions, which Spark would otherwise coalesce due to their small size.
    """
    join_keys = ["cell", "other"]
    position_cols = (col(name).alias(f"other_{name}") for name in POSITION_COLUMNS)
    others_df = indexed_df.select("cell", col("owner").alias("other"), *position_cols)
    probes_df = candidates_df.select(
        "owner", *POSITION_COLUMNS, *join_keys, "bundle_size"
    )
    num_chunks = ceil(coalesce("bundle_size", lit(1)) / CHUNK_SIGHTINGS)
    bucket_sizes_df = others_df.groupBy(join_keys).agg(count("*").alias("bundle_size"))
    large_buckets_df, metrics = materialize_with_metrics(
        bucket_sizes_df.filter(num_chunks > 1)
    )
    if metrics["rows"]:
        num_partitions = int(indexed_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        salt = pmod(xxhash64(*OTHER_POSITION_COLUMNS), num_chunks)
        all_salts = explode(sequence(lit(0), num_chunks - 1))
        others_df = (
            lookup_join(others_df, large_buckets_df, join_keys)
            .withColumn("chunk", salt)
            .drop("bundle_size")
        )
        probes_df = probes_df.repartition(num_partitions, *POSITION_COLUMNS).withColumn(
            "chunk", all_salts
        )
        join_keys.append("chunk")
        others_df = others_df.repartition(num_partitions, *join_keys)
        probes_df = probes_df.repartition(num_partitions, *join_keys)
    others_df = others_df.withColumnsRenamed({key: f"in_{key}" for key in join_keys})
    keys_match = all_of(col(key) == col(f"in_{key}") for key in join_keys)
    return probes_df.join(
        others_df, keys_match & (col("t") <= col("other_t")) & threshold.holds(), how
    )


def _time_diff_millis() -> Column:
    return F.abs(col("t") - col("other_t"))


def _haversine_metres() -> Column:
    """Return the great-circle distance using the haversine formula, which is accurate at short range."""
    lat1 = radians("latitude")
    lat2 = radians("other_latitude")
    delta_lon = radians("other_longitude") - radians("longitude")
    haversine = (
        sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin(delta_lon / 2) ** 2
    )
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_METRES)
