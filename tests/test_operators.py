"""Tests comparing distributed operators with brute-force reference implementations."""

from __future__ import annotations

import math
import random
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.builders import to_multiset, day
from tierflow.operators import proximity
from tierflow.operators.components import connected_components
from tierflow.operators.joins import join_many_to_many
from tierflow.operators.polygons import find_containing_polygon
from tierflow.operators.proximity import (
    ProximityThreshold,
    cluster_by_proximity,
    find_nearby_pairs,
)
from tierflow.operators.ranking import exact_percentiles, rank_with_running_sum
from tierflow.runtime.frames import create_small_df
from tierflow.runtime.session import overridden
from tierflow.sources.schedule import Run, Schedule

PROXIMITY_THRESHOLD = ProximityThreshold(metres=50, millis=1000)


def reference_components(edges) -> set[tuple]:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    }


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(900, 1100)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    result_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    assert to_multiset(result_df, "node", "component", "size") == dict.fromkeys(
        reference_components(edges), 1
    )


@pytest.fixture(scope="module")
def sightings():
    """Generate random observations near a city, the antimeridian and a pole, with some frequent owners."""
    rng = random.Random(2)
    locations = [(44.3, -38.4, 0.002), (-10, 180, 0.002), (89.9993, 0, 180)]
    return [
        (
            f"owner {rng.choice([rng.randrange(2000)] * 9 + [rng.randrange(3)])}",
            rng.randrange(-8, 8) * 500,
            latitude + rng.uniform(-0.0007, 0.0007),
            (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for latitude, longitude, spread in locations * 60
    ]


@pytest.fixture(scope="module")
def pairs_by_hand(sightings):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    min_deltas = {}
    for a, b in combinations(sorted(sightings), 2):
        metres = (
            2
            * 6_371_000
            * math.asin(math.dist(to_unit_vector(*a[2:]), to_unit_vector(*b[2:])) / 2)
        )
        deltas = (metres, abs(a[1] - b[1]))
        if (
            a[0] != b[0]
            and deltas[0] <= PROXIMITY_THRESHOLD.metres
            and deltas[1] <= PROXIMITY_THRESHOLD.millis
        ):
            min_deltas[a[0], b[0]] = tuple(
                map(min, deltas, min_deltas.get((a[0], b[0]), deltas))
            )
    return min_deltas


def create_reports_df(spark, sightings):
    schema = "owner string, t bigint, latitude double, longitude double"
    return create_small_df(spark, sightings, schema)


@pytest.mark.parametrize("chunk", [proximity.CHUNK_SIGHTINGS, 1])
def test_nearby_pairs_match_brute_force(
    spark, sightings, pairs_by_hand, monkeypatch, chunk
):
    monkeypatch.setattr(proximity, "CHUNK_SIGHTINGS", chunk)
    actual = {
        row[:2]: row[2:]
        for row in find_nearby_pairs(
            create_reports_df(spark, sightings * 2), PROXIMITY_THRESHOLD
        ).collect()
    }
    assert len(actual) > 100
    assert actual == {
        pair: pytest.approx(deltas, abs=1e-6) for pair, deltas in pairs_by_hand.items()
    }


@pytest.mark.parametrize("budget", [proximity.MAX_BLIND_COMPARISONS, 0])
def test_proximity_clusters_match_brute_force(
    spark, sightings, pairs_by_hand, monkeypatch, budget
):
    monkeypatch.setattr(proximity, "MAX_BLIND_COMPARISONS", budget)
    monkeypatch.setattr(
        proximity, "CHUNK_SIGHTINGS", min(budget + 1, proximity.CHUNK_SIGHTINGS)
    )
    clusters_df = cluster_by_proximity(
        create_reports_df(spark, sightings), PROXIMITY_THRESHOLD
    )
    assert set(
        to_multiset(clusters_df, "node", "component", "size")
    ) == reference_components(pairs_by_hand)


def test_dense_points_are_clustered_without_all_pairs_comparison(spark):
    dense_df = spark.range(100_000).selectExpr(
        "string(id) AS owner",
        "0L AS t",
        "44.3 + id / 1e8 AS latitude",
        "double(-38.4) AS longitude",
    )
    clusters_df = (
        cluster_by_proximity(dense_df, PROXIMITY_THRESHOLD)
        .select("component", "size")
        .distinct()
    )
    assert clusters_df.collect() == [("0", 100_000)]


def test_join_of_two_large_buckets_is_spread_across_partitions(spark):
    columns = (
        "string(id % 2) AS owner",
        "id AS t",
        "44.3D AS latitude",
        "-38.4D AS longitude",
    )
    threshold = proximity.ProximityThreshold(metres=50, millis=5_000)
    points_df = proximity._assign_grid_cells(
        spark.range(5_000).selectExpr(*columns), threshold
    )
    candidates_df = proximity._find_candidate_buckets(points_df, threshold)
    joined_df = proximity._join_candidate_buckets(
        candidates_df, points_df, threshold, "inner"
    )
    partition_sizes = to_multiset(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes.elements()) == 2_500**2
        and max(partition_sizes) < 0.35 * 2_500**2
    )


def test_salted_join_matches_plain_join(spark):
    left_df = spark.range(60).selectExpr("id AS a", "least(id, 5) AS key")
    right_df = spark.range(40).selectExpr("id AS b", "least(id + 2, 5) AS key")
    joined_df = join_many_to_many(left_df, right_df, "key", rows_per_lane=4)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))


def test_point_in_polygon_with_widely_varying_polygon_sizes(spark):
    rng = random.Random(3)

    def generate_points(count, size):
        return [
            (rng.uniform(-size, size), rng.uniform(-size, size)) for _ in range(count)
        ]

    def contains(ring, x, y):
        edges = [(a, b) for a, b in pairwise(ring) if (a[1] > y) != (b[1] > y)]
        return (
            sum(x < a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) for a, b in edges)
            % 2
        )

    sizes = [0.01, 0.012, 1, 1.5, 80]
    rings = {
        str(code): (ring := generate_points(9, size)) + ring[:1]
        for code, size in enumerate(sizes)
    }
    points = [point for size in sizes for point in generate_points(150, size)]
    point_schema = "longitude double, latitude double"
    polygons_df = create_small_df(
        spark, rings.items(), f"code string, outline array<struct<{point_schema}>>"
    )
    result_df = find_containing_polygon(
        create_small_df(spark, points, point_schema), polygons_df, "code", "found"
    )
    assert set(to_multiset(result_df, "longitude", "latitude", "found")) == {
        (
            x,
            y,
            min(
                (code for code, ring in rings.items() if contains(ring, x, y)),
                default=None,
            ),
        )
        for x, y in points
    }


def test_ranks_and_running_sums_span_range_partitions(spark):
    df = spark.range(500).selectExpr("id", "pmod(id * id, 7) AS value")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = rank_with_running_sum(df, [desc("value"), "id"], "value")
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.value, row.id))
    running_sums = list(accumulate(row.value for row in sorted_rows))
    expected = [
        (*row, i + 1, running_sums[i], running_sums[-1])
        for i, row in enumerate(sorted_rows)
    ]
    assert ranked_df.orderBy("place").collect() == expected


def test_exact_percentiles(spark):
    rng = random.Random(4)
    groups = {
        "wide": [int(10 ** rng.uniform(0, 14)) for _ in range(700)],
        "ties": [0] * 50 + [1] * 49 + [2],
        None: [7],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    percentiles = (1, 50, 99, 100)
    result_df = exact_percentiles(
        create_small_df(spark, rows, "g string, v bigint"), ["g"], "v", percentiles
    )
    assert set(result_df.collect()) == {
        (name, *(sorted(values)[-(-p * len(values) // 100) - 1] for p in percentiles))
        for name, values in groups.items()
    }


@pytest.mark.parametrize("starts", [[], [5], [2, 4, 4, 9], [1, 2, 3, 5, 8, 13, 21]])
def test_row_is_assigned_to_first_run_starting_at_or_after_ingest_date(spark, starts):
    schedule = Schedule([Run(f"run {i}", day(start)) for i, start in enumerate(starts)])
    df = create_small_df(
        spark, [(n, day(n)) for n in range(1, 25)], "n int, ingest_date timestamp"
    )
    assert set(to_multiset(schedule.assign(df), "n", "run_id")) == {
        (n, f"run {sum(start < n for start in starts)}")
        for n in range(1, max(starts, default=0) + 1)
    }
