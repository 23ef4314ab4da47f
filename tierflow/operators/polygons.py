"""Point-in-polygon lookup, implemented as an equi-join on grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize_with_metrics

MIN_EXTENT_DEGREES = 4.0**-10


def find_containing_polygon(
    points_df: DataFrame, polygons_df: DataFrame, code_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the smallest `code_col` whose `outline` contains the point, or null.

    Points and polygon vertices have a `longitude` and a `latitude`, which are treated as planar
    coordinates; containment follows the even-odd rule. Each point is tested only against the edges
    indexed for its cell. If the index is small enough to broadcast, the points aren't shuffled.
    """
    index_df, metrics = materialize_with_metrics(
        _build_grid_index(polygons_df, code_col), sides=collect_set("side")
    )
    x, y = col("longitude"), col("latitude")

    def crosses_ray(edge: Column) -> Column:
        x_offset = try_divide((edge.x2 - edge.x1) * (y - edge.y1), edge.y2 - edge.y1)
        return ((edge.y1 > y) != (edge.y2 > y)) & (x < edge.x1 + x_offset)

    def get_code_if_inside(candidate: Column) -> Column:
        crossings = size(F.filter(candidate.edges, crosses_ray))
        return when(crossings.bitwiseAND(1) == 1, candidate.code)

    result_df = points_df.withColumn(output_col, lit(None).cast("string"))
    for cell_size in sorted(metrics["sides"]):
        cell_cols = {"cell_x": floor(x / cell_size), "cell_y": floor(y / cell_size)}
        cells_df = index_df.filter(col("side") == cell_size).drop("side")
        matched_code = array_min(transform("candidates", get_code_if_inside))
        result_df = lookup_join(
            result_df.withColumns(cell_cols), cells_df, list(cell_cols)
        ).select(*points_df.columns, least(output_col, matched_code).alias(output_col))
    return result_df


def _build_grid_index(polygons_df: DataFrame, code_col: str) -> DataFrame:
    """Index the candidate polygons of each cell, with the edges that an eastward ray could cross.

    Each polygon is indexed at the resolution where it spans 4 to 16 cells, so very large and very
    small polygons can be mixed without bloating the index or overloading one cell.
    """
    ring, cell_size = col("outline"), col("side")
    all_finite = forall(
        ring, lambda vertex: F.abs(vertex.longitude + vertex.latitude) < math.inf
    )
    next_vertices = array_append(F.slice(ring, 2, size(ring)), get(ring, 0))
    west, east = _clamped_bounds(ring.longitude, 180)
    south, north = _clamped_bounds(ring.latitude, 90)
    extent = greatest(east - west, north - south, lit(MIN_EXTENT_DEGREES))

    def explode_cells(low: Column, high: Column) -> Column:
        return explode(sequence(floor(low / cell_size), floor(high / cell_size)))

    def overlaps_grid_row(edge: Column) -> Column:
        bottom = col("cell_y") * cell_size
        min_y = least(edge.y1, edge.y2)
        max_y = greatest(edge.y1, edge.y2)
        return (max_y >= bottom) & (min_y < bottom + cell_size)

    def not_west_of_cell(edge: Column) -> Column:
        return greatest(edge.x1, edge.x2) >= col("cell_x") * cell_size

    edges = F.filter("edges", not_west_of_cell)
    candidate = struct(col(code_col).alias("code"), edges.alias("edges"))
    return (
        polygons_df.filter((size(ring) >= 4) & all_finite)
        .withColumn("side", F.pow(4, floor(log(4.0, extent)) - 1))
        .withColumn("cell_y", explode_cells(south, north))
        .withColumn(
            "edges",
            F.filter(zip_with(ring, next_vertices, _build_edge), overlaps_grid_row),
        )
        .withColumn("cell_x", explode_cells(west, east))
        .groupBy("side", "cell_x", "cell_y")
        .agg(collect_list(candidate).alias("candidates"))
    )


def _build_edge(start: Column, end: Column) -> Column:
    endpoints = {
        "x1": start.longitude,
        "y1": start.latitude,
        "x2": end.longitude,
        "y2": end.latitude,
    }
    return struct(*(value.alias(name) for name, value in endpoints.items()))


def _clamped_bounds(coordinates: Column, limit: int) -> tuple[Column, Column]:
    """Return the minimum and maximum coordinate, clamped to [-limit, limit]."""
    low = array_min(coordinates)
    high = array_max(coordinates)
    return tuple(
        least(greatest(bound, lit(-limit)), lit(limit)) for bound in (low, high)
    )
