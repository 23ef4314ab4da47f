"""Record counts on a longitude/latitude grid. The grid does not wrap around."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    struct,
    when,
)

from tierflow.functions.basics import total
from tierflow.functions.record_fields import total_injuries
from tierflow.operators.components import connected_components
from tierflow.operators.placing import filter_valid_coordinates
from tierflow.runtime.scratch import materialize_with_metrics

# Adjacency is symmetric, so four of the eight neighbours are enough to cover every edge.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def aggregate_by_cell(landed: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return the record count and total injuries for each non-empty grid cell."""
    return (
        filter_valid_coordinates(landed)
        .groupBy(
            floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
            floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        )
        .agg(
            count("*").alias("crash_records"), total(total_injuries()).alias("injuries")
        )
    )


def smoothed_density(landed: DataFrame, cells_per_degree: int = 512) -> DataFrame:
    """Return cell counts with a `density` column smoothed by a 3 x 3 binomial kernel.

    Smoothing preserves the overall total. Each non-empty cell is exploded into weighted
    contributions to itself and its neighbours, which avoids a join.
    """
    kernel = (
        struct(
            _offset_cell(dx, dy).alias("to"),
            lit((2 - abs(dx)) * (2 - abs(dy))).alias("weight"),
        )
        for dx, dy in product((-1, 0, 1), repeat=2)
    )
    is_centre = col("weight") == 4
    return (
        aggregate_by_cell(landed, cells_per_degree)
        .select("crash_records", "injuries", inline(array(*kernel)))
        .groupBy("to.cell_x", "to.cell_y")
        .agg(
            total(when(is_centre, col("crash_records"))).alias("crash_records"),
            total(when(is_centre, col("injuries"))).alias("injuries"),
            (F.sum(col("weight") * col("crash_records")) / 16).alias("density"),
        )
    )


def find_hot_spots(
    landed: DataFrame, cells_per_degree: int = 1024, times_mean: float = 1.5
) -> DataFrame:
    """Cluster dense cells that share a side or corner, labelling each cluster by its minimum cell.

    A cell is dense if its count is at least `times_mean` times the mean count of non-empty cells.
    """
    cells, metrics = materialize_with_metrics(
        aggregate_by_cell(landed, cells_per_degree), records=total("crash_records")
    )
    is_dense = (
        col("crash_records") * float(metrics["rows"]) >= times_mean * metrics["records"]
    )
    dense_cells = cells.filter(is_dense)
    nodes = dense_cells.select(
        _offset_cell(0, 0).alias("node"), "crash_records", "injuries"
    )
    neighbour = explode(
        array(*(_offset_cell(dx, dy) for dx, dy in FORWARD_NEIGHBOUR_OFFSETS))
    )
    candidate_edges = dense_cells.select(
        _offset_cell(0, 0).alias("from"), neighbour.alias("node")
    )
    clusters = connected_components(candidate_edges.join(nodes, "node", "left_semi"))
    return (
        nodes.join(clusters, "node", "left")
        .groupBy(coalesce("component", "node").alias("least"))
        .agg(
            count("*").alias("cells"),
            F.sum("crash_records").alias("crash_records"),
            F.sum("injuries").alias("injuries"),
        )
        .select("least.*", "cells", "crash_records", "injuries")
    )


def _offset_cell(dx: int, dy: int) -> Column:
    return struct(
        (col("cell_x") + dx).alias("cell_x"), (col("cell_y") + dy).alias("cell_y")
    )
