"""Find the connected components of an undirected graph by iterative contraction.

Each iteration merges every node into its minimum-hash neighbour, which may be itself, and relabels
the edges to match. Hash order is independent of graph topology, so even a long chain loses a fixed
fraction of its nodes per iteration, and fully contracted components drop out. See Bögeholz, Brand
and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize, materialize_with_metrics, release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` on an edge, with its `component` (minimum node ID) and component `size`.

    The two columns of `edges_df` hold the endpoints, in either order. Self-loops and duplicate
    edges are ignored.
    """
    edges_df, edge_metrics = materialize_with_metrics(_normalize_edges(edges_df))
    parent_mappings = [materialize(_find_parents(edges_df))]
    while edge_metrics["rows"]:
        contracted_df, edge_metrics = materialize_with_metrics(
            _contract_edges(edges_df, parent_mappings[-1])
        )
        release(edges_df)
        edges_df = contracted_df
        if edge_metrics["rows"]:
            parent_mappings.append(materialize(_find_parents(edges_df)))

    # Resolve roots backwards from the last, smallest mapping to keep the joins small.
    roots_df = parent_mappings[-1]
    for parents_df in reversed(parent_mappings[:-1]):
        joined_df = lookup_join(parents_df, roots_df.toDF("parent", "root"), ["parent"])
        roots_df = joined_df.select("node", coalesce("root", "parent").alias("parent"))
    roots_df = materialize(roots_df)
    release(edges_df, *parent_mappings)
    components_df = roots_df.groupBy("parent").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(roots_df, components_df, ["parent"], "inner").drop("parent")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    a, b = col("a"), col("b")
    non_loop_df = edges_df.toDF("a", "b").filter(a != b)
    return non_loop_df.select(
        least(a, b).alias("a"), greatest(a, b).alias("b")
    ).distinct()


def _find_parents(edges_df: DataFrame) -> DataFrame:
    def rank_by_hash(endpoint: str) -> Column:
        return struct(xxhash64(endpoint).alias("rank"), col(endpoint).alias("node"))

    return (
        edges_df.select(
            explode(array("a", "b")).alias("node"),
            least(rank_by_hash("a"), rank_by_hash("b")).alias("lesser"),
        )
        .groupBy("node")
        .agg(F.min("lesser")["node"].alias("parent"))
    )


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = lookup_join(
            edges_df,
            parents_df.toDF(endpoint, f"parent_{endpoint}"),
            [endpoint],
            "inner",
        )
    return _normalize_edges(edges_df.select("parent_a", "parent_b"))
