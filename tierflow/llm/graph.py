"""Connected components of document graphs, computed in a single task or across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierflow.llm.arrays import Batches
from tierflow.operators.components import connected_components
from tierflow.runtime.scratch import materialize, materialize_with_metrics

EDGES_SCHEMA = "doc_id bigint, root bigint"
# 16 MB of edges.
MAX_EDGES_PER_TASK = 1_000_000


def components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each linked `doc_id` with its `root`, the minimum id in its connected component.

    Edges are counted first. Graphs with more than `max_edges_per_task` edges are contracted with
    distributed joins; smaller graphs are processed in a single task.
    """
    edges, metrics = materialize_with_metrics(
        edges.filter(col("doc_id") != col("root")).distinct()
    )
    if metrics["rows"] > max_edges_per_task:
        roots = (
            connected_components(edges)
            .select("node", "component")
            .toDF("doc_id", "root")
        )
    else:
        roots = edges.coalesce(1).mapInArrow(_compute_local_components, EDGES_SCHEMA)
    return materialize(roots)


def find_component_roots(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum vertex in each vertex's component, given edges `(left[i], right[i])`."""
    roots = np.arange(num_vertices)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def build_edge_batch(doc_ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build a record batch matching `EDGES_SCHEMA`."""
    return pa.record_batch([doc_ids, roots], ["doc_id", "root"])


def _compute_local_components(batches: Batches) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        doc_ids, vertices = np.unique(endpoints, return_inverse=True)
        yield build_edge_batch(
            doc_ids,
            doc_ids[find_component_roots(len(doc_ids), *vertices.reshape(2, -1))],
        )
