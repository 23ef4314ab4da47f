"""Find near-duplicate candidates using chosen-path trees over MinHash signatures.

Each path's hash selects a signature position, and documents are bucketed by their token (MinHash
value) at that position, so similar documents tend to collide. Singleton nodes are pruned, small
nodes are compared pairwise, and large nodes are split again. A large node that barely shrinks when
split is a dense cluster of similar documents and is emitted as one candidate group. Independent
trees recover pairs that any single tree misses. See Christiani, Pagh and Sivertsen, "Scalable and
robust set similarity join" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tierflow.llm.arrays import Batches, splitmix64, align_batches_by_key
from tierflow.llm.graph import EDGES_SCHEMA, find_component_roots, build_edge_batch
from tierflow.llm.minhash import NUM_PERMUTATIONS, signature_matrix
from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize_with_metrics

# Counting node sizes requires a shuffle, so each level consumes several tokens.
TOKENS_PER_LEVEL = 4
LEVELS = 3
BRANCHES = 3
LEAF_SIZE = 250
MAX_TREES = 2_000


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest of chosen-path trees for candidate generation.

    `trees` is the number of trees, and `agreeing` is the minimum number of matching signature
    tokens for a candidate pair.
    """

    threshold: float
    trees: int
    agreeing: int
    leaf_size: int = LEAF_SIZE

    @classmethod
    def reaching(
        cls, recall: float, threshold: float, leaf_size: int = LEAF_SIZE
    ) -> ChosenPathForest:
        """Return the smallest forest that achieves `recall` for pairs exactly at `threshold`.

        Assumes the worst case, in which a pair must collide down to the deepest level.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        match_pmf = [
            math.comb(NUM_PERMUTATIONS, matches)
            * threshold**matches
            * (1 - threshold) ** (NUM_PERMUTATIONS - matches)
            for matches in range(NUM_PERMUTATIONS + 1)
        ]
        # Allow 10% of the false-negative budget for signatures that underestimate similarity.
        min_matches = sum(
            cumulative_prob <= (1 - recall) / 10
            for cumulative_prob in accumulate(match_pmf)
        )
        miss_probs = {
            matches: 1 - _collision_probability(matches / NUM_PERMUTATIONS)
            for matches in range(min_matches, NUM_PERMUTATIONS + 1)
        }
        for num_trees in range(1, MAX_TREES + 1):
            if (
                sum(
                    match_pmf[matches] * (1 - miss_prob**num_trees)
                    for matches, miss_prob in miss_probs.items()
                )
                >= recall
            ):
                return cls(threshold, num_trees, min_matches, leaf_size)
        raise ValueError(
            f"A recall of {recall} at {threshold} takes over {MAX_TREES} trees"
        )

    def plausible_links(self, signatures: DataFrame) -> DataFrame:
        """Return edges connecting near-duplicate candidates, about one per member of each node.

        `signatures` must have `doc_id` and `signature` columns. Only ids are propagated down the
        trees, and signatures are shuffled only for documents that share a leaf.
        """
        leaves, edges = [], []
        members = signatures.withColumns({"node": expr("0L"), "size": lit(2**63 - 1)})
        for level in range(1, LEVELS + 1):
            children = _expand_child_nodes(
                members, self.trees if level == 1 else BRANCHES
            )
            is_leaf = col("size") <= self.leaf_size
            is_dense = (
                col("size") >= col("parent_size") * self.threshold**TOKENS_PER_LEVEL
            )
            should_split = ~is_leaf & ~is_dense & lit(level < LEVELS)
            candidates, metrics = materialize_with_metrics(
                _drop_singleton_nodes(children), open=count_if(should_split)
            )
            leaves.append(candidates.filter(is_leaf).select("node", "doc_id"))
            edges.append(
                candidates.filter(~is_leaf & ~should_split).select("doc_id", "root")
            )
            if not metrics["open"]:
                break
            members = candidates.filter(should_split).join(signatures, "doc_id")
        return _union_all(
            [
                *edges,
                self._compare_leaves(_union_all(leaves).join(signatures, "doc_id")),
            ]
        )

    def _compare_leaves(self, members: DataFrame) -> DataFrame:
        min_matches = self.agreeing

        def compare_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                _link_similar_pairs(leaves, min_matches)
                for leaves in align_batches_by_key(batches, "node")
            )

        return (
            members.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(compare_batches, EDGES_SCHEMA)
        )


def _collision_probability(match_ratio: float) -> float:
    """Return the probability that a pair collides at the deepest level of a single tree.

    `match_ratio` is the fraction of the pair's signature tokens that match.
    """
    level_prob = match_ratio**TOKENS_PER_LEVEL
    subtree_prob = 1.0
    for _ in range(LEVELS - 1):
        subtree_prob = 1 - (1 - level_prob * subtree_prob) ** BRANCHES
    return level_prob * subtree_prob


def _expand_child_nodes(members: DataFrame, num_branches: int) -> DataFrame:
    def expand_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = signature_matrix(batch["signature"])
            row_indices = np.arange(len(batch))
            parents = batch["node"].to_numpy().view(np.uint64)
            for branch in range(num_branches):
                path_hash = splitmix64(parents + np.uint64(branch))
                for _ in range(TOKENS_PER_LEVEL):
                    path_hash = splitmix64(
                        path_hash
                        ^ signatures[
                            row_indices, path_hash % np.uint64(NUM_PERMUTATIONS)
                        ]
                    )
                columns = [path_hash.view(np.int64), batch["doc_id"], batch["size"]]
                yield pa.record_batch(columns, ["node", "doc_id", "parent_size"])

    projected = members.select("node", "size", "doc_id", "signature")
    return projected.mapInArrow(
        expand_batches, "node bigint, doc_id bigint, parent_size bigint"
    )


def _drop_singleton_nodes(children: DataFrame) -> DataFrame:
    """Drop single-document nodes, adding the node's `size` and minimum id (`root`) to each row."""
    nodes = children.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("root")
    )
    # Spark can't estimate the row count after expansion, so force a sort-merge join to prevent
    # a broadcast.
    return lookup_join(
        children, nodes.filter(col("size") > 1).hint("merge"), ["node"], "inner"
    )


def _link_similar_pairs(leaves: pa.Table, min_matches: int) -> pa.RecordBatch:
    """Compare all pairs within each leaf and return a spanning forest of the similar pairs."""
    nodes = leaves["node"].to_numpy()
    signatures = signature_matrix(leaves["signature"])
    doc_ids, vertices = np.unique(leaves["doc_id"].to_numpy(), return_inverse=True)
    row_indices = np.arange(len(nodes))
    left = []
    right = []
    for offset in count(1):
        row_indices = row_indices[row_indices + offset < len(nodes)]
        row_indices = row_indices[nodes[row_indices] == nodes[row_indices + offset]]
        match_counts = (
            signatures[row_indices] == signatures[row_indices + offset]
        ).sum(axis=1, dtype=np.uint16)
        similar_indices = row_indices[match_counts >= min_matches]
        left.append(vertices[similar_indices])
        right.append(vertices[similar_indices + offset])
        if not len(row_indices):
            break
    roots = find_component_roots(
        len(doc_ids), np.concatenate(left), np.concatenate(right)
    )
    return build_edge_batch(doc_ids, doc_ids[roots])


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    first, *rest = dfs
    return first.unionByName(_union_all(rest)) if rest else first
