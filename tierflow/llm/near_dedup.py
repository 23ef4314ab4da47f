"""Near-duplicate detection using connected components over similar word shingle sets.

Documents with identical sets are collapsed to one representative. Chosen-path trees group
candidates into clusters (the `clump` column), and only then are texts joined in to verify each edge
on the full sets. Clusters too large for one task are split into tiles. Pairs are never
materialized: each task emits one edge per input document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierflow.llm.arrays import Batches, iter_groups
from tierflow.llm.chosen_path import LEAF_SIZE, ChosenPathForest
from tierflow.llm.graph import (
    EDGES_SCHEMA,
    MAX_EDGES_PER_TASK,
    components,
    find_component_roots,
    build_edge_batch,
)
from tierflow.llm.minhash import (
    pairwise_intersection_sizes,
    shingle_set,
    sketch_documents,
)
from tierflow.llm.prefix_filter import find_candidate_chunks
from tierflow.llm.rows import doc_id, prepare_join_side, with_row_key
from tierflow.llm.texts import text_or_empty
from tierflow.operators.joins import lookup_join
from tierflow.runtime.scratch import materialize, materialize_with_metrics
from tierflow.runtime.session import configure

# The second round uses a different salt, so its chunks overlap and connect those of the first.
CHUNKING_ROUNDS = 2


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents whose `width`-word shingles meet a Jaccard `threshold`.

    A pair exactly at the threshold is found with probability at least `recall`, and more similar
    pairs with higher probability. The other fields limit the work per task and never drop documents.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = LEAF_SIZE
    chunk_documents: int = 500
    chunk_bytes: int = 4_000_000
    unscreened_chunks: int = 4
    links_per_task: int = MAX_EDGES_PER_TASK

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an integer ratio, so floating-point rounding cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(10**6)


DEFAULT_SIMILARITY = SimilaritySettings()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's `n_shingles`, `component_id` (the smallest connected id) and `kept` flag.

    A text shorter than the shingle width forms a single shingle. Null texts, texts without words
    and rows with a null id never match and are kept. The threshold is inclusive. Rows with the same
    id are treated as one document, but all of them are returned.
    """
    configure(docs.sparkSession)
    forest = ChosenPathForest.reaching(
        similarity.recall, similarity.threshold, similarity.leaf_size
    )
    sketches = materialize(sketch_documents(docs, similarity.width))
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    distinct_sets = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("root"),
            F.count("*").alias("copies"),
            first("signature").alias("signature"),
        )
    )
    duplicate_sets = distinct_sets.filter(col("copies") > 1).select("digest", "root")
    exact_edges = lookup_join(
        valid_sketches, duplicate_sets, ["digest"], "inner"
    ).select("doc_id", "root")

    candidate_edges = forest.plausible_links(
        distinct_sets.select(col("root").alias("doc_id"), "signature")
    )
    clusters = components(candidate_edges, similarity.links_per_task).toDF(
        "doc_id", "clump"
    )
    edges = _find_verified_edges(_with_texts(clusters, docs), similarity).unionByName(
        exact_edges
    )
    component_id = coalesce("root", "doc_id")
    return sketches.join(
        components(edges, similarity.links_per_task), "doc_id", "left"
    ).select(
        *("row_key", "doc_id", "n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the full rows kept by `find_near_duplicates`, deduplicated on id and text."""
    dropped_keys = (
        find_near_duplicates(docs, similarity)
        .filter(~col("kept"))
        .select("row_key")
        .distinct()
    )
    keyed_docs = with_row_key(docs, "doc_id", "text").dropDuplicates(["row_key"])
    return keyed_docs.join(dropped_keys, "row_key", "left_anti").select("row.*")


def _with_texts(clusters: DataFrame, docs: DataFrame) -> DataFrame:
    cluster_lookup, _ = prepare_join_side(clusters)
    texts = docs.select(doc_id(), text_or_empty().alias("text")).join(
        cluster_lookup, "doc_id"
    )
    return materialize(texts.filter(col("text").rlike(r"\S")).distinct())


def _find_verified_edges(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges that give the same components as an all-pairs comparison within each cluster.

    Large clusters are hash-partitioned into chunks twice, and pairs are compared within each chunk.
    This connects a large group of near duplicates at linear rather than quadratic cost.
    """
    chunk_count = _chunk_count(lit(True), similarity).alias("chunks")
    large_clusters = members.groupBy("clump").agg(chunk_count).filter(col("chunks") > 1)
    large_clusters, metrics = materialize_with_metrics(large_clusters)
    chunked = lookup_join(members, large_clusters, ["clump"]).fillna({"chunks": 1})
    tiles = chunked.withColumn(
        "deal", explode(_index_range(least("chunks", lit(CHUNKING_ROUNDS))))
    )
    tile = xxhash64("clump", "deal", _assign_chunk("chunks", "deal"))
    edges = _link_tiles(tiles, tile, similarity)
    if not metrics["rows"]:
        return edges

    roots = components(edges, similarity.links_per_task)
    flagged = _flag_cluster_outliers(
        lookup_join(members, large_clusters, ["clump"], "left_semi"), roots
    )
    return roots.unionByName(_link_cluster_outliers(flagged, similarity))


def _flag_cluster_outliers(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component id (`part`) and flag members outside their cluster's largest one (`stray`)."""
    labeled = members.join(roots, "doc_id", "left").withColumn(
        "part", coalesce("root", "doc_id")
    )
    labeled = materialize(labeled.drop("root"))
    sizes = labeled.groupBy("clump", "part").count()
    largest = sizes.groupBy("clump").agg(
        F.max(struct("count", "part"))["part"].alias("largest")
    )
    joined = lookup_join(labeled, materialize(largest), ["clump"], "inner")
    return joined.withColumn("stray", col("part") != col("largest"))


def _link_cluster_outliers(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compare outliers with the rest of their cluster, chunk by chunk.

    If a cluster has few outliers, they are compared with every chunk. Otherwise, an exact prefix
    filter selects each member's candidate chunks.
    """
    is_outlier = col("stray")
    outlier_chunks = col("strays")
    core_chunks = col("others")
    needs_filter = outlier_chunks > similarity.unscreened_chunks
    counts = members.groupBy("clump").agg(
        _chunk_count(is_outlier, similarity).alias("strays"),
        _chunk_count(~is_outlier, similarity).alias("others"),
    )
    counts, metrics = materialize_with_metrics(
        counts.filter(outlier_chunks > 0), screened=count_if(needs_filter)
    )
    chunk_id = when(is_outlier, _assign_chunk("strays")).otherwise(
        outlier_chunks + _assign_chunk("others")
    )
    chunked = lookup_join(members, counts, ["clump"], "inner").withColumn(
        "chunk", chunk_id
    )

    target_chunks = explode(
        _index_range(
            when(is_outlier, outlier_chunks + core_chunks).otherwise(outlier_chunks)
        )
    )
    tiles = chunked.filter(~needs_filter).withColumn("met", target_chunks)
    if metrics["screened"]:
        members_to_filter = chunked.filter(needs_filter)
        candidates = find_candidate_chunks(
            members_to_filter, similarity.width, similarity.exact_threshold
        )
        tiles = tiles.unionByName(members_to_filter.join(candidates, "doc_id"))
    tile = xxhash64("clump", least("chunk", "met"), greatest("chunk", "met"))
    return _link_tiles(tiles, tile, similarity)


def _chunk_count(condition: Column, similarity: SimilaritySettings) -> Column:
    """Build an aggregate for the number of chunks needed by the members matching `condition`."""
    chunk_fraction = greatest(
        lit(1 / similarity.chunk_documents),
        octet_length("text") / similarity.chunk_bytes,
    )
    # Summing integer millionths is order-independent, so chunking is deterministic across retries.
    return ceil(F.sum(when(condition, ceil(chunk_fraction * 1e6)).otherwise(0)) / 1e6)


def _assign_chunk(chunks: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("doc_id", *salt_cols), greatest(chunks, lit(1)))


def _index_range(count: Column) -> Column:
    return sequence(expr("0L"), count - 1)


def _link_tiles(
    members: DataFrame, tile: Column, similarity: SimilaritySettings
) -> DataFrame:
    """Link each member to the smallest id reachable through verified edges within its tile."""
    width = similarity.width
    threshold = similarity.exact_threshold

    def verify_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for group in iter_groups(batches, "tile"):
            sets = [shingle_set(text, width) for text in group["text"].to_pylist()]
            sizes = np.array([len(shingles) for shingles in sets])
            intersections = pairwise_intersection_sizes(sets)
            unions = sizes[:, None] + sizes - intersections
            adjacency = np.triu(
                intersections * threshold.denominator >= unions * threshold.numerator, 1
            )
            ids = group["doc_id"].to_numpy()
            yield build_edge_batch(
                ids, ids[find_component_roots(len(ids), *np.nonzero(adjacency))]
            )

    tiles = members.select(tile.alias("tile"), "doc_id", col("text").cast("binary"))
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return partitioned.mapInArrow(verify_tiles, EDGES_SCHEMA)
