"""Mix sources to target weights, producing shards that are each a representative sample.

Each source's documents form a stream in seeded random order. The stream is repeated as needed to
reach the source's target and split into blocks of words, giving the source an exact block quota. A
binary tree splits the quotas between halves of the shards using multivariate hypergeometric
sampling, equivalent to a global shuffle of all blocks. Each shard traverses its own path down the
tree, selects its range of each source's permuted blocks, and shuffles the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tierflow.llm.arrays import Batches, splitmix64
from tierflow.llm.rows import doc_id, with_row_key, row_key
from tierflow.llm.texts import WORD_PATTERN, count_matches, text_or_empty
from tierflow.operators.joins import lookup_join
from tierflow.runtime.frames import collect_bounded, create_small_df
from tierflow.runtime.scratch import materialize
from tierflow.runtime.session import SHUFFLE_PARTITIONS, configure

Weights = Mapping[str | None, float]
IDENTITY_COLUMNS = ("doc_id", "text", "source")
SOURCES_SCHEMA = (
    "source string, stream int, source_size long, target double, quota long, lanes long"
)
# NumPy's sampler requires a population below one billion, so larger mixes use larger blocks.
MAX_BLOCKS = 500_000_000
FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixSettings:
    """Mix size (`share`, a fraction of the corpus word count), epoch limit and shard layout."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1_024
    shard_words: int = 1_000_000
    seed: int = 0


DEFAULT_SETTINGS = MixSettings()


@dataclass(frozen=True)
class Mix:
    """A sampling plan: which documents are selected, how often, and for which shards.

    `draws` has one row per document copy, with its `epoch`, sampled word count (`words`), `shard`
    and sort key within the shard (`turn`). Only the last copy in a source's stream can be partial.
    """

    docs: DataFrame
    lined_up: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `size`, source size and `target`, and words sampled (`taken`)."""
        join_keys = ["stream", "lane", "rank"]
        sampled_words = self.draws.groupBy(join_keys).agg(F.sum("words").alias("taken"))
        doc_usage = self.lined_up.join(sampled_words, join_keys, "left").fillna(
            {"taken": 0}
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def shards(self) -> DataFrame:
        """Return one `row` per copy, partitioned by `shard` and sorted by `shard` and `turn`.

        Texts are never truncated: a partial copy is included if at least half of it was sampled.
        """
        copies = self.draws.filter(2 * col("words") >= col("size"))
        unique_docs = with_row_key(self.docs, *IDENTITY_COLUMNS).dropDuplicates(
            ["row_key"]
        )
        mixed = unique_docs.join(copies, "row_key").select("shard", "turn", "row")
        # Assign shards round-robin to balance partitions; hash partitioning could cause skew.
        n_partitions = int(mixed.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        return mixed.repartitionById(n_partitions, "shard").sortWithinPartitions(
            "shard", "turn"
        )

    def documents(self) -> DataFrame:
        """Return the rows of `shards` in the same order, with only the input columns."""
        return self.shards().select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    settings: MixSettings = DEFAULT_SETTINGS,
) -> Mix:
    """Plan a mix in which each `source` contributes words in proportion to its weight.

    `weights` may be a callable that receives the sources sorted by code point, nulls last. Null is
    a valid source, and sources without a weight are excluded. Each document is sampled at most
    `max_epochs` times; any shortfall is redistributed among the other sources. Texts without words
    are never sampled. Duplicate rows count as separate documents, and IDs may be null. The result
    depends only on the rows and settings, not on the input partitioning.
    """
    spark = configure(docs.sparkSession)
    word_count = count_matches(text_or_empty(), WORD_PATTERN).alias("size")
    source = col("source").cast("string").alias("source")
    doc_sizes = materialize(
        docs.select(row_key(*IDENTITY_COLUMNS), doc_id(), source, word_count)
    )
    totals = collect_bounded(
        doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*")), "sources"
    )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names, source_sizes, doc_counts = ([row[i] for row in totals] for i in range(3))

    source_weights = weights(names) if callable(weights) else weights
    limits = [settings.max_epochs * n_words for n_words in source_sizes]
    word_budget = Fraction(settings.share) * sum(source_sizes)
    targets = allocate_by_weight(
        word_budget, [source_weights.get(name, 0) for name in names], limits
    )
    quotas = [round(target) for target in targets]
    bucket_counts = [math.isqrt(count) for count in doc_counts]
    source_rows = zip(
        names,
        range(len(names)),
        source_sizes,
        map(float, targets),
        quotas,
        bucket_counts,
        strict=True,
    )
    sources = broadcast(create_small_df(spark, source_rows, SOURCES_SCHEMA))
    doc_offsets = materialize(
        _assign_word_offsets(lookup_join(doc_sizes, sources, ["source"]), settings.seed)
    )
    return Mix(docs, doc_offsets, _sample_to_quotas(doc_offsets, quotas, settings))


def rising_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, capping each share at its limit and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("A weight is negative")
    exact_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    allocations = [Fraction(0)] * len(weights)
    remaining_weight = sum(exact_weights.values())
    for i in sorted(exact_weights, key=lambda i: limits[i] / exact_weights[i]):
        allocations[i] = min(
            total * exact_weights[i] / remaining_weight, Fraction(limits[i])
        )
        total = total - allocations[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return allocations


def shard_ranges(
    quotas: Sequence[int], n_shards: int, shard_id: int, seed: int
) -> list[range]:
    """Return the index range within each source's quota that is assigned to the shard.

    Each node is seeded by its position in the tree, so all shards below it compute the same split.
    """
    counts, total = np.array(quotas, np.int64), sum(quotas)
    starts, low, high = np.zeros_like(counts), 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_capacity)
        if shard_id < middle:
            counts, high = left_counts, middle
        else:
            starts, counts, low = starts + left_counts, counts - left_counts, middle
    return [
        range(start, start + count) for start, count in zip(starts, counts, strict=True)
    ]


def permute_indices(positions: range, size: int, seed: Sequence[int]) -> np.ndarray:
    """Return a slice of a seeded permutation of `range(size)` without materializing the rest.

    Uses a Feistel network over the next larger power of four, cycle-walking out-of-range values.
    """
    round_keys = np.random.SeedSequence(seed).generate_state(FEISTEL_ROUNDS, np.uint64)
    half_bits = (size.bit_length() + 1) // 2
    shift = np.uint64(half_bits)
    mask = np.uint64(2**half_bits - 1)
    values = np.arange(positions.start, positions.stop, dtype=np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> shift
        right = values[pending] & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[pending] = (left << shift) | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _assign_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add `start`, each row's word offset within its source's stream.

    A source of n rows is summed in sqrt(n) buckets, keeping window partitions near sqrt(n) rows.
    """
    row_hash = xxhash64(lit(seed), "row_key")
    bucketed = doc_sizes.withColumn("lane", pmod(row_hash, col("lanes")))
    bucket_totals = bucketed.groupBy("stream", "lane").agg(F.sum("size").alias("words"))
    preceding_words = F.sum("words").over(
        Window.partitionBy("stream").orderBy("lane")
    ) - col("words")
    bucket_offsets = bucket_totals.select(
        "stream", "lane", preceding_words.alias("offset")
    )

    bucket_window = Window.partitionBy("stream", "lane").orderBy(row_hash, "row_key")
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offsets = bucketed.join(bucket_offsets, ["stream", "lane"]).withColumns(
        {
            "rank": row_number().over(bucket_window),
            "start": col("offset") + running_total - col("size"),
        }
    )
    return doc_offsets.drop("offset", "lanes")


def _sample_to_quotas(
    doc_offsets: DataFrame, quotas: Sequence[int], settings: MixSettings
) -> DataFrame:
    """Sample document copies up to each source's word quota and assign them to shards by block."""
    block_words = max(settings.block_words, -(-sum(quotas) // MAX_BLOCKS))
    n_shards = -(-sum(quotas) // settings.shard_words)
    block_quotas = [-(-quota // block_words) for quota in quotas]
    blocks = _assign_blocks_to_shards(
        doc_offsets.sparkSession, block_quotas, n_shards, settings.seed
    )

    epochs = sequence(lit(0), expr("(quota - start - 1) DIV source_size"))
    copies = (
        doc_offsets.filter((col("size") > 0) & (col("start") < col("quota")))
        .withColumn("epoch", explode(epochs))
        .withColumn("at", col("epoch") * col("source_size") + col("start"))
        .withColumn("block", expr(f"at DIV {block_words}"))
    )
    return copies.join(blocks, ["stream", "block"]).select(
        *(
            "row_key",
            "doc_id",
            "source",
            "stream",
            "lane",
            "rank",
            "size",
            "epoch",
            "shard",
        ),
        least("size", col("quota") - col("at")).alias("words"),
        xxhash64(lit(settings.seed), "stream", "at").alias("turn"),
    )


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int
) -> DataFrame:
    def sample_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in batch["id"].to_pylist():
                for stream_id, positions in enumerate(
                    shard_ranges(quotas, n_shards, shard_id, seed)
                ):
                    if positions:
                        block_ids = permute_indices(
                            positions, quotas[stream_id], [seed, stream_id]
                        )
                        id_columns = (
                            np.full(len(block_ids), value, np.int32)
                            for value in (shard_id, stream_id)
                        )
                        yield pa.record_batch(
                            [*id_columns, block_ids], ["shard", "stream", "block"]
                        )

    blocks = spark.range(n_shards).mapInArrow(
        sample_blocks, "shard int, stream int, block long"
    )
    # Force a sort-merge join; Spark would estimate one row per shard and broadcast the blocks.
    return blocks.hint("merge")
