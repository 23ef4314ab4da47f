"""Tests for mixing sources according to target weights."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    read_sample_rows,
    words,
    write_table,
)
from tierflow.llm.mixing import (
    MixSettings,
    permute_indices,
    plan_mix,
    shard_ranges,
    allocate_by_weight,
)
from tierflow.llm.queries import source_mix


def reference_mix_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: 1 + i % 3 for i, name in enumerate(sources)}, {}
    while True:
        uncapped = [name for name in sources if name not in capped]
        unit = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if unit * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {name: unit * weights[name] for name in uncapped}
        capped |= over_cap


def test_each_source_is_sampled_to_target_size(spark, tmp_path, data_root):
    rows = [*read_sample_rows(data_root), *EDGE_CASE_ROWS, (800, "a few words", None)]
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = reference_mix_targets(sizes)
    result = source_mix(spark, write_table(tmp_path, "documents", rows)).collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, abs=0.5)


def test_shards_are_balanced_mixed_and_independent_of_partitioning(spark):
    rows = [(n, "word " * 10, "big" if n % 4 else "small") for n in range(1_200)]
    docs = documents(spark, rows)
    weights = {"big": 1, "small": 1}
    settings = MixSettings(block_words=20, shard_words=2_000)
    columns = ("shard", "turn", "row.doc_id", "row.source")
    mixed = to_multiset(plan_mix(docs, weights, settings).shards(), *columns)
    repartitioned_df = plan_mix(docs.repartition(7), weights, settings).shards()
    assert mixed == to_multiset(repartitioned_df, *columns)

    shards = defaultdict(Counter)
    for shard, _, _, source in mixed:
        shards[shard][source] += 1
    assert [shard.total() for shard in shards.values()] == [200] * 6
    assert all(60 <= shard["small"] <= 140 for shard in shards.values())
    copies = Counter((doc_id, source) for _, _, doc_id, source in mixed)
    assert {(source, count) for (_, source), count in copies.items()} == {
        ("big", 1),
        ("small", 2),
    }


def test_duplicate_rows_are_sampled_separately_and_unweighted_sources_are_excluded(
    spark,
):
    docs = documents(spark, [(1, "a b", "x")] * 3 + [(2, "c d e f g h", "y")])
    assert to_multiset(plan_mix(docs, {"x": 1}).documents()) == {(1, "a b", "x"): 6}


def test_allocation_above_cap_is_redistributed():
    assert allocate_by_weight(Fraction(100), [1, 1, 2, 0], [100, 28, 10, 50]) == [
        62,
        28,
        10,
        0,
    ]
    with pytest.raises(ValueError, match="negative"):
        allocate_by_weight(Fraction(1), [-1], [1])


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_shard_ranges_assign_every_block_exactly_once(quotas, num_shards, seed):
    ranges = [
        shard_ranges(quotas, num_shards, shard, seed) for shard in range(num_shards)
    ]
    assert np.ptp([sum(map(len, source_ranges)) for source_ranges in ranges]) <= 1
    for source, quota in enumerate(quotas):
        indices = np.concatenate(
            [
                permute_indices(source_ranges[source], quota, [seed])
                for source_ranges in ranges
            ]
        )
        assert sorted(indices) == list(range(quota))


def test_source_count_per_shard_matches_global_shuffle_distribution():
    block_counts = [
        len(shard_ranges([300, 500], 8, 5, seed)[0]) for seed in range(1_500)
    ]
    assert np.mean(block_counts) == pytest.approx(37.5, abs=0.5)
    assert np.var(block_counts) == pytest.approx(
        100 * 3 / 8 * 5 / 8 * 700 / 799, rel=0.15
    )
