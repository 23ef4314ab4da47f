"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    lower,
    generate_unique_words,
    read_sample_rows,
    words,
    write_table,
)
from tierflow.llm import near_dedup
from tierflow.llm.chosen_path import ChosenPathForest
from tierflow.llm.near_dedup import (
    SimilaritySettings,
    find_near_duplicates,
    without_near_duplicates,
)
from tierflow.llm.queries import near_duplicate_groups

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> Counter:
    def get_shingles(text: str | None) -> set:
        tokens = words(lower(text))
        starts = range(max(len(tokens) - shingle_size, 0) + 1)
        return {tuple(tokens[start : start + shingle_size]) for start in starts} - {()}

    shingle_sets = [(row[0], get_shingles(row[1])) for row in rows]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if None not in (a, b) and (overlap := len(left & right)):
            if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                low, high = sorted((roots[a], roots[b]))
                roots = {
                    doc_id: low if root == high else root
                    for doc_id, root in roots.items()
                }
    return Counter(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def replace_random_words(original: list[str], edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(original)), edits),
            generate_unique_words(seed, edits),
        )
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(original))


def test_groups_match_brute_force(spark, tmp_path, data_root):
    tokens = generate_unique_words(1, 11)
    extra_rows = [
        (800, " ".join(tokens)),
        (801, " ".join(tokens[:9])),
        (802, " ".join(tokens[3:])),
    ]
    extra_rows += [
        (803, "One"),
        (804, " oNE "),
        (805, "Öne"),
        (806, "öne"),
        (807, LONG_TEXT + " more"),
    ]
    rows = [*read_sample_rows(data_root), *EDGE_CASE_ROWS, *extra_rows]
    result = to_multiset(
        near_duplicate_groups(spark, write_table(tmp_path, "documents", rows))
    )
    assert result == brute_force_near_duplicates(rows, 2)
    assert (801, 8, 800, False) in result and (802, 7, 802, True) in result


@pytest.mark.parametrize("unscreened", [0, 4])
def test_clusters_and_chains_exceeding_task_limits_match_brute_force(spark, unscreened):
    dense_cluster = [
        replace_random_words(generate_unique_words(1, 200), n % 9, 100 + n)
        for n in range(150)
    ]
    sparse_cluster = [
        replace_random_words(generate_unique_words(2, 200), 4, 300 + n // 2)
        + " end" * (n % 2)
        for n in range(80)
    ]
    chain = [
        " ".join(generate_unique_words(3, 900)[start : start + 150])
        for start in range(0, 700, 10)
    ]
    texts = [*dense_cluster, *sparse_cluster, *chain]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    small_task_settings = SimilaritySettings(
        leaf_size=6, chunk_documents=16, unscreened_chunks=unscreened, links_per_task=50
    )
    groups_df = find_near_duplicates(documents(spark, rows), small_task_settings)
    assert to_multiset(groups_df, *COLUMNS) == brute_force_near_duplicates(rows, 5)


def test_outlier_with_lowest_id_does_not_split_cluster(spark, monkeypatch):
    def spy_link_tiles(members, *args):
        member_counts.append(members.count())
        return link_tiles(members, *args)

    member_counts = []
    link_tiles = near_dedup._link_tiles
    monkeypatch.setattr(near_dedup, "_link_tiles", spy_link_tiles)
    cluster = [
        " ".join([*generate_unique_words(1, 200), f"end{n}"]) for n in range(400)
    ]
    rows = list(
        enumerate(
            [
                " ".join(generate_unique_words(1, 200) + generate_unique_words(2, 52)),
                *cluster,
            ]
        )
    )
    unfiltered_settings = SimilaritySettings(
        chunk_documents=16, unscreened_chunks=1_000
    )
    groups_df = find_near_duplicates(documents(spark, rows), unfiltered_settings)
    assert to_multiset(groups_df, "component_id") == {(0,): 1, (1,): 400}
    assert 3 * len(rows) < sum(member_counts) < 4 * len(rows)


def test_pairs_at_similarity_threshold_meet_target_recall(spark):
    rows = enumerate(
        " ".join(generate_unique_words(n, 54)[start:])
        for n in range(1_500)
        for start in (0, 10)
    )
    kept_counts = to_multiset(find_near_duplicates(documents(spark, rows)), "kept")
    assert 1_497 <= kept_counts[(False,)] <= 1_500


def test_keeps_one_row_per_group(spark):
    text = " ".join(generate_unique_words(1, 100))
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (3, None),
        (4, None),
        (None, text),
    ]
    deduplicated_df = without_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id") == {
        (1,): 1,
        (3,): 1,
        (4,): 1,
        (None,): 1,
    }


def test_higher_recall_or_lower_threshold_requires_more_trees():
    tree_counts = [
        ChosenPathForest.reaching(*params).trees
        for params in ((0.9, 0.8), (0.999, 0.8), (0.999, 0.7))
    ]
    assert (
        tree_counts == sorted(set(tree_counts))
        and ChosenPathForest.reaching(0.999, 1).trees == 1
    )
    with pytest.raises(ValueError, match="trees"):
        ChosenPathForest.reaching(0.999, 0.1)
