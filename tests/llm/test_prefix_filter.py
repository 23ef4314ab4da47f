"""Tests that prefix filtering of large clusters keeps all matches and prunes most comparisons."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import permutations

from tests.llm.corpus import to_multiset, generate_unique_words
from tierflow.llm.prefix_filter import find_candidate_chunks
from tierflow.runtime.frames import create_small_df

MEMBERS_SCHEMA = "clump bigint, doc_id bigint, chunk bigint, part bigint, text string"


def get_candidate_pairs(
    spark, members: list[tuple[int, int, list[str]]]
) -> set[tuple[int, int]]:
    """Return candidate ID pairs for (doc_id, component, words) rows, using one chunk per ID."""
    rows = [
        (0, doc_id, doc_id, component, " ".join(words))
        for doc_id, component, words in members
    ]
    return set(
        to_multiset(
            find_candidate_chunks(
                create_small_df(spark, rows, MEMBERS_SCHEMA), 1, Fraction(4, 5)
            )
        )
    )


def test_similar_pairs_across_components_are_candidates_in_both_directions(spark):
    rng = random.Random(0)
    vocabulary = generate_unique_words(0, 14)
    members = [
        (n % 350, n % 70, rng.sample(vocabulary, rng.randint(1, 12)))
        for n in range(400)
    ]
    similar_pairs = {
        (left_id, right_id)
        for (left_id, left_component, left), (
            right_id,
            right_component,
            right,
        ) in permutations(members, 2)
        if left_component != right_component
        and 5 * len({*left} & {*right}) >= 4 * len({*left, *right})
    }
    assert len(similar_pairs) > 500 and similar_pairs <= get_candidate_pairs(
        spark, members
    )


def test_prunes_templated_pages_connected_clusters_and_distant_revisions(spark):
    template = generate_unique_words(0, 60)
    revision_words = generate_unique_words(1, 600)
    pages = [(n, n, template + generate_unique_words(10 + n, 8)) for n in range(100)]
    clusters = [
        (100 + n, 100 + n % 2, template + generate_unique_words(2 + n % 2, 8))
        for n in range(100)
    ]
    chain = [(200 + n, 200 + n, revision_words[5 * n : 5 * n + 45]) for n in range(100)]
    adjacent_pairs = {
        pair for n in range(200, 299) for pair in ((n, n + 1), (n + 1, n))
    }
    candidates = get_candidate_pairs(spark, [*pages, *clusters, *chain])
    assert adjacent_pairs <= candidates
    assert all(
        left_id >= 200 and abs(left_id - right_id) < 9
        for left_id, right_id in candidates
    )
