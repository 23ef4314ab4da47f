"""Tests for cross-document line deduplication."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    digest,
    documents,
    lower,
    read_sample_rows,
    write_table,
)
from tierflow.llm.line_dedup import (
    dedup_lines,
    find_candidate_duplicates,
    without_repeated_lines,
)
from tierflow.llm.queries import repeated_lines
from tierflow.runtime.session import overridden

LINE_DEDUP_ROWS = [
    (800, "ten chars!\nnine char\nten chars!\nÉlan is long enough\n"),
    (
        801,
        "\t TEN CHARS! \r\nnine char\nélan is long enough\n\u00a0ten chars!\nten chars!",
    ),
    (802, "ten chars!"),
    (802, "another text under one id\nten chars!"),
    (None, "ten chars!\nonly in a row without id"),
    (950, LONG_TEXT),
]


def reference_dedup_lines(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    ranked_docs = [
        (math.inf if row[0] is None else row[0], (row[1] or "").split("\n"))
        for row in rows
    ]
    min_rank_by_line = {
        normalize(line): rank
        for rank, lines in sorted(ranked_docs, reverse=True)
        for line in lines
    }
    results = []
    for row, (rank, lines) in zip(rows, ranked_docs):
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank_by_line[normalize(line)] == rank
        ]
        results.append(
            (
                row[0],
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return results


def test_matches_reference_implementation(spark, tmp_path, data_root):
    rows = [*read_sample_rows(data_root), *EDGE_CASE_ROWS, *LINE_DEDUP_ROWS]
    expected = Counter(
        (*id_and_counts, digest(text))
        for *id_and_counts, text in reference_dedup_lines(rows)
    )
    assert (
        to_multiset(repeated_lines(spark, write_table(tmp_path, "documents", rows)))
        == expected
    )


def test_matches_reference_when_filter_exceeds_broadcast_limit(spark, data_root):
    rows = [*read_sample_rows(data_root), *LINE_DEDUP_ROWS]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = dedup_lines(documents(spark, rows), max_broadcast=0)
    assert to_multiset(result_df, "doc_id", "n_lines", "n_dropped", "text") == Counter(
        reference_dedup_lines(rows)
    )


@pytest.mark.parametrize("copies", [2, 300])
def test_candidates_include_all_duplicates_with_few_false_positives(spark, copies):
    rows = [
        (0, LONG_TEXT),
        *((n + 1, "a line that is repeated") for n in range(copies)),
    ]
    candidate_counts = to_multiset(
        find_candidate_duplicates(documents(spark, rows)), "doc_id"
    )
    assert candidate_counts.pop((0,), 0) < 50 and len(candidate_counts) == copies


def test_modifies_only_documents_with_dropped_lines(spark):
    rows = [(1, "a shared line\nx", "s"), (2, "y\nA shared line", None), (3, None, "s")]
    deduped_df = without_repeated_lines(documents(spark, rows))
    assert set(to_multiset(deduped_df)) == {rows[0], (2, "y", None), rows[2]}
