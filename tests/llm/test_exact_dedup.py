"""Tests for exact deduplication using the digest index."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql.functions import unhex

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    digest,
    documents,
    lower,
    get_physical_plan,
    read_sample_rows,
    write_table,
)
from tierflow.llm.exact_dedup import DigestIndex
from tierflow.llm.queries import exact_duplicates


def test_keeps_largest_id_per_duplicate_group(spark, tmp_path, data_root):
    extra_rows = [(-5, "Same É"), (800, "sAME É"), (801, "same é")]
    extra_rows += [(1_000 + n, "hot") for n in range(150)]
    rows = [*read_sample_rows(data_root), *EDGE_CASE_ROWS, *extra_rows]
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[lower(text)].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = max(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
        expected.update(
            (member_id, keep_id, len(ids), member_id == keep_id, digest(text))
            for member_id in ids
        )
    assert (
        to_multiset(exact_duplicates(spark, write_table(tmp_path, "documents", rows)))
        == expected
    )


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), buckets=4).add(
        documents(spark, [(1, "a"), (2, "b")])
    )
    index = DigestIndex(spark, str(tmp_path))
    new_batch_df = documents(spark, [(3, "A"), (4, "c"), (5, "c")])
    for _ in range(2):
        dedup_results = to_multiset(
            index.add(new_batch_df), "doc_id", "keep_id", "kept"
        )
        assert set(dedup_results) == {(3, 1, False), (4, 5, False), (5, 5, True)}
        assert to_multiset(index.read(), "keep_id") == {(1,): 1, (2,): 1, (5,): 1}
    assert index.buckets == 4


def test_bucketed_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(documents(spark, [(n, str(n)) for n in range(50)]))
    plan = get_physical_plan(
        index.unknown(spark.range(9).select(unhex("id").alias("digest")))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    assert len(list(tmp_path.glob("*.parquet"))) == 4
