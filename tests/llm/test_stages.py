"""Tests for resuming interrupted runs and retrying failed tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import upper

from tests.llm.corpus import to_multiset, documents, generate_unique_words, write_table
from tests.test_lost_tasks import dying_once
from tierflow.errors import RunStateError
from tierflow.llm.exact_dedup import DigestIndex
from tierflow.llm.line_dedup import without_repeated_lines
from tierflow.llm.mixing import plan_mix, rising_weights
from tierflow.llm.near_dedup import without_near_duplicates
from tierflow.llm.quality import keep_good_documents
from tierflow.llm.stages import run_stages
from tierflow.runtime.scratch import Workspace, materialize


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    calls, target = [], tmp_path / "out"

    def uppercase_text(spark, docs, data_dir):
        calls.append("shout")
        return materialize(docs.withColumn("text", upper("text")))

    def duplicate_rows(spark, docs, data_dir):
        calls.append("double")
        if calls.count("double") == 1:
            (target / "double").mkdir()
            # Simulate a partial file left by an interrupted write.
            (target / "double" / "part-0.parquet").write_text("cut off")
            raise OSError("A made-up loss of the application")
        return docs.union(docs)

    stages = [("shout", uppercase_text), ("double", duplicate_rows)]
    input_dir = write_table(tmp_path, "documents", [(1, "a")])
    with pytest.raises(OSError):
        run_stages(spark, stages, input_dir, str(target))
    for _ in range(2):
        assert to_multiset(
            run_stages(spark, stages, input_dir, str(target)), "text"
        ) == {("A",): 2}
    assert calls == ["shout", "double", "double"]
    assert (target / "double" / "part-0.parquet").exists()


def test_rejects_target_from_different_run(spark, tmp_path):
    stages = [("same", lambda spark, docs, data_dir: docs)]
    target = str(tmp_path / "out")
    (tmp_path / "other").mkdir()
    first_dir = write_table(tmp_path, "documents", [(1, "a")])
    second_dir = write_table(tmp_path / "other", "documents", [(2, "b")])
    run_stages(spark, stages, first_dir, target)
    for args in [
        (stages, second_dir, target),
        ([], first_dir, target),
        (stages, first_dir, second_dir),
    ]:
        with pytest.raises(RunStateError):
            run_stages(spark, *args)


def indexed(docs):
    spark = docs.sparkSession
    return DigestIndex(spark, Workspace(spark).folder("index"), buckets=2).add(docs)


def mixed(docs):
    return plan_mix(docs, rising_weights).shards()


@pytest.mark.parametrize(
    "operator",
    [
        keep_good_documents,
        indexed,
        without_repeated_lines,
        without_near_duplicates,
        mixed,
    ],
)
def test_task_retries_do_not_change_results(spark, operator):
    texts = (
        f"{' '.join(generate_unique_words(n % 9, 8 + n % 9 * 20))} {n % 4}\nshared footer"
        for n in range(60)
    )
    docs = documents(
        spark, [(n, text, "abc"[n % 7 % 3]) for n, text in enumerate(texts)]
    )
    assert to_multiset(operator(dying_once(docs))) == to_multiset(operator(docs))
