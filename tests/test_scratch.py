"""Tests that scratch space is released as soon as it is no longer needed."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pytest

from tests.builders import create_responses_df, to_multiset, day, record
from tierflow.operators.components import connected_components
from tierflow.plans.bronze import open_bronze
from tierflow.runtime import scratch
from tierflow.runtime.frames import create_small_df
from tierflow.runtime.scratch import materialize, release, scratch_scope
from tierflow.streaming.layers import ingest_job
from tierflow.streaming.running import replay_batches


@pytest.fixture
def stored_tables(tmp_path: Path, monkeypatch):
    """Return a callable that counts the test's materialized tables in scratch space."""
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "scratch")
    )
    return lambda: len(list(tmp_path.glob("scratch/*/rows")))


def test_release_deletes_only_the_given_dataframe(spark, stored_tables):
    first_df = materialize(spark.range(3))
    second_df = materialize(spark.range(4))
    release(first_df)
    assert stored_tables() == 1 and second_df.count() == 4


def test_release_rejects_dataframe_outside_scratch_space(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "kept"))
    external_df = spark.read.parquet(str(tmp_path / "kept"))
    with pytest.raises(KeyError):
        release(external_df)
    assert external_df.count() == 3


def test_scope_releases_only_its_own_tables_even_on_error(spark, stored_tables):
    with scratch_scope():
        outer_df = materialize(spark.range(3))
        with pytest.raises(ZeroDivisionError), scratch_scope():
            release(materialize(outer_df))
            materialize(outer_df).count() / 0
        assert stored_tables() == 1 and outer_df.count() == 3
    assert stored_tables() == 0


def test_connected_components_releases_intermediate_results(spark, stored_tables):
    components_df = connected_components(
        create_small_df(spark, pairwise(range(40)), "a int, b int")
    )
    assert stored_tables() == 1
    assert to_multiset(components_df, "component", "size") == {(0, 40): 40}


def test_stream_releases_micro_batch_scratch_space(spark, tmp_path, stored_tables):
    bronze_path = str(tmp_path / "bronze")
    quarantine_path = str(tmp_path / "quarantine")
    batches = [
        create_responses_df(spark, [record("a"), record(key)], pulled_at=day(1))
        for key in "bc"
    ]
    replay_batches(
        batches, lambda stream_df: ingest_job(stream_df, bronze_path, quarantine_path)
    )
    assert stored_tables() == 0
    assert to_multiset(
        open_bronze(spark, bronze_path).read(), "crash_record_id"
    ) == dict.fromkeys("abc", 1)
