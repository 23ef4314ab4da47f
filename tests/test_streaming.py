"""Streaming recovery tests: a query fails after writing a batch but before Spark commits it."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import create_responses_df, to_multiset, day, create_df, record
from tierflow.plans.bronze import open_bronze
from tierflow.plans.gold import open_gold
from tierflow.plans.silver import open_silver, parse_bronze_rows
from tierflow.runtime.session import overridden
from tierflow.sources.archive import Archive
from tierflow.spec import REGION
from tierflow.storage.tracked import TrackedTable
from tierflow.streaming import deliveries, layers, monitors
from tierflow.streaming.queries import stream_curate
from tierflow.streaming.running import run_stream, read_file_stream, replay_batches


@pytest.fixture
def feed_with_a_stop(spark, tmp_path):
    """Run a job over two batches, with a simulated failure that replays the first one."""
    input_dir = str(tmp_path / "inbox")
    checkpoint = tmp_path / "checkpoint"

    def run_with_restart(job, first_df, second_df):
        with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
            first_df.write.parquet(input_dir)
            run_stream(
                job(read_file_stream(spark, input_dir, first_df.schema)),
                str(checkpoint),
            )
            delete_checkpoint_commits(checkpoint)
            second_df.write.mode("append").parquet(input_dir)
            run_stream(
                job(read_file_stream(spark, input_dir, first_df.schema)),
                str(checkpoint),
            )

    return run_with_restart


def delete_checkpoint_commits(checkpoint: Path) -> None:
    for commit_file in (checkpoint / "commits").iterdir():
        commit_file.unlink()


def load(spark, ingest_day, *records):
    return create_df(spark, [row | {"ingest_date": day(ingest_day)} for row in records])


def test_ingest(spark, feed_with_a_stop, tmp_path):
    bronze = str(tmp_path / "bronze")
    quarantine = str(tmp_path / "quarantine")
    feed_with_a_stop(
        lambda stream: layers.ingest_job(stream, bronze, quarantine),
        create_responses_df(
            spark, [record("a"), record(None), record(None), record("a", hurt=2)], "{}"
        ),
        create_responses_df(
            spark, [record("a", hurt=3), record(None), record("b")], pulled_at=day(2)
        ),
    )
    actual = to_multiset(
        open_bronze(spark, bronze).read(), "crash_record_id", "injuries_total"
    )
    assert actual == {("a", "1"): 1, (None, "1"): 3, ("b", "1"): 1}
    assert to_multiset(spark.read.parquet(quarantine), "body") == {"{}": 1}


def test_ingest_preserves_numbers_and_quarantines_wide_record(
    spark, feed_with_a_stop, workspace
):
    bronze, quarantine = map(workspace.folder, ("bronze", "quarantine"))
    wide_record = dict.fromkeys(map(str, range(10_001)), "x")
    feed_with_a_stop(
        lambda stream: layers.ingest_job(
            stream, bronze, quarantine, key_index=workspace.table("keys")
        ),
        create_responses_df(
            spark,
            '[{"crash_record_id": 1.10}, {"crash_record_id": 1.1}]',
            [wide_record],
        ),
        create_responses_df(spark, [record("1.10"), record("b")], pulled_at=day(2)),
    )
    assert to_multiset(spark.read.parquet(bronze), "crash_record_id") == {
        "1.10": 1,
        "1.1": 1,
        "b": 1,
    }
    assert spark.read.parquet(quarantine).count() == 1


@pytest.mark.parametrize(
    "job", [layers.curate_job, layers.gold_job, monitors.street_slots_job]
)
def test_rejects_new_checkpoint_for_existing_target(spark, workspace, job):
    batch_df = load(spark, 1, record("a", street_name="main st"))
    replay_batches([batch_df], lambda stream: job(stream, workspace.table("target")))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        replay_batches(
            [batch_df], lambda stream: job(stream, workspace.table("target"))
        )


def test_curate_fails_on_new_column_and_evolves_schema_after_restart(spark, workspace):
    input_dir, checkpoint, silver = map(
        workspace.folder, ("in box", "checkpoint", "silver")
    )
    evolved_df = load(spark, 1, record("a", novel="x"))
    evolved_df.write.parquet(input_dir)
    old_schema_stream = read_file_stream(
        spark, input_dir, evolved_df.drop("novel").schema
    )
    with pytest.raises(StreamingQueryException, match="New files have novel"):
        run_stream(layers.curate_job(old_schema_stream, silver), checkpoint)
    run_stream(
        layers.curate_job(
            read_file_stream(spark, input_dir, evolved_df.schema), silver
        ),
        checkpoint,
    )
    assert to_multiset(open_silver(spark, silver).read(), "novel") == {"x": 1}


def test_curate(spark, feed_with_a_stop, workspace):
    silver = workspace.table("silver")
    feed_with_a_stop(
        lambda stream: layers.curate_job(stream, silver),
        load(spark, 2, record("quick"), record("quick")),
        load(spark, 1, record("slow")),
    )
    assert to_multiset(open_silver(spark, silver).read(), "crash_record_id") == {
        "quick": 2,
        "slow": 1,
    }


def test_streaming_curation_matches_batch_curation(spark, awkward_dir):
    streamed_df = stream_curate(spark, awkward_dir)
    columns = streamed_df.drop("run_id").columns
    assert to_multiset(streamed_df, *columns) == to_multiset(
        parse_bronze_rows(Archive(spark, awkward_dir).bronze()), *columns
    )
    assert set(to_multiset(streamed_df, "run_id")) == {
        "stream-0",
        "stream-1",
        "stream-2",
    }


def test_gold(spark, feed_with_a_stop, workspace):
    gold = workspace.table("gold")
    feed_with_a_stop(
        lambda stream: layers.gold_job(stream, gold),
        load(spark, 2, record("a", hurt=2), record("b", hurt=3)),
        load(spark, 1, record("c", hurt=None)),
    )
    gold_df = open_gold(spark, gold).read()
    totals_df = gold_df.selectExpr("crash_records", "injuries", "day(ingest_date)")
    assert totals_df.collect() == [(3, 5, 2)]


def test_late_row_updates_four_sliding_windows(spark, feed_with_a_stop, workspace):
    def create_batch(time):
        return load(
            spark, 1, record("x", crash_date=f"2024-03-05T{time}", **{REGION: None})
        )

    table = workspace.table("windows")
    feed_with_a_stop(
        lambda stream: monitors.region_windows_job(stream, table),
        create_batch("06:00:00.000"),
        create_batch("05:59:59.999"),
    )
    windows_df = (
        TrackedTable(spark, table, monitors.REGION_WINDOWS_SPEC)
        .read()
        .orderBy("window_start")
    )
    assert [window.crash_records for window in windows_df.collect()] == [1, 2, 2, 2, 1]


def test_late_row_merges_two_episodes(spark, feed_with_a_stop, workspace):
    def create_batch(*times):
        rows = (
            record("x", crash_date=f"2024-03-05T{t}", street_name="main st")
            for t in times
        )
        return load(spark, 1, *rows)

    table = workspace.table("slots")
    feed_with_a_stop(
        lambda stream: monitors.street_slots_job(stream, table),
        create_batch(
            "08:00:00.000",
            "08:30:00.000",
            "10:30:00.000",
            "10:40:00.000",
            "11:40:00.001",
        ),
        create_batch("09:30:00.000"),
    )
    episodes_df = monitors.street_episodes(
        monitors.open_street_slots(spark, table).read()
    )
    assert to_multiset(episodes_df, "street", "crash_records") == {("MAIN ST", 5): 1}


def test_older_delivery_does_not_overwrite_newer_state(
    spark, feed_with_a_stop, workspace
):
    table = workspace.table("states")
    feed_with_a_stop(
        lambda stream: deliveries.record_state_job(stream, table),
        create_df(spark, [record("a", hurt=4, delivery_id=1, pulled_at=day(2))]),
        create_df(spark, [record("a", hurt=1, delivery_id=2, pulled_at=day(1))]),
    )
    states_df = deliveries.read_record_states(spark, table)
    assert to_multiset(states_df, "deliveries", "current_injuries", "worsened") == {
        (2, 4, True): 1
    }


def test_watermark_survives_restart_and_advances_within_batch(
    spark, feed_with_a_stop, workspace
):
    def create_batch(*rows):
        return create_df(
            spark,
            [
                record(key, crash_date, pulled_at=day(pull_day))
                for key, crash_date, pull_day in rows
            ],
        )

    counts_table = workspace.table("counts")
    side_output_table = workspace.table("side")
    feed_with_a_stop(
        lambda stream: deliveries.lateness_job(stream, counts_table, side_output_table),
        create_batch(
            ("old", "2020-01-01", 1),
            ("new", "2024-03-20", 1),
            ("future", "2030-01-01", 1),
        ),
        create_batch(
            ("edge", "2024-03-06", 2),
            ("newer", "2024-04-01", 2),
            ("late", "2024-03-06", 3),
        ),
    )
    spark.catalog.refreshTable(side_output_table)
    assert to_multiset(
        spark.table(side_output_table), "crash_record_id", "verdict"
    ) == {
        ("future", "left_out"): 1,
        ("late", "late"): 1,
    }
    daily_counts_df = deliveries.read_lateness_by_day(spark, counts_table)
    assert to_multiset(daily_counts_df, "on_time_rows", "late_rows") == {
        (1, 0): 3,
        (1, 1): 1,
    }
