"""Tests for the CLI and the tasks it runs."""

from __future__ import annotations

import json
import shutil
from datetime import date

import pytest

from tests.builders import (
    FIRST_BATCH,
    SECOND_BATCH,
    create_responses_df,
    to_multiset,
    list_data_files,
    day,
)
from tests.comparing import assert_matches_sql, connect
from tierflow.cli import build_parser, main
from tierflow.equivalent_sql import equivalent_sql
from tierflow.geo import queries as geo
from tierflow.plans.gold import open_gold
from tierflow.plans.replay import restore_bronze
from tierflow.quality import queries as quality
from tierflow.records import queries as records
from tierflow.reports import queries as reports
from tierflow.sources.archive import Archive
from tierflow.streaming import queries as streaming
from tierflow.tasks.registry import JOBS
from tierflow.times import now


def run_cli_task(
    name: str, source: str, target: str, *flags: str, **options: object
) -> None:
    """Run a CLI task such as "load ingest" and assert that it succeeds."""
    job, task = name.split()
    cli_args = {
        "job": job,
        "task": task,
        "source_path": source,
        "target_path": target,
        **options,
    }
    assert main([*(f"--{key}={value}" for key, value in cli_args.items()), *flags]) == 0


@pytest.fixture
def archive(spark, awkward_dir) -> Archive:
    return Archive(spark, awkward_dir)


def test_end_to_end_from_recorded_responses_to_gold_and_downstream_tasks(
    spark, workspace
):
    feed = workspace.folder("feed")
    bronze = workspace.folder("bronze")
    external, silver, gold = map(workspace.table, ("bronze", "silver", "gold"))
    responses_df = create_responses_df(spark, FIRST_BATCH).union(
        create_responses_df(spark, SECOND_BATCH, pulled_at=day(2))
    )
    responses_df.write.parquet(feed)

    def run_and_read(name, source, **options):
        target = workspace.table(name.replace(" ", "_"))
        run_cli_task(name, source, target, run_id=1, **options)
        return spark.table(target)

    run_cli_task(
        "load ingest",
        feed,
        bronze,
        "--flag_of_the_scheduler",
        key_index=workspace.table("keys"),
    )
    run_cli_task("load register", bronze, external, log_level="warning")
    run_cli_task(
        "refresh curate", bronze, silver, run_id=1, until="2024-04-01", log_level=20
    )
    before_gold = now()
    run_cli_task(
        "refresh all", bronze, gold, "--skip_nulls", silver_table=silver, run_id=2
    )
    run_cli_task("tidy recluster", silver, gold)

    injuries = {6: 1, 0: 1, 4: 1, 1: 1}
    assert spark.table(external).count() == 7
    assert to_multiset(open_gold(spark, gold).read(), "injuries") == injuries
    assert (
        to_multiset(run_and_read("export snapshot", gold, as_of=now()), "injuries")
        == injuries
    )
    assert to_multiset(
        run_and_read("export changes", gold, as_of=before_gold), "change_type"
    ) == {"insert": 4}
    commits = run_and_read("export history", gold)
    assert to_multiset(commits, "applied_by", "num_inserted_rows") == {
        ("2", 3): 1,
        ("2", 1): 1,
    }
    assert to_multiset(run_and_read("refresh monthly", gold), "crash_records") == {
        4: 1,
        2: 1,
        1: 1,
    }
    assert to_multiset(run_and_read("refresh blocks", silver), "crash_records") == {
        3: 1,
        1: 1,
    }
    audit = run_and_read(
        "check layers", gold, bronze_path=external, silver_table=silver
    )
    assert to_multiset(audit, "gold_records", "never_presented") == {
        (6, 0): 1,
        (1, 0): 1,
    }


def test_new_feed_requires_only_a_spec(spark, workspace, tmp_path):
    column_roles = {
        "key": "trip",
        "event_time": "started",
        "year": "year",
        "month": "month",
        "weekday": "weekday",
        "times": {"started": "started_at"},
        "integers": ["weekday", "riders"],
        "numbers": [],
        "points": [],
        "categories": ["line"],
        "count": "trips",
        "sums": {"passengers": "riders"},
    }
    spec = tmp_path / "trips.json"
    spec.write_text(json.dumps(column_roles))
    feed, bronze, silver, gold = map(
        workspace.folder, ("feed", "bronze", "silver", "gold")
    )
    trip = {"started": "2024-03-05T08:00:00.000", "month": 3, "line": "A"}
    create_responses_df(
        spark, [trip | {"trip": n, "riders": n} for n in (2, 3)]
    ).write.parquet(feed)

    run_cli_task("load ingest", feed, bronze, spec=spec)
    run_cli_task("refresh all", bronze, gold, silver_table=silver, run_id=1, spec=spec)
    totals = to_multiset(
        spark.read.parquet(gold), "line", "started", "trips", "passengers"
    )
    assert totals == {("A", date(2024, 3, 5), 2, 5): 1}

    spec.write_text(json.dumps(column_roles | {"sums": {"passengers": "line"}}))
    assert main(["--job=load", "--task=ingest", f"--spec={spec}"]) == 1


@pytest.mark.parametrize(
    ("name", "source", "query"),
    [
        ("check fields", "feed_responses", quality.infer_json_records),
        ("check regions", "crash_bronze", geo.assign_regions),
        ("check drift", "feed_responses", quality.schema_drift),
        ("check amendments", "crash_deliveries", records.amended_fields),
        ("check corrections", "crash_deliveries", records.gold_corrections),
        ("report years", "crash_bronze", reports.year_over_year),
    ],
)
def test_task_output_matches_query_result(
    spark, awkward_dir, workspace, name, source, query
):
    path = Archive(spark, awkward_dir).path
    target = workspace.table("result")
    extra_options = {
        "bronze_path": path("crash_bronze"),
        "outlines_path": path("region_outlines"),
    }
    for _ in range(2):
        run_cli_task(name, path(source), target, run_id="today", **extra_options)
    output_df = spark.table(target).drop("edition", "period")
    assert_matches_sql(output_df, equivalent_sql(query), awkward_dir)


def test_deliveries_are_landed_checked_for_known_keys_and_streamed_to_silver(
    spark, archive, workspace
):
    deliveries_path = archive.path("crash_deliveries")
    bronze = workspace.folder("bronze")
    keys, screened, silver = map(workspace.table, ("keys", "screened", "silver"))
    run_cli_task("load land", deliveries_path, bronze)
    run_cli_task("estimate keys", bronze, keys)
    run_cli_task(
        "estimate screen", deliveries_path, screened, run_id="today", key_filter=keys
    )
    run_cli_task(
        "stream curate",
        bronze,
        silver,
        run_id="s",
        checkpoint=workspace.folder("checkpoint"),
    )

    bronze_ids = to_multiset(spark.read.parquet(bronze), "crash_record_id")
    assert set(bronze_ids) == set(to_multiset(archive.deliveries(), "crash_record_id"))
    assert set(
        to_multiset(spark.table(screened).filter("NOT maybe_known"), "crash_record_id")
    ) == {None}
    assert to_multiset(spark.table(silver), "crash_record_id") == bronze_ids


def test_models_are_trained_and_applied(spark, archive, workspace):
    bronze = archive.path("crash_bronze")
    model = workspace.folder("model")
    risks, types, forecast = map(workspace.table, ("risks", "types", "forecast"))
    targets = {"train": "", "score": risks, "impute": types, "forecast": forecast}
    for name, target in targets.items():
        run_cli_task(
            f"model {name}", bronze, target, run_id="today", model_path=model, year=2024
        )
    missing_type_df = archive.bronze().filter("coalesce(report_type, '') = ''")
    assert (
        spark.table(risks).filter("risk BETWEEN 0 AND 1").count()
        == archive.bronze().count()
    )
    assert (
        spark.table(types).dropna(subset="predicted").count() == missing_type_df.count()
    )
    assert len(to_multiset(spark.table(forecast), "crash_date")) == 366


def test_previous_run_outputs_and_sketches_are_preserved(spark, archive, workspace):
    target = workspace.folder("distinct")
    run_cli_task(
        "estimate distinct", archive.path("crash_bronze"), target, run_id="monday"
    )
    files = list_data_files(target) | list_data_files(f"{target}_sketches")
    run_cli_task(
        "estimate distinct", archive.path("crash_bronze"), target, run_id="tuesday"
    )
    assert all(path.exists() for path in files)
    totals_df = spark.read.parquet(target).filter("level = 'all'")
    assert to_multiset(totals_df, "stored_rows") == {archive.bronze().count(): 2}


def test_stream_processes_new_bronze_files_after_restart(
    spark, archive, awkward_dir, workspace
):
    bronze_df = archive.bronze()
    is_recent = "year(ingest_date) > 2023"
    bronze = restore_bronze(bronze_df.filter(is_recent))
    slots, episodes = map(workspace.table, ("slots", "episodes"))
    stream_options = {
        "run_id": "s",
        "checkpoint": workspace.folder("checkpoint"),
        "files_per_batch": 9,
    }
    run_cli_task("stream streets", bronze.target, slots, **stream_options)
    bronze.append(bronze_df.filter(f"NOT {is_recent}"))
    run_cli_task("stream streets", bronze.target, slots, **stream_options)
    run_cli_task("report episodes", slots, episodes, run_id="today")
    expected_sql = equivalent_sql(streaming.stream_street_episodes)
    assert_matches_sql(spark.table(episodes).drop("edition"), expected_sql, awkward_dir)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("--task ingest", "Missing required argument: job"),
        ("--job load", "Missing required argument: task"),
        ("--job unload --task all", "There is no job unload"),
        ("--job load --task present", "has no task present"),
        ("--job refresh --task curate --source_path a/b --target_path c", "run_id"),
        (
            "--job refresh --task curate --source_path a/b --target_path c --run_id 1",
            "Nothing is",
        ),
    ],
)
def test_rejects_invalid_arguments(spark, caplog, arguments, complaint):
    assert main(arguments.split()) == 1
    assert complaint in caplog.text


def test_every_task_has_help_text_and_reports_missing_argument(spark, caplog):
    help_text = build_parser().format_help()
    for job, tasks in JOBS.items():
        for name, task in tasks.items():
            caplog.clear()
            assert main(["--job", job, "--task", name]) == 1
            assert "Missing required argument" in caplog.text
            assert task.__doc__ in help_text
