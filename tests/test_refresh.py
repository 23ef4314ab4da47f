"""Tests for the silver and gold refresh, including retries, failures and interrupted runs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tests.builders import (
    FIRST_BATCH,
    SECOND_BATCH,
    to_multiset,
    list_data_files,
    day,
    create_df,
    record,
    stopping_at,
)
from tierflow.errors import (
    DuplicateKeyError,
    MissingArgumentError,
    RunStateError,
    ValueParseError,
)
from tierflow.maintenance import erasure
from tierflow.plans import adoption
from tierflow.plans.bronze import land, open_bronze
from tierflow.plans.gold import open_gold, present
from tierflow.plans.monthly import sync_from_gold, open_monthly
from tierflow.plans.refresh import refresh
from tierflow.plans.silver import curate, open_silver
from tierflow.quality import quarantine
from tierflow.storage.ledger import Ledger
from tierflow.tasks.registry import run_task
from tierflow.tasks.request import TaskRequest

EXPECTED_AFTER_TWO_RUNS = {
    date(2024, 3, 5): (3, 1, 6, "r2"),
    date(2023, 12, 31): (1, 0, 0, "r1"),
    date(2024, 3, 6): (2, None, None, "r2"),
    date(2024, 3, 7): (1, 0, 1, "r2"),
}


@dataclass
class MedallionLayers:
    """Bronze, silver and gold layers for a test. Each call reopens them to mimic a new process."""

    spark: SparkSession
    bronze: str
    silver: str
    gold: str

    def land(self, records, ingest_day):
        land(
            create_df(self.spark, records),
            open_bronze(self.spark, self.bronze),
            day(ingest_day),
        )

    def curate(self, run_id, **options):
        return curate(self.spark, self.bronze, self.silver, run_id, **options)

    def present(self, run_id):
        return present(self.spark, self.silver, self.gold, run_id)

    def refresh(self, run_id, **options):
        return refresh(
            self.spark, self.bronze, self.silver, self.gold, run_id, **options
        )

    def repair(self, task, run_id, **options):
        request = TaskRequest(
            "repair", task, self.silver, self.gold, run_id=run_id, **options
        )
        return run_task(self.spark, request)

    def silver_rows(self):
        return open_silver(self.spark, self.silver).read()

    def gold_by_day(self):
        gold_df = open_gold(self.spark, self.gold).read()
        row_counts = to_multiset(
            gold_df, "crash_date", "crash_records", "fatalities", "injuries", "run_id"
        )
        assert row_counts.total() == len({row[0] for row in row_counts})
        return {row[0]: row[1:] for row in row_counts}

    def files(self):
        tables = (
            open_silver(self.spark, self.silver),
            open_gold(self.spark, self.gold),
        )
        return set().union(
            *(list_data_files(table.store.location()) for table in tables)
        )


@pytest.fixture(scope="module")
def two_loads(spark, tmp_path_factory):
    bronze = open_bronze(spark, str(tmp_path_factory.mktemp("bronze")))
    land(create_df(spark, FIRST_BATCH), bronze, day(1))
    land(create_df(spark, SECOND_BATCH), bronze, day(2))
    return bronze.target


@pytest.fixture
def layers(spark, two_loads, workspace):
    return MedallionLayers(
        spark, two_loads, workspace.table("silver"), workspace.table("gold")
    )


@pytest.fixture
def blank(layers, tmp_path):
    layers.bronze = str(tmp_path / "bronze")
    return layers


def test_refresh_is_incremental_and_idempotent(spark, two_loads, place):
    layers = MedallionLayers(spark, two_loads, place("silver"), place("gold"))
    layers.refresh("r1", until=day(1))
    untouched_files = {path for path in layers.files() if "period=2023" in path.parts}
    report = layers.refresh("r2")

    assert (report.curated.kept_rows, report.curated.mark_before) == (3, day(1))
    assert (report.presented.num_inserted_rows, report.presented.num_updated_rows) == (
        1,
        2,
    )
    assert layers.gold_by_day() == EXPECTED_AFTER_TWO_RUNS
    assert open_gold(spark, layers.gold).changes_of("r2").count() == 5
    assert layers.silver_rows().columns[:3] == ["run_id", "ingest_date", "group_id"]
    assert dict(layers.silver_rows().dtypes)["location"].startswith("struct")

    files = layers.files()
    assert untouched_files and untouched_files <= files
    assert layers.refresh("r2") == report
    layers.refresh("r1")
    assert layers.refresh("r3").curated.kept_rows == 0
    assert layers.files() == files


def test_refresh_merges_pending_run_into_gold(layers):
    layers.curate("r1", until=day(1))
    report = layers.refresh("r2")
    assert [(c.commit_id, c.applied_by) for c in report.caught_up] == [("r1", "r2")]
    assert layers.gold_by_day() == EXPECTED_AFTER_TWO_RUNS


@pytest.mark.parametrize("next_run", ["r1", "r2"])
def test_rows_are_processed_exactly_once_after_interrupted_curation(layers, next_run):
    with stopping_at(Ledger, "finish"):
        layers.curate("r1", until=day(1))
    with pytest.raises(RunStateError):
        layers.present("r1")
    layers.curate(next_run)
    assert to_multiset(layers.silver_rows(), "run_id") == {next_run: 7}


@pytest.mark.parametrize("moment", ["begin", "finish"])
def test_interrupted_merge_is_applied_exactly_once(spark, layers, moment):
    layers.refresh("r1", until=day(1))
    layers.curate("r2")
    with stopping_at(Ledger, moment):
        layers.present("r2")
    if moment == "finish":
        # Simulate the worst case: the partition is deleted but its replacement is not in place.
        open_gold(spark, layers.gold).store.clear([(2024,)])
    layers.refresh("r3")
    assert layers.gold_by_day() == EXPECTED_AFTER_TWO_RUNS


def test_run_superseded_by_concurrent_run_fails_and_is_not_merged(spark, layers):
    original_finish = Ledger.finish

    def finish_after_concurrent_run(ledger, step, **details):
        if step.name == "slow":
            layers.curate("quick")
        return original_finish(ledger, step, **details)

    with patch.object(Ledger, "finish", finish_after_concurrent_run):
        with pytest.raises(RunStateError, match="Another job"):
            layers.curate("slow")
    layers.refresh("next")
    assert open_gold(spark, layers.gold).commit_ids() == ["quick", "next"]
    assert sum(record_count for record_count, *_ in layers.gold_by_day().values()) == 7


def test_strict_curation_fails_before_writing(spark, blank):
    blank.land([record("a"), record("b", hurt="1.0")], 1)
    with pytest.raises(ValueParseError, match="injuries_total is '1.0'"):
        blank.curate("r1", strict=True)
    assert not spark.catalog.tableExists(blank.silver)
    blank.curate("r1")
    assert to_multiset(blank.silver_rows(), "injuries_total") == {1: 1, None: 1}


def test_conflicting_weekdays_aggregate_into_one_gold_row(spark, blank, caplog):
    bad_records = [
        record("a", crash_day_of_week="7"),
        record("c", "2024-03-06", crash_day_of_week="7"),
    ]
    blank.land([*bad_records, record("b")], 1)
    blank.refresh("r1")
    gold = open_gold(spark, blank.gold)
    assert to_multiset(gold.read(), "crash_day_of_week", "crash_records") == {
        (3, 2): 1,
        (7, 1): 1,
    }
    (conflict_id,) = to_multiset(gold.summaries.read().filter("in_conflict"), "id")
    assert conflict_id in caplog.text


def test_rejects_missing_arguments(spark, layers):
    for run_stage in (layers.curate, layers.present, layers.refresh):
        with pytest.raises(MissingArgumentError, match="run_id"):
            run_stage("")
    with pytest.raises(MissingArgumentError, match="source_table, target_table"):
        present(spark, None, "", "r1")


def test_reconcile_restores_null_totals_and_excludes_pending_runs(blank):
    blank.land(FIRST_BATCH, 1)
    blank.refresh("r1")
    blank.land(SECOND_BATCH, 2)
    blank.refresh("r2")
    blank.land([record("waiting", "2024-03-06", "DESK", "NO_INJURY", hurt=100)], 3)
    blank.curate("r3")

    assert blank.repair("reconcile", "audit").num_affected_rows == 1
    assert blank.gold_by_day() == {
        **EXPECTED_AFTER_TWO_RUNS,
        date(2024, 3, 6): (2, 0, 4, "r2"),
    }


def test_reprocess_overwrites_date_range_idempotently(layers):
    layers.refresh("r1", until=day(1))
    layers.refresh("r2")
    date_range = {"first_day": date(2024, 3, 6), "last_day": date(2024, 3, 6)}
    layers.repair("reprocess", "fix", **date_range)
    files = layers.files()
    layers.repair("reprocess", "fix", **date_range)
    assert layers.files() == files
    assert layers.gold_by_day() == {
        **EXPECTED_AFTER_TWO_RUNS,
        date(2024, 3, 6): (2, 0, 4, "fix"),
    }


def test_withdrawn_run_is_removed_from_silver_gold_and_monthly_tables(
    spark, two_loads, place
):
    layers = MedallionLayers(spark, two_loads, place("silver"), place("gold"))
    layers.refresh("r1", until=day(1))
    layers.refresh("r2")
    layers.repair("withdraw", "r1")
    files = layers.files()
    layers.repair("withdraw", "r1")
    layers.refresh("r1")

    assert layers.files() == files
    assert to_multiset(layers.silver_rows(), "run_id") == {"r2": 3}
    assert layers.gold_by_day() == {
        date(2024, 3, 5): (1, 0, 1, "r2"),
        date(2024, 3, 6): (1, 0, 4, "r2"),
        date(2024, 3, 7): (1, 0, 1, "r2"),
    }

    gold = open_gold(spark, layers.gold)
    monthly = open_monthly(spark, place("monthly"))
    assert len(sync_from_gold(gold, monthly)) == 3
    assert sync_from_gold(gold, open_monthly(spark, place("monthly"))) == []
    assert set(to_multiset(monthly.read(), "crash_type", "gold_rows", "injuries")) == {
        ("INJURY", 2, 2),
        ("NO_INJURY", 1, 4),
    }


def test_gap_repair_backfills_load_curated_while_partially_written(spark, blank):
    geo_record = record("a", location='{"type": "Point", "coordinates": [1.5, 2.5]}')
    batch = [geo_record, record(None), record(None), geo_record, record("b")]
    blank.land(batch[:2], 1)
    blank.curate("r1")
    blank.land(batch, 1)

    request = TaskRequest("repair", "gaps", blank.bronze, blank.silver, run_id="repair")
    assert [run_task(spark, request), run_task(spark, request)] == [3, 0]
    assert to_multiset(blank.silver_rows(), "crash_record_id") == {
        "a": 2,
        None: 2,
        "b": 1,
    }


def test_curation_fails_until_interrupted_bronze_rewrite_completes(spark, blank):
    blank.land(FIRST_BATCH, 1)
    blank.land(SECOND_BATCH, 2)
    compaction_request = TaskRequest("tidy", "compact", target_path=blank.bronze)
    with stopping_at(Ledger, "finish"):
        run_task(spark, compaction_request)
    with pytest.raises(RunStateError, match="rewrite"):
        blank.curate("r1")
    run_task(spark, compaction_request)
    assert blank.curate("r1").kept_rows == 7


def test_validation_processes_each_load_once_even_if_all_rows_are_invalid(spark, blank):
    def run_strict_task(job, task, run_id):
        request = TaskRequest(
            job, task, blank.bronze, blank.silver, run_id, strict=True
        )
        return run_task(spark, request)

    blank.land([record("good"), record("bad", hurt="1.0", fatal="")], 1)
    blank.land([record("worse", crash_hour="noon")], 2)
    for run_id in ("r1", "r1", "r2"):
        run_strict_task("refresh", "validate", run_id)
    assert run_strict_task("repair", "gaps", "repair") == 0

    assert to_multiset(blank.silver_rows(), "crash_record_id") == {"good": 1}
    quarantine_df = spark.table(f"{blank.silver}_quarantine")
    reason_counts = to_multiset(
        quarantine_df.selectExpr("crash_record_id", "size(reasons)")
    )
    assert reason_counts == {("bad", 2): 1, ("worse", 1): 1}


def test_late_arriving_load_is_skipped_until_backfilled(spark, blank):
    blank.land([record("quick")], 3)
    blank.curate("r1")
    blank.land([record("slow")], 2)
    assert blank.curate("r2").kept_rows == 0

    request = TaskRequest("repair", "gaps", blank.bronze, blank.silver, run_id="repair")
    assert [run_task(spark, request), run_task(spark, request)] == [1, 0]
    assert open_silver(spark, blank.silver).mark() == day(3)
    assert set(to_multiset(blank.silver_rows(), "crash_record_id", "run_id")) == {
        ("quick", "r1"),
        ("slow", "repair"),
    }
    blank.land([record("slower")], 1)
    with pytest.raises(RunStateError, match="new run id"):
        run_task(spark, request)


def test_withdrawn_latest_run_is_restored_only_on_request(spark, layers):
    layers.refresh("r1", until=day(1))
    layers.refresh("r2")
    layers.repair("withdraw", "r2")
    assert layers.refresh("r3").curated.kept_rows == 0
    request = TaskRequest(
        "repair", "gaps", layers.bronze, layers.silver, run_id="again"
    )
    assert run_task(spark, request) == 0
    assert run_task(spark, replace(request, with_withdrawn=True)) == 3


def test_sql_schema_lists_keys_first_includes_new_columns_and_hides_period(
    spark, blank
):
    for batch_number, batch in enumerate((FIRST_BATCH, SECOND_BATCH), start=1):
        blank.land(batch, batch_number)
        blank.refresh(f"r{batch_number}")
        assert spark.table(blank.silver).columns[:3] == [
            "run_id",
            "ingest_date",
            "group_id",
        ]
    assert to_multiset(spark.table(blank.silver), "weather") == {
        None: 5,
        "RAIN": 1,
        "FOG": 1,
    }
    assert len(spark.table(blank.gold).columns) == 12


@pytest.mark.parametrize("stop", [(Ledger, "finish"), (erasure, "rewrite_partitions")])
def test_interrupted_erasure_resumes_and_blocks_reingestion(
    spark, blank, workspace, stop
):
    for batch_number, batch in enumerate((FIRST_BATCH, SECOND_BATCH), start=1):
        blank.land(batch, batch_number)
        blank.refresh(f"r{batch_number}")
    ids_path = workspace.folder("listed")
    create_df(
        spark, [{"crash_record_id": key} for key in ("d", "g", "z", None)]
    ).write.parquet(ids_path)
    locations = {"bronze_path": blank.bronze, "silver_table": blank.silver}
    request = TaskRequest("repair", "erase", ids_path, blank.gold, **locations)
    untouched_files = list_data_files(f"{blank.bronze}/crash_year=2023")
    with stopping_at(*stop):
        run_task(spark, request)
    assert run_task(spark, request).bronze_rows == 2
    assert run_task(spark, request) == erasure.ErasureReport(0, 0, 0)

    blank.land(list(map(record, "dgz")), 3)
    blank.refresh("r3")
    assert untouched_files <= list_data_files(blank.bronze)
    assert to_multiset(blank.silver_rows(), "crash_record_id") == dict.fromkeys(
        "abcef", 1
    )
    assert blank.gold_by_day() == {
        date(2024, 3, 5): (3, 1, 6, "r2"),
        date(2023, 12, 31): (1, 0, 0, "r1"),
        date(2024, 3, 6): (1, 0, 4, "r2"),
    }


@pytest.mark.parametrize(
    "stop", [(Ledger, "finish"), (quarantine, "rewrite_partitions")]
)
def test_interrupted_quarantine_release_moves_repaired_rows_exactly_once(
    spark, blank, stop
):
    repairable_record = record(
        "slipped", hurt="2.0", fatal="n/a", crash_date="2024-03-05 08:00:00"
    )
    blank.land([repairable_record, record("hopeless", hurt="many")], 1)
    run_task(
        spark, TaskRequest("refresh", "validate", blank.bronze, blank.silver, "r1")
    )
    with stopping_at(*stop):
        blank.repair("release", "first")
    blank.land([record("later", hurt="3.0")], 2)
    run_task(
        spark, TaskRequest("refresh", "validate", blank.bronze, blank.silver, "r2")
    )
    for run_id in ("first", "first", "second"):
        blank.repair("release", run_id)

    curated_rows = to_multiset(
        blank.silver_rows(), "crash_record_id", "crash_year", "run_id"
    )
    assert curated_rows == {("slipped", 2024, "first"): 1, ("later", 2024, "second"): 1}
    assert to_multiset(spark.table(f"{blank.silver}_quarantine"), "injuries_total") == {
        "many": 1
    }
    assert blank.gold_by_day() == {date(2024, 3, 5): (2, None, 5, "second")}


@pytest.fixture
def foreign(spark, layers, workspace):
    """Return layers whose silver and gold hold the first load, as if written by another tool."""
    layers.refresh("r1", until=day(1))
    legacy = replace(
        layers, silver=workspace.table("rows"), gold=workspace.table("totals")
    )
    spark.table(layers.silver).write.partitionBy("crash_year").saveAsTable(
        legacy.silver
    )
    spark.table(layers.gold).selectExpr("'theirs' AS note", "*").write.saveAsTable(
        legacy.gold
    )
    return legacy


@pytest.mark.parametrize("stop", [(Ledger, "finish"), (adoption, "refresh")])
def test_adoption_migrates_legacy_tables_and_preserves_their_names(
    spark, foreign, stop
):
    locations = (foreign.bronze, foreign.silver, foreign.gold)
    with stopping_at(*stop):
        adoption.adopt(spark, *locations, "r2")
    for _ in range(2):
        adoption.adopt(spark, *locations, "r2")
    assert foreign.gold_by_day() == EXPECTED_AFTER_TWO_RUNS
    assert to_multiset(spark.table(foreign.silver), "run_id") == {"r1": 4, "r2": 3}
    assert to_multiset(spark.table(foreign.gold), "note") == {"theirs": 3, None: 1}
    assert spark.table(f"{foreign.silver}_original").count() == 4
    foreign.repair("withdraw", "r2")
    assert to_multiset(spark.table(foreign.gold)) == to_multiset(
        spark.table(f"{foreign.gold}_original")
    )


def test_adoption_rejects_gold_with_duplicate_ids(spark, foreign):
    spark.table(foreign.gold).limit(1).write.insertInto(foreign.gold)
    with pytest.raises(DuplicateKeyError):
        adoption.adopt(spark, foreign.bronze, foreign.silver, foreign.gold, "r2")
    assert not spark.catalog.tableExists(f"{foreign.silver}_stored")
