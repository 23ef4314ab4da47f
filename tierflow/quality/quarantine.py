"""Curate valid bronze rows, quarantine unparseable ones, and release them after cleaning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct, when, year

from tierflow.errors import RowCountMismatchError, RunStateError, require
from tierflow.functions.basics import column
from tierflow.functions.parsing import parse_time
from tierflow.operators.columns import add_audit_columns
from tierflow.operators.incremental import (
    filter_after_watermark,
    filter_by_run,
    get_watermark,
)
from tierflow.plans.gold import GoldTable, present_run
from tierflow.plans.silver import (
    append_run,
    split_by_parse_validity,
    collect_parse_errors,
)
from tierflow.runtime.session import configure
from tierflow.spec import INGEST_DATE, RUN_ID, TRAFFIC_SPEC, FeedSpec
from tierflow.storage.layout import Layout
from tierflow.storage.ledger import Ledger
from tierflow.storage.rewrite import finish_pending_rewrites, rewrite_partitions
from tierflow.storage.runs import RunTable
from tierflow.storage.stores import Store, open_store
from tierflow.storage.tracked import Commit

log = logging.getLogger(__name__)

REASONS_COL = "reasons"
# Null tokens and regex replacements (pattern -> replacement) used by `clean_malformed_values`.
NULL_TOKENS = ("", "n/a")
TIMESTAMP_REPLACEMENTS = {r"\A(.{10}) ": "$1T", r"\A(.{19})\z": "$1.000"}
INTEGER_REPLACEMENTS = {r"\.0\s*\z": ""}
NUMBER_REPLACEMENTS = {",": "."}


def open_quarantine(spark: SparkSession, table: str) -> Store:
    """Open the quarantine table, partitioned by run ID, by name or path."""
    return open_store(configure(spark), table, Layout({RUN_ID: "string"}))


def curate_with_quarantine(
    raw_df: DataFrame,
    silver: RunTable,
    quarantine: Store,
    run_id: str,
    spec: FeedSpec = TRAFFIC_SPEC,
) -> tuple[int, int]:
    """Route newly ingested rows to silver or quarantine, and return the row count for each.

    A row with an unparseable timestamp or number is quarantined unchanged, with all such values
    listed in `reasons`. Retrying a run is idempotent.
    """
    require(run_id=run_id)
    quarantined_df = quarantine.read_as(f"{RUN_ID} string, {INGEST_DATE} timestamp")
    if report := silver.report(run_id):
        return report.kept_rows, filter_by_run(quarantined_df, run_id).count()
    # A fully quarantined load doesn't advance silver's watermark.
    quarantine_watermark = get_watermark(
        quarantined_df.filter(col(RUN_ID).isin(silver.run_ids()))
    )
    new_df = filter_after_watermark(
        filter_after_watermark(raw_df, silver.mark()), quarantine_watermark
    )

    valid_df, invalid_df = split_by_parse_validity(new_df, spec)
    rejected_df = add_audit_columns(
        invalid_df.withColumn(REASONS_COL, collect_parse_errors(spec)), run_id=run_id
    )
    quarantined_count = quarantine.replace([(run_id,)], rejected_df)["rows"]
    curated_count = append_run(valid_df, silver, run_id, spec).kept_rows
    if curated_count + quarantined_count != (expected_count := new_df.count()):
        raise RowCountMismatchError(
            f"{curated_count:,} curated and {quarantined_count:,} set aside, of {expected_count:,}"
        )
    log.info(
        "Run %s curated %d rows and quarantined %d",
        run_id,
        curated_count,
        quarantined_count,
    )
    return curated_count, quarantined_count


def clean_malformed_values(
    raw_df: DataFrame, spec: FeedSpec = TRAFFIC_SPEC
) -> DataFrame:
    """Fix the feed's common formatting errors in raw timestamp and numeric columns.

    Empty strings and "n/a" become null. Handles timestamps with no fractional seconds or a space
    instead of the T, integers ending in ".0", and decimal commas. The year is recomputed from the
    cleaned event time.
    """
    cleaned_columns = {}
    for names, replacements in (
        (spec.times, TIMESTAMP_REPLACEMENTS),
        (spec.integers, INTEGER_REPLACEMENTS),
        (spec.numbers, NUMBER_REPLACEMENTS),
    ):
        for name in names:
            cleaned_columns[name] = when(~column(name).isin(*NULL_TOKENS), column(name))
            for pattern, replacement in replacements.items():
                cleaned_columns[name] = regexp_replace(
                    cleaned_columns[name], pattern, replacement
                )
    return raw_df.withColumns(cleaned_columns).withColumn(
        spec.year, year(parse_time(spec.event_time))
    )


def release(
    quarantine: Store, silver: RunTable, gold: GoldTable, run_id: str
) -> Commit:
    """Move quarantined rows that parse after cleaning to silver and gold, as a separate run.

    Rows that still fail stay in quarantine unchanged. Each release records its source runs in the
    ledger before starting, so an interrupted one is completed first without losing or duplicating
    rows.
    """
    require(run_id=run_id)
    finish_pending_rewrites(quarantine)
    ledger = Ledger(quarantine, "releases")
    if run_id not in (step.name for step in ledger.steps()):
        if silver.report(run_id):
            raise RunStateError(
                f"Run {run_id} has finished; a release needs a run id of its own"
            )
        non_empty_partitions = quarantine.layout.partitions_of(quarantine.read())
        ledger.begin(
            run_id,
            runs=[run for run in silver.run_ids() if (run,) in non_empty_partitions],
        )
    for step in ledger.unfinished():
        partitions = [(run,) for run in ledger.details(step)["runs"]]
        quarantined_df = quarantine.read().filter(quarantine.layout.within(partitions))
        cleaned_df = clean_malformed_values(
            quarantined_df.withColumn("_raw", struct("*")), gold.spec
        )
        valid_df, invalid_df = split_by_parse_validity(cleaned_df, gold.spec)
        append_run(valid_df.drop("_raw", REASONS_COL), silver, step.name, gold.spec)
        present_run(silver, gold, step.name)
        rewrite_partitions(quarantine, partitions, invalid_df.select("_raw.*"))
        ledger.finish(step)
    return gold.find(run_id)
