"""Gold aggregation: aggregate one run's silver rows by group and merge the totals into gold."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    struct,
    to_json,
    when,
    year,
)

from tierflow.errors import require
from tierflow.functions.basics import any_of, alias_columns
from tierflow.functions.calendar import calendar_fields
from tierflow.functions.keys import hash_key
from tierflow.operators.changes import CombineFn, add, add_known, take_incoming
from tierflow.operators.incremental import filter_by_run
from tierflow.plans.silver import open_silver
from tierflow.runtime.session import configure
from tierflow.spec import INGEST_DATE, RUN_ID, TRAFFIC_SPEC, FeedSpec
from tierflow.storage.layout import Layout
from tierflow.storage.runs import RunTable
from tierflow.storage.stores import get_companion_target, open_store
from tierflow.storage.tracked import PERIOD, Commit, TableSpec, TrackedTable

log = logging.getLogger(__name__)

ID = "id"
IN_CONFLICT = "in_conflict"


def gold_shape(spec: FeedSpec = TRAFFIC_SPEC) -> TableSpec:
    """Return the gold table spec: one row per group, partitioned by the year of the event date.

    The feed's year and month cannot be partition keys: they may be wrong and so differ between runs.
    """
    columns = [
        f"{ID} string",
        *(f"{name} string" for name in spec.categories),
        f"{spec.event_time} date",
        *(f"{name} int" for name in spec.calendar),
        *(f"{name} bigint" for name in spec.measures),
        f"{INGEST_DATE} timestamp",
        f"{RUN_ID} string",
    ]
    return TableSpec(
        schema=", ".join(columns),
        keys=(ID,),
        period=lambda: year(spec.event_time),
        cluster_by=(*spec.group, ID),
    )


def measures(spec: FeedSpec = TRAFFIC_SPEC) -> list[Column]:
    """Return the count and sum aggregates for parsed rows. A sum is null if all its inputs are."""
    sums = {name: F.sum(field) for name, field in spec.sums.items()}
    return alias_columns({spec.count: count("*"), **sums})


def latest_ingest_date() -> Column:
    """Return an aggregate expression for the latest `ingest_date`."""
    return F.max(INGEST_DATE).alias(INGEST_DATE)


def additive_merge_rules(
    spec: FeedSpec = TRAFFIC_SPEC, *, skip_nulls: bool = False
) -> dict[str, CombineFn]:
    """Return the merge rules for matched groups: add the measures and overwrite the audit columns.

    By default, a sum that is null on either side stays null permanently, so a partial total is
    never published as complete. With `skip_nulls`, gold matches a full recompute instead.
    """
    measure_rules = dict.fromkeys(spec.measures, add_known if skip_nulls else add)
    return measure_rules | {INGEST_DATE: take_incoming, RUN_ID: take_incoming}


def summarize_by_feed_calendar(
    df: DataFrame, spec: FeedSpec = TRAFFIC_SPEC
) -> DataFrame:
    """Aggregate parsed rows by group and by the year, month and weekday reported by the feed.

    A wrong month or weekday produces a duplicate `id`, so the result cannot be merged on `id`.
    """
    totals_df = df.groupBy(*spec.group, *spec.calendar).agg(
        *measures(spec), latest_ingest_date()
    )
    return totals_df.select(hash_key(*spec.group).alias(ID), "*")


def summarize_by_group(
    df: DataFrame, spec: FeedSpec = TRAFFIC_SPEC, by: Sequence[str] = (RUN_ID,)
) -> DataFrame:
    """Aggregate parsed rows to one row per `id` for each combination of the `by` columns.

    A calendar field keeps its value if all rows in the group agree. Otherwise it is derived from
    the event date and `in_conflict` is set. The id is hashed once per group, not per row.
    """
    calendar_aggs = (
        expr(sql_expr)
        for name in spec.calendar
        for sql_expr in (
            f"min({name}) AS {name}_least",
            f"count({name}) > 0 AND (count({name}) < count(*) OR min({name}) < max({name})) "
            f"AS {name}_varies",
        )
    )
    totals_df = df.groupBy(*by, *spec.group).agg(
        *measures(spec), latest_ingest_date(), *calendar_aggs
    )
    calendar_columns = {
        name: when(col(f"{name}_varies"), derived_col).otherwise(col(f"{name}_least"))
        for name, derived_col in zip(
            spec.calendar, calendar_fields(spec.event_time), strict=True
        )
    }
    return totals_df.select(
        hash_key(*spec.group).alias(ID),
        *spec.group,
        *alias_columns(calendar_columns),
        *spec.measures,
        INGEST_DATE,
        *by,
        any_of(col(f"{name}_varies") for name in spec.calendar).alias(IN_CONFLICT),
    )


class GoldTable(TrackedTable):
    """Gold table that also stores each run's `summarize_by_group` output at `target` + "_summaries".

    The summaries flag every id with conflicting calendar values and allow a run to be reverted
    without rereading silver.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        spec: FeedSpec = TRAFFIC_SPEC,
        adopting: bool = False,
    ) -> None:
        super().__init__(spark, target, gold_shape(spec), adopting)
        self.spec = spec
        self.summaries = open_store(
            spark,
            get_companion_target(target, "summaries"),
            Layout({RUN_ID: "string"}),
            f"{gold_shape(spec).schema}, {IN_CONFLICT} boolean",
        )

    def summarize_runs(
        self, df: DataFrame, run_ids: Iterable[str]
    ) -> dict[str, list[int]]:
        """Write summaries of the given runs' parsed rows and return the periods each run affects."""
        periods_by_run: dict[str, list[int]] = {run_id: [] for run_id in run_ids}
        metrics = self.summaries.replace(
            [(run_id,) for run_id in periods_by_run],
            summarize_by_group(df, self.spec),
            shuffle=False,
            metrics={
                "periods": to_json(
                    collect_set(struct(RUN_ID, self.period().alias(PERIOD)))
                ),
                "conflicts": count_if(IN_CONFLICT),
                "example": F.min(when(col(IN_CONFLICT), col(ID))),
            },
        )
        if metrics["conflicts"]:
            log.warning(
                "The rows of %d ids, such as %s, disagree on year, month or weekday; see %s",
                metrics["conflicts"],
                metrics["example"],
                self.summaries.target,
            )
        for entry in json.loads(metrics["periods"]):
            periods_by_run[entry[RUN_ID]].append(entry[PERIOD])
        return periods_by_run

    def add_summary(
        self,
        run_id: str,
        periods: Sequence[int],
        *,
        skip_nulls: bool = False,
        applied_by: str | None = None,
        published_at: datetime | None = None,
    ) -> Commit:
        """Merge a run's stored summary into gold. `periods` lists the periods the summary covers."""
        audit_fields = {"applied_by": applied_by, "published_at": published_at}
        if not periods:
            return self.commit_nothing(run_id, **audit_fields)
        summary_df = filter_by_run(self.summaries.read(), run_id)
        merge_rules = additive_merge_rules(self.spec, skip_nulls=skip_nulls)
        return self.merge(
            run_id, summary_df, merge_rules, periods=periods, **audit_fields
        )


def open_gold(
    spark: SparkSession, table: str, spec: FeedSpec = TRAFFIC_SPEC
) -> GoldTable:
    """Open the gold table by name or path. It does not have to exist yet."""
    require(gold_table=table)
    return GoldTable(configure(spark), table, spec)


def present(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    run_id: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    skip_nulls: bool = False,
) -> Commit:
    """Merge one silver run into gold, creating the table if needed, and record the row changes.

    Reapplying a run is a no-op. A run that has not finished curation is rejected, because it would
    be marked as applied and its rows would never be merged.
    """
    require(source_table=source_table, target_table=target_table, run_id=run_id)
    silver = open_silver(spark, source_table)
    gold = open_gold(spark, target_table, spec)
    return present_run(silver, gold, run_id, skip_nulls=skip_nulls)


def present_run(
    silver: RunTable,
    gold: GoldTable,
    run_id: str,
    *,
    skip_nulls: bool = False,
    applied_by: str | None = None,
) -> Commit:
    """Like `present`, but for open tables. `applied_by` identifies the run performing a catch-up."""
    gold.recover()
    if commit := gold.find(run_id):
        log.info("Run %s is in %s already", run_id, gold.store.target)
        return commit
    if (silver_report := silver.report(run_id)) and not silver_report.kept_rows:
        periods = []
    else:
        periods = gold.summarize_runs(silver.finished_rows(run_id), [run_id])[run_id]
    commit = gold.add_summary(
        run_id, periods, skip_nulls=skip_nulls, applied_by=applied_by
    )
    counts = (commit.num_inserted_rows, commit.num_updated_rows)
    log.info(
        "Run %s inserted %d and updated %d rows of %s",
        run_id,
        *counts,
        gold.store.target,
    )
    return commit
