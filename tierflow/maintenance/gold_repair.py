"""Gold repairs that additive merges can't make: restore totals, roll back runs, reprocess periods.

Each repair is a regular commit, so its row changes propagate to downstream consumers. A `silver_df`
parameter holds the typed rows, including `run_id`, of the runs already applied to gold.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, max_by, min_by, when

from tierflow.errors import RunStateError, require
from tierflow.functions.basics import any_of, alias_columns
from tierflow.operators.changes import take_incoming
from tierflow.operators.columns import add_audit_columns
from tierflow.operators.incremental import filter_by_run
from tierflow.plans.gold import ID, GoldTable, summarize_by_group
from tierflow.spec import INGEST_DATE, RUN_ID, FeedSpec
from tierflow.storage.runs import WITHDRAWAL_PREFIX, RunTable
from tierflow.storage.tracked import Commit


def get_applied_run_ids(gold: GoldTable) -> list[str]:
    """Return the ids applied to gold and not rolled back, oldest first."""
    commit_ids = gold.commit_ids()
    rolled_back = {
        name.removeprefix(WITHDRAWAL_PREFIX)
        for name in commit_ids
        if name.startswith(WITHDRAWAL_PREFIX)
    }
    return [name for name in commit_ids if name not in rolled_back]


def get_applied_silver_rows(silver: RunTable, gold: GoldTable) -> DataFrame:
    """Return the silver rows already applied to gold. Repairs must not include pending runs."""
    gold.recover()
    return silver.read().filter(col(RUN_ID).isin(get_applied_run_ids(gold)))


def find_mismatched_totals(silver_df: DataFrame, gold: GoldTable) -> DataFrame:
    """Return the gold rows whose sums differ from a full recompute.

    Adds a `true_` column for each sum, and `first_null_run`, the earliest run whose null sum
    propagated to a total.
    """
    gold.recover()
    spec = gold.spec
    has_null_sum = any_of(col(name).isNull() for name in spec.sums)
    recomputed = (
        summarize_by_group(silver_df, spec)
        .groupBy(ID)
        .agg(
            *(F.sum(name).alias(f"true_{name}") for name in spec.sums),
            min_by(RUN_ID, when(has_null_sum, col(INGEST_DATE))).alias(
                "first_null_run"
            ),
        )
    )
    has_mismatch = any_of(
        ~col(name).eqNullSafe(col(f"true_{name}")) for name in spec.sums
    )
    return gold.read().join(recomputed, ID).filter(has_mismatch)


def restore_totals(mismatches: DataFrame, gold: GoldTable, commit_id: str) -> Commit:
    """Merge the recomputed sums from `find_mismatched_totals` into gold, changing nothing else."""
    repaired = mismatches.withColumns(
        {name: col(f"true_{name}") for name in gold.spec.sums}
    )
    return gold.merge(commit_id, repaired, dict.fromkeys(gold.spec.sums, take_incoming))


def reprocess_date_range(
    silver_df: DataFrame, gold: GoldTable, first_day: date, last_day: date, run_id: str
) -> Commit:
    """Replace the gold groups in the inclusive date range with a full recompute from their rows."""
    require(first_day=first_day, last_day=last_day, run_id=run_id)
    gold.recover()
    in_period = col(gold.spec.event_time).between(first_day, last_day)
    recomputed = add_audit_columns(
        summarize_by_group(silver_df.filter(in_period), gold.spec, by=()), run_id=run_id
    )
    existing = gold.read_periods(range(first_day.year, last_day.year + 1)).filter(
        in_period
    )
    return gold.restate(run_id, existing, recomputed)


def roll_back_run(
    silver: RunTable, gold: GoldTable, run_id: str, *, skip_nulls: bool = False
) -> Commit:
    """Remove a run from silver and restate gold from the remaining runs.

    Subtraction can't restore a total that the run set to null, so the affected groups are
    re-aggregated from the other runs' stored summaries. Gold is updated first, and each step is
    skipped if already complete, so the job is idempotent. `skip_nulls` must match the value used
    when the runs were applied to gold.
    """
    require(run_id=run_id)
    if not silver.report(run_id):
        raise RunStateError(f"{silver.store.target} has no run {run_id}")
    gold.recover()
    commit_id = WITHDRAWAL_PREFIX + run_id
    applied_runs = get_applied_run_ids(gold)
    if run_id in applied_runs:
        affected_ids = filter_by_run(gold.summaries.read(), run_id).select(ID)
        other_runs = [run for run in applied_runs if run != run_id]
        commit = recompute_groups(
            gold, commit_id, affected_ids, other_runs, skip_nulls=skip_nulls
        )
    else:
        commit = gold.commit_nothing(commit_id)
    silver.withdraw(run_id)
    return commit


def recompute_groups(
    gold: GoldTable,
    commit_id: str,
    group_ids: DataFrame,
    run_ids: list[str],
    *,
    skip_nulls: bool = False,
) -> Commit:
    """Recompute the gold rows for `group_ids` from the summaries of `run_ids`, applied in order."""
    summaries = (
        gold.summaries.read()
        .filter(col(RUN_ID).isin(run_ids))
        .join(group_ids, ID, "left_semi")
    )
    recomputed = _aggregate_run_summaries(summaries, run_ids, gold.spec, skip_nulls)
    return gold.restate(
        commit_id, gold.read().join(group_ids, ID, "left_semi"), recomputed
    )


def _aggregate_run_summaries(
    summaries: DataFrame, run_ids: list[str], spec: FeedSpec, skip_nulls: bool
) -> DataFrame:
    """Compute the result of merging the summaries in `run_ids` order, in a single aggregation."""

    def sum_measure(name: str) -> Column:
        return (
            F.sum(name) if skip_nulls else when(count(name) == count("*"), F.sum(name))
        )

    run_order = lit(run_ids).cast("array<string>")
    return (
        summaries.withColumn("turn", array_position(run_order, col(RUN_ID)))
        .groupBy(ID, *spec.group)
        .agg(
            *alias_columns({name: min_by(name, "turn") for name in spec.calendar}),
            *alias_columns({name: sum_measure(name) for name in spec.measures}),
            *alias_columns(
                {name: max_by(name, "turn") for name in (INGEST_DATE, RUN_ID)}
            ),
        )
    )
