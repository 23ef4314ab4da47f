"""Erase records by key from bronze, silver and gold, and prevent them from being re-ingested."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierflow.functions.basics import column
from tierflow.functions.keys import is_valid_key
from tierflow.maintenance.gold_repair import get_applied_run_ids, recompute_groups
from tierflow.operators.incremental import find_new_records
from tierflow.operators.key_sets import KeySet
from tierflow.plans.bronze import open_erased_keys
from tierflow.plans.gold import ID, GoldTable
from tierflow.runtime.frames import collect_bounded
from tierflow.runtime.scratch import materialize, materialize_with_metrics
from tierflow.spec import GROUP_ID, RUN_ID
from tierflow.storage.layout import Partition
from tierflow.storage.rewrite import finish_pending_rewrites, rewrite_partitions
from tierflow.storage.runs import RunTable
from tierflow.storage.stores import ParquetStore, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """Counts of rows deleted from bronze and silver, and of rows updated or deleted in gold."""

    bronze_rows: int
    silver_rows: int
    gold_rows: int


def erase(
    erasure_requests: DataFrame,
    bronze: ParquetStore,
    silver: RunTable,
    gold: GoldTable,
    *,
    skip_nulls: bool = False,
) -> ErasureReport:
    """Erase the requested keys from all three layers, as if they had never been ingested.

    Null and empty keys are ignored. The keys are persisted first, and gold is recomputed while
    silver still identifies the affected groups. This makes the job idempotent, and an interrupted
    erasure can be completed by rerunning it. Quarantine tables, stored query results and exports
    aren't searched.
    """
    key = gold.spec.key
    keys = materialize(
        erasure_requests.filter(is_valid_key(key)).select(column(key)).distinct()
    )
    erased_keys = open_erased_keys(bronze, key)
    new_keys, metrics = materialize_with_metrics(
        find_new_records(keys, erased_keys.read_if_exists(), key)
    )
    if metrics["rows"]:
        erased_keys.append(new_keys)

    silver_rows, gold_rows = _erase_from_silver_and_gold(keys, silver, gold, skip_nulls)
    report = ErasureReport(_erase_from_bronze(keys, bronze), silver_rows, gold_rows)
    log.info("Erased: %s", report)
    return report


def _erase_from_silver_and_gold(
    keys: DataFrame, silver: RunTable, gold: GoldTable, skip_nulls: bool
) -> tuple[int, int]:
    """Recompute gold, then delete the keys from silver. Return affected (silver, gold) row counts.

    A single scan of silver finds both the groups to recompute and the partitions to rewrite.
    """
    silver.recover()
    gold.recover()
    if (silver_df := silver.store.read_if_exists()) is None:
        return 0, 0
    key_set = KeySet(keys, gold.spec.key, silver_df)
    partition_cols = silver.store.layout.partition_by
    matches = materialize(
        key_set.matching(silver_df).groupBy(*partition_cols, GROUP_ID).count()
    )
    counts = _collect_partition_counts(matches.groupBy(*partition_cols).sum("count"))
    gold_rows = _recompute_gold_groups(
        key_set, matches, {run for run, _ in counts}, silver, gold, skip_nulls
    )
    return _remove_rows(key_set, silver.store, silver_df, counts), gold_rows


def _erase_from_bronze(keys: DataFrame, bronze: ParquetStore) -> int:
    finish_pending_rewrites(bronze)
    if (bronze_df := bronze.read_if_exists()) is None:
        return 0
    key_set = KeySet(keys, keys.columns[0], bronze_df)
    counts = _collect_partition_counts(
        key_set.matching(bronze_df).groupBy(*bronze.layout.partition_by).count()
    )
    return _remove_rows(key_set, bronze, bronze_df, counts)


def _recompute_gold_groups(
    key_set: KeySet,
    matches: DataFrame,
    matched_runs: set[str],
    silver: RunTable,
    gold: GoldTable,
    skip_nulls: bool,
) -> int:
    applied_runs = get_applied_run_ids(gold)
    affected_runs = [run for run in applied_runs if run in matched_runs]
    if not affected_runs:
        return 0
    is_affected = col(RUN_ID).isin(affected_runs)
    gold.summarize_runs(
        key_set.without(silver.read().filter(is_affected)), affected_runs
    )
    affected_ids = matches.filter(is_affected).select(col(GROUP_ID).alias(ID))
    commit_id = f"erasure after {gold.version()}"
    commit = recompute_groups(
        gold, commit_id, affected_ids, applied_runs, skip_nulls=skip_nulls
    )
    return commit.num_affected_rows


def _collect_partition_counts(counts: DataFrame) -> dict[Partition, int]:
    return {row[:-1]: row[-1] for row in collect_bounded(counts, "partitions")}


def _remove_rows(
    key_set: KeySet, store: Store, df: DataFrame, counts: dict[Partition, int]
) -> int:
    """Rewrite the partitions in `counts` without the matching rows; return the number removed."""
    remaining = key_set.without(df.filter(store.layout.within(counts)))
    rewrite_df, passthrough_df = (
        (df.limit(0), remaining) if key_set.keeps_order else (remaining, None)
    )
    rewrite_partitions(store, list(counts), rewrite_df, carried=passthrough_df)
    return sum(counts.values())
