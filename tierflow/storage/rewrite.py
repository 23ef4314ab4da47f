"""Safely rewrite partitions that hold the only copy of their data.

Spark commits an overwrite one partition at a time, so a failure mid-commit can lose a partition.
Rows are therefore written to a staging directory and counted first. The swap can then be retried
from the staged copy any number of times.

Unchanged ("carried") rows are staged as files in their final layout. If the store `takes_files`,
these are moved in after the swap, so they are written once and never reread. Other stores, such as
external tables, write them through Spark along with the remaining rows.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tierflow.errors import RowCountMismatchError, RunStateError
from tierflow.operators.key_sets import KeySet
from tierflow.runtime.files import Directory, OwnedDirectory
from tierflow.runtime.session import overridden, get_compression_settings
from tierflow.storage.layout import Partition
from tierflow.storage.ledger import Ledger, LedgerEntry
from tierflow.storage.stores import Store

log = logging.getLogger(__name__)

ArrangeFn = Callable[[DataFrame], DataFrame]
SMALL_FILE_BYTES = 4 * 2**20
SMALL_FILES_PER_PARTITION = 4
LISTING_SETTINGS = {
    # No files are opened, so a single task can list many of them.
    "spark.sql.files.openCostInBytes": "0",
    # Partition type inference would parse a run ID such as "007" as the integer 7.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def rewrite_partitions(
    store: Store,
    partitions: Collection[Partition],
    rows: DataFrame,
    expected_rows: int | None = None,
    arrange: ArrangeFn | None = None,
    carried: DataFrame | None = None,
) -> None:
    """Overwrite the partitions with `rows`, first validating `expected_rows` if it is given.

    `arrange` overrides how the store's layout distributes rows across write tasks. Call
    `finish_pending_rewrites` before reading the input. `carried` holds additional rows, scanned
    directly from the partitions, that are copied without a shuffle.
    """
    if partitions:
        _rewrite_partitions(store, partitions, rows, carried, expected_rows, arrange)


def rewrite_without_keys(
    store: Store,
    partitions: Collection[Partition],
    existing_df: DataFrame,
    keys: KeySet,
    added: DataFrame | None = None,
) -> None:
    """Delete rows matching `keys` from the partitions. `existing_df` must be a scan of the store.

    The remaining rows already follow the layout, so they are copied file by file without a shuffle
    if `keys` preserves row order. Rows in `added` are written to new files, and existing small
    files are compacted with them once too many accumulate.
    """
    if not partitions:
        return
    affected_df = existing_df.filter(store.layout.within(partitions))
    if not keys.keeps_order:
        rows, carried = keys.without(affected_df), None
    elif added is not None and (
        threshold := _get_small_file_threshold(store, partitions)
    ):
        is_small = col("_metadata.file_size") < threshold
        rows = keys.without(affected_df.filter(is_small))
        carried = keys.without(affected_df.filter(~is_small))
    else:
        rows = existing_df.limit(0)
        carried = keys.without(affected_df)
    if added is not None:
        rows = rows.unionByName(added, allowMissingColumns=True)
    _rewrite_partitions(store, partitions, rows, carried)


def finish_pending_rewrites(store: Store) -> None:
    """Complete any rewrite that was interrupted after staging. Every writer calls this first."""
    for entry in _ledger(store).unfinished():
        _swap_in(store, entry, store.layout.distribute)
        log.warning(
            "Finished a stopped rewrite of %s; %s may be removed",
            store.target,
            entry.name,
        )
    _move_carried_files(store)


def read_consistent(store: Store) -> DataFrame:
    """Read the store, or raise if rows may be missing due to a running or interrupted rewrite."""
    if _ledger(store).unfinished() or _open_move_ledger(store).unfinished():
        raise RunStateError(
            f"A rewrite of {store.target} must finish, or be started again, first"
        )
    return store.read()


def _get_small_file_threshold(store: Store, partitions: Collection[Partition]) -> int:
    """Return the size in bytes below which to compact files, or 0 if too few files are small.

    File sizes come from the store's directory listing, so no data is read.
    """
    layout = store.layout
    max_small_files = SMALL_FILES_PER_PARTITION * len(partitions)
    with overridden(store.spark, LISTING_SETTINGS):
        files_df = store.spark.read.format("binaryFile").load(store.location())
        # Partition discovery finds no columns if the store has no files.
        if not set(layout.partition_by) <= set(files_df.columns):
            return 0
        partition_cols = {
            name: col(name).cast(dtype) for name, dtype in layout.partition_by.items()
        }
        files_df = files_df.withColumns(partition_cols).filter(
            layout.within(partitions)
        )
        file_count, total_bytes = files_df.agg(count("*"), F.sum("length")).first()
        if file_count <= max_small_files:
            return 0
        threshold = min(SMALL_FILE_BYTES, total_bytes // max_small_files)
        return (
            threshold
            if files_df.filter(col("length") < threshold).count() > max_small_files
            else 0
        )


def _rewrite_partitions(
    store: Store,
    partitions: Collection[Partition],
    rows: DataFrame,
    carried: DataFrame | None,
    expected_rows: int | None = None,
    arrange: ArrangeFn | None = None,
) -> None:
    """Stage and swap in the new data, repartitioning `rows` but not `carried`."""
    staging = OwnedDirectory(store.spark, store.location(), "_staged")
    try:
        plan = {"partitions": list(partitions)}
        if carried is not None:
            rows, carried = store.prepare(rows), store.prepare(carried)
            sorted_df = carried.sortWithinPartitions(*store.layout.keys)
            with overridden(store.spark, store.layout.copy_settings):
                path = f"{staging.path}/carried"
                staged_copy = _stage_rows(sorted_df, path, store.layout.partition_by)
                plan["carried"] = (
                    staged_copy
                    if store.takes_files()
                    else _with_row_count(store.spark, staged_copy)
                )
        plan |= _with_row_count(store.spark, _stage_rows(rows, f"{staging.path}/rows"))
        _validate_row_count(plan["rows"], expected_rows)
    except Exception:
        staging.remove()
        raise
    _swap_in(
        store,
        _ledger(store).begin(staging.name, **plan),
        arrange or store.layout.distribute,
    )
    _move_carried_files(store)
    staging.remove()


def _stage_rows(
    rows: DataFrame, path: str, partition_by: Collection[str] = ()
) -> dict[str, Any]:
    """Write the rows as Parquet and return the staged copy's `path` and `schema`."""
    spark = rows.sparkSession
    staged_copy = {"path": path, "schema": rows.schema.json()}
    with overridden(spark, get_compression_settings(spark)):
        rows.write.partitionBy(*partition_by).parquet(path)
    return staged_copy


def _with_row_count(spark: SparkSession, copy: dict[str, Any]) -> dict[str, Any]:
    return copy | {"rows": _read_staged(spark, copy).count()}


def _read_staged(spark: SparkSession, copy: dict[str, Any]) -> DataFrame:
    schema = StructType.fromJson(json.loads(copy["schema"]))
    return spark.read.schema(schema).parquet(copy["path"])


def _swap_in(store: Store, entry: LedgerEntry, arrange: ArrangeFn) -> None:
    ledger = _ledger(store)
    plan = ledger.details(entry)
    staged_df = arrange(_read_staged(store.spark, plan))
    row_count = plan["rows"]
    settings = {}
    carried = plan.get("carried")
    if carried and not store.takes_files():
        staged_df = staged_df.unionByName(_read_staged(store.spark, carried))
        row_count = row_count + carried["rows"]
        settings = store.layout.copy_settings
    with overridden(store.spark, settings):
        write_metrics = store.replace(
            list(map(tuple, plan["partitions"])), staged_df, shuffle=False
        )
    _validate_row_count(write_metrics["rows"], row_count)
    # Log the move before committing the swap, but run it after, so a retried swap can't undo it.
    if carried and store.takes_files() and not _open_move_ledger(store).unfinished():
        _open_move_ledger(store).begin(entry.name, path=carried["path"])
    ledger.finish(entry, rows=row_count)


def _move_carried_files(store: Store) -> None:
    """Move the staged files of carried rows into the store's partitions after a swap."""
    ledger = _open_move_ledger(store)
    for entry in ledger.unfinished():
        store.move_in(Directory(store.spark, ledger.details(entry)["path"]))
        ledger.finish(entry)


def _validate_row_count(actual: int, expected: int | None) -> None:
    if expected is not None and actual != expected:
        raise RowCountMismatchError(
            f"A rewrite of {expected:,} rows produced {actual:,}"
        )


def _ledger(store: Store) -> Ledger:
    return Ledger(store, "rewrites")


def _open_move_ledger(store: Store) -> Ledger:
    return Ledger(store, "moves")
