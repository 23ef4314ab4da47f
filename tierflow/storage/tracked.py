"""A keyed Parquet table with a change log and exactly-once merges.

Plain Parquet has no MERGE, so a commit writes its change rows to a companion table, records that
in the ledger, and overwrites only the affected period partitions. If the overwrite is interrupted,
the next commit first rebuilds those partitions from the change log.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import astuple, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.types import StructType

from tierflow.errors import DuplicateKeyError, RunStateError, require
from tierflow.functions.basics import column, zero_if_null
from tierflow.operators.changes import (
    CHANGE_TYPE,
    CombineFn,
    apply_changes,
    change_count_aggregates,
    diff_snapshots,
    compute_merge_changes,
    compute_net_changes,
    replay_changes,
    take_incoming,
)
from tierflow.operators.columns import conform_to_schema, require_columns
from tierflow.operators.joins import lookup_join
from tierflow.runtime.frames import cached, collect_bounded, create_small_df
from tierflow.storage.layout import Layout
from tierflow.storage.ledger import Ledger, LedgerEntry
from tierflow.storage.rewrite import finish_pending_rewrites
from tierflow.storage.stores import (
    get_companion_target,
    schema_to_ddl,
    open_published_store,
    open_store,
)
from tierflow.times import now, utc

log = logging.getLogger(__name__)

PERIOD = "period"
COMMIT_NO = "commit_no"
COMMIT_ID = "commit_id"
COMMIT_LOG_SCHEMA = (
    f"{COMMIT_NO} int, {COMMIT_ID} string, applied_by string, published_at timestamp, "
    "num_inserted_rows bigint, num_updated_rows bigint, num_deleted_rows bigint, "
    "num_affected_rows bigint"
)


@dataclass(frozen=True)
class TableSpec:
    """The definition of a tracked table.

    Attributes:
        schema: The table schema as a DDL string.
        keys: The primary key columns.
        period: Returns the integer partition expression. `merge` requires a stable period for each
            key, while changes passed to `commit` may move a row between partitions.
        cluster_by: The columns used to cluster files within a period.
    """

    schema: str
    keys: tuple[str, ...]
    period: Callable[[], Column]
    cluster_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Commit:
    """Metadata for one merge: its version, who applied it and when, and its row counts."""

    number: int
    commit_id: str
    applied_by: str
    published_at: datetime
    num_inserted_rows: int
    num_updated_rows: int
    num_deleted_rows: int
    num_affected_rows: int


class TrackedTable:
    """A table at `target`, with its change log at `target` + "_changes".

    An adopted catalog table may have columns that aren't in its spec. Merges preserve their values
    in existing rows and leave them null in inserted rows.
    """

    def __init__(
        self, spark: SparkSession, target: str, spec: TableSpec, adopting: bool = False
    ) -> None:
        def select_view_columns(names: list[str]) -> list[str]:
            return [name for name in names if name != PERIOD]

        layout = Layout({PERIOD: "int"}, spec.cluster_by)
        schema = f"{spec.schema}, {PERIOD} int"
        self.store = open_published_store(
            spark, target, layout, schema, select_view_columns, adopting=adopting
        )
        self._required = self.store.schema.names[:-1]
        if "/" not in target and spark.catalog.tableExists(target):
            declared_cols = self.store.schema.names
            if extra_fields := [
                field
                for field in spark.table(target).schema
                if field.name not in declared_cols
            ]:
                spec = replace(
                    spec,
                    schema=f"{spec.schema}, {schema_to_ddl(StructType(extra_fields))}",
                )
                self.store.schema = StructType.fromDDL(f"{spec.schema}, {PERIOD} int")
        self.shape = spec
        self._row_schema = StructType(self.store.schema.fields[:-1])
        self.columns = self._row_schema.names
        self._changes = open_store(
            spark,
            get_companion_target(target, "changes"),
            Layout({COMMIT_NO: "int"}),
            f"{spec.schema}, {CHANGE_TYPE} string, {COMMIT_ID} string, {COMMIT_NO} int",
        )
        self._ledger = Ledger(self.store, "commits")

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.store.read().drop(PERIOD)

    def period(self) -> Column:
        """Return the period partition expression, with nulls mapped to 0."""
        return zero_if_null(self.shape.period())

    def periods(self) -> set[int]:
        """Return the periods affected by any completed commit, without reading data files."""
        entries = self._ledger.done()
        return {
            period
            for entry in entries
            for period in self._ledger.details(entry)["periods"]
        }

    def read_periods(self, periods: Iterable[int]) -> DataFrame:
        """Return the current rows in the given periods, pruning all other partitions."""
        return self.store.read().filter(col(PERIOD).isin(list(periods))).drop(PERIOD)

    def commit_ids(self) -> list[str]:
        """Return the IDs of completed commits, oldest first."""
        return [entry.name for entry in self._ledger.done()]

    def history(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return [self._describe(entry) for entry in self._ledger.done()]

    def read_history(self) -> DataFrame:
        """Return the commit history as a DataFrame."""
        return create_small_df(
            self.store.spark, map(astuple, self.history()), COMMIT_LOG_SCHEMA
        )

    def find(self, commit_id: str) -> Commit | None:
        """Return the completed commit with the given ID, or None."""
        entry = self._ledger.find(commit_id)
        return entry and self._describe(entry)

    def version(self) -> int:
        """Return the latest completed commit number, or 0 if there is none."""
        return max((entry.number for entry in self._ledger.done()), default=0)

    def version_at(self, timestamp: datetime) -> int:
        """Return the latest version published at or before `timestamp`, or 0 if there is none."""
        versions = (
            c.number for c in self.history() if c.published_at <= utc(timestamp)
        )
        return max(versions, default=0)

    def changes(self, after: int = 0) -> DataFrame:
        """Return the change rows of completed commits with a version greater than `after`."""
        return self._changes_between(after + 1, self.version())

    def changes_of(self, commit_id: str) -> DataFrame:
        """Return one commit's change rows, which are stored in their own partition."""
        entry = self._ledger.find(commit_id)
        if entry is None:
            raise RunStateError(f"{self.store.target} has no commit {commit_id}")
        return self._changes_between(entry.number, entry.number)

    def as_of(self, version: int) -> DataFrame:
        """Return a snapshot of the table as of `version`."""
        changes_df = self.changes().filter(col(COMMIT_NO) <= version)
        return replay_changes(changes_df, self.shape.keys, self.columns, COMMIT_NO)

    def net_changes_since(self, version: int) -> DataFrame:
        """Return one net change per row modified after `version`. Earlier changes aren't read."""
        return compute_net_changes(
            self.changes(after=version), self.shape.keys, self.columns, COMMIT_NO
        )

    def merge(
        self,
        commit_id: str,
        source: DataFrame,
        combiners: Mapping[str, CombineFn] | None = None,
        *,
        delete_when: Callable[[Column], Column] | None = None,
        periods: Iterable[int] | None = None,
        applied_by: str | None = None,
        published_at: datetime | None = None,
    ) -> Commit:
        """Upsert `source`, updating matched rows with `combiners` or replacing them by default.

        Reusing a committed ID is a no-op. An initial pass over the source collects its periods and
        rejects duplicate keys. Callers that have already grouped the source by key can skip that
        pass by supplying `periods`.
        """
        if commit := self._already_committed(commit_id):
            return commit
        if combiners is None:
            combiners = dict.fromkeys(self._required, take_incoming)
        require_columns(source, self._required)
        incoming_df = conform_to_schema(source, self._row_schema)
        with cached(incoming_df) if periods is None else nullcontext():
            existing_df = self.read_periods(
                self._checked_periods(incoming_df) if periods is None else periods
            )
            changes_df = compute_merge_changes(
                existing_df, incoming_df, self.shape.keys, combiners, delete_when
            )
            return self._commit(commit_id, changes_df, applied_by, published_at)

    def commit_nothing(
        self,
        commit_id: str,
        *,
        applied_by: str | None = None,
        published_at: datetime | None = None,
    ) -> Commit:
        """Record an empty commit to mark a run with no rows as applied."""
        if commit := self._already_committed(commit_id):
            return commit
        commit_no = self._ledger.next_number()
        self._changes.clear([(commit_no,)])
        stats = {**dict.fromkeys(change_count_aggregates(), 0), "periods": []}
        return self._publish(commit_id, stats, applied_by, published_at)

    def restate(self, commit_id: str, old_df: DataFrame, new_df: DataFrame) -> Commit:
        """Replace the stored rows in `old_df` with `new_df`, committing only the differences."""
        keys = self.shape.keys
        if extra_cols := self.columns[len(self._required) :]:
            new_df = lookup_join(
                new_df, old_df.select(*keys, *map(column, extra_cols)), keys
            )
        return self.commit(
            commit_id, diff_snapshots(old_df.select(*self.columns), new_df, keys)
        )

    def commit(self, commit_id: str, changes_df: DataFrame) -> Commit:
        """Apply changes computed by the caller from the current rows (see `build_change_rows`)."""
        return self._already_committed(commit_id) or self._commit(
            commit_id, changes_df, None, None
        )

    def recover(self) -> None:
        """Complete any interrupted commit. Call before reading rows to compute a new commit."""
        finish_pending_rewrites(self.store)
        for entry in self._ledger.unfinished():
            log.warning(
                "Finishing %s of %s, which stopped halfway",
                entry.name,
                self.store.target,
            )
            details = self._ledger.details(entry)
            period_filter = self.period().isin(details["periods"])
            changes_df = self._changes_between(1, entry.number).filter(period_filter)
            rebuilt_df = replay_changes(
                changes_df, self.shape.keys, self.columns, COMMIT_NO
            )
            self._overwrite(details["periods"], rebuilt_df)
            self._ledger.finish(entry, **details)

    def _already_committed(self, commit_id: str) -> Commit | None:
        require(commit_id=commit_id)
        self.recover()
        return self.find(commit_id)

    def _checked_periods(self, source: DataFrame) -> list[int]:
        """Return the periods in `source`, checking for duplicate keys in the same pass."""
        key_counts_df = source.groupBy(*self.shape.keys).agg(
            F.min(self.period()).alias(PERIOD), count("*").alias("copies")
        )
        period_stats = collect_bounded(
            key_counts_df.groupBy(PERIOD).agg(F.max("copies")), "periods"
        )
        if any(max_rows_per_key > 1 for _, max_rows_per_key in period_stats):
            keys = ", ".join(self.shape.keys)
            raise DuplicateKeyError(
                f"The source for {self.store.target} repeats a value of {keys}"
            )
        return [period for period, _ in period_stats]

    def _commit(
        self,
        commit_id: str,
        changes_df: DataFrame,
        applied_by: str | None,
        published_at: datetime | None,
    ) -> Commit:
        commit_no = self._ledger.next_number()
        stats = self._changes.replace(
            [(commit_no,)],
            changes_df.withColumns(
                {COMMIT_ID: lit(commit_id), COMMIT_NO: lit(commit_no)}
            ),
            shuffle=False,
            metrics={
                **change_count_aggregates(),
                "periods": collect_set(self.period()),
            },
        )
        return self._publish(commit_id, stats, applied_by, published_at)

    def _publish(
        self,
        commit_id: str,
        stats: dict,
        applied_by: str | None,
        published_at: datetime | None,
    ) -> Commit:
        """Apply the change rows staged under the next commit number."""
        if self.store.location() is None:
            self.store.prepare(self.store.read())
        details = {
            **stats,
            "applied_by": applied_by or commit_id,
            "published_at": utc(published_at or now()).isoformat(),
        }
        entry = self._ledger.begin(commit_id, **details)
        if periods := stats["periods"]:
            changes_df = self._changes_between(entry.number, entry.number)
            merged_df = apply_changes(
                self.read_periods(periods), changes_df, self.shape.keys
            )
            self._overwrite(periods, merged_df)
        return self._describe(self._ledger.finish(entry, **details))

    def _describe(self, entry: LedgerEntry) -> Commit:
        details = self._ledger.details(entry)
        counts = {
            name: value for name, value in details.items() if name.startswith("num_")
        }
        published_at = utc(details["published_at"])
        return Commit(
            entry.number, entry.name, details["applied_by"], published_at, **counts
        )

    def _overwrite(self, periods: list[int], df: DataFrame) -> None:
        partitions = [(period,) for period in periods]
        self.store.replace(partitions, df.withColumn(PERIOD, self.period()))

    def _changes_between(self, start_version: int, end_version: int) -> DataFrame:
        return self._changes.read().filter(
            col(COMMIT_NO).between(start_version, end_version)
        )
