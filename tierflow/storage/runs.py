"""An append-only table with exactly-once writes per run, such as the silver table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, quarter, unix_micros, year

from tierflow.errors import RunStateError, require
from tierflow.operators.columns import move_columns_to_front, require_columns
from tierflow.operators.drift import warn_on_drift
from tierflow.operators.incremental import filter_by_run, get_watermark
from tierflow.runtime.frames import collect_bounded, collect_distinct_timestamps
from tierflow.spec import INGEST_DATE, KEY_RANGE, RUN_ID
from tierflow.storage.layout import Layout
from tierflow.storage.ledger import DONE, Ledger, LedgerEntry
from tierflow.storage.rewrite import finish_pending_rewrites
from tierflow.storage.stores import open_published_store
from tierflow.times import from_micros, to_micros

log = logging.getLogger(__name__)

WITHDRAWAL_PREFIX = "withdraw:"


@dataclass(frozen=True)
class RunReport:
    """The number of rows a run added, and the table's watermark before and after the run."""

    run_id: str
    kept_rows: int
    mark_before: datetime | None
    mark_after: datetime | None


def with_key_range(df: DataFrame) -> DataFrame:
    """Add the `key_range` partition column: the year and quarter of `ingest_date`, e.g. 20243."""
    return df.withColumn(KEY_RANGE, year(INGEST_DATE) * 10 + quarter(INGEST_DATE))


class RunTable:
    """A table partitioned by run and clustered on the `cluster_by` columns, which come first.

    Each run is subpartitioned by ingest quarter, so compacting or deleting part of a large run
    leaves its other files untouched.

    A run is committed once the ledger marks it as done. Interrupted runs are rolled back before
    the next write. They do not advance the watermark, so their rows are reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        cluster_by: tuple[str, ...],
        adopting: bool = False,
    ) -> None:
        def order_columns(names: list[str]) -> list[str]:
            return [
                *cluster_by,
                *(name for name in names if name not in (*cluster_by, KEY_RANGE)),
            ]

        layout = Layout({RUN_ID: "string", KEY_RANGE: "int"}, cluster_by)
        self.store = open_published_store(
            spark, target, layout, None, order_columns, adopting=adopting
        )
        self._ledger = Ledger(self.store, "runs")

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return move_columns_to_front(
            self.store.read().drop(KEY_RANGE), self.store.layout.cluster_by
        )

    def rows_of(self, run_id: str) -> DataFrame:
        """Return the rows of the given run."""
        return filter_by_run(self.read(), run_id)

    def finished_rows(self, run_id: str) -> DataFrame:
        """Return a run's rows, raising if it is incomplete. For jobs that consume each run once."""
        require(run_id=run_id)
        states = {entry.state for entry in self._ledger.steps() if entry.name == run_id}
        run_df = self.rows_of(run_id)
        # A table written by another tool has no ledger, so fall back to checking for rows.
        if DONE not in states and (states or run_df.isEmpty()):
            raise RunStateError(
                f"Run {run_id} hasn't been curated into {self.store.target}"
            )
        return run_df

    def run_ids(self) -> list[str]:
        """Return the IDs of committed, non-withdrawn runs, oldest first, including empty runs."""
        names = [entry.name for entry in self._ledger.done()]
        completed = set(names)
        return [
            n
            for n in names
            if not n.startswith(WITHDRAWAL_PREFIX)
            and WITHDRAWAL_PREFIX + n not in completed
        ]

    def report(self, run_id: str) -> RunReport | None:
        """Return the run's report, or None if it has not been committed."""
        entry = self._ledger.find(run_id)
        return entry and self._report(entry)

    def mark(self) -> datetime | None:
        """Return the watermark (latest committed `ingest_date`). Scans only if there's no ledger."""
        if completed := self._ledger.done():
            return self._report(completed[-1]).mark_after
        if unfinished := self._ledger.unfinished():
            return from_micros(self._ledger.details(unfinished[0])["mark_before"])
        return get_watermark(self.store.read_if_exists())

    def add_run(
        self,
        run_id: str,
        df: DataFrame,
        convert: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> RunReport:
        """Append rows tagged with `run_id`, skipping the write if the run is already committed.

        Clustering evaluates the input twice, first to compute the range boundaries. Put expensive
        projections that the keys don't depend on in `convert`, which runs only after the shuffle.
        """
        require(run_id=run_id)
        require_columns(df, (RUN_ID, INGEST_DATE, *self.store.layout.cluster_by))
        self.recover()
        if report := self.report(run_id):
            return report

        old_watermark = to_micros(self.mark())
        clustered_df = convert(self.store.layout.distribute(with_key_range(df)))
        if (existing_df := self.store.read_if_exists()) is None:
            self.store.prepare(clustered_df)
        else:
            warn_on_drift(clustered_df.schema, existing_df.schema, self.store.target)
        entry = self._ledger.begin(run_id, mark_before=old_watermark)
        metric_exprs = {"latest": unix_micros(F.max(INGEST_DATE))}
        write_metrics = self.store.replace(
            [], clustered_df, shuffle=False, metrics=metric_exprs
        )
        new_watermark = max(
            (ts for ts in (old_watermark, write_metrics["latest"]) if ts is not None),
            default=None,
        )
        return self._finish(entry, write_metrics["rows"], old_watermark, new_watermark)

    def withdraw(self, run_id: str) -> None:
        """Permanently delete a run's rows. Its ID can't be reused and the watermark is unchanged."""
        self.recover()
        if self.store.read_if_exists() is not None and not self._ledger.find(
            WITHDRAWAL_PREFIX + run_id
        ):
            ingest_times = list(
                map(
                    to_micros,
                    collect_distinct_timestamps(self.rows_of(run_id), INGEST_DATE),
                )
            )
            details = {"mark_before": to_micros(self.mark()), "loads": ingest_times}
            self._finish_withdrawal(
                self._ledger.begin(WITHDRAWAL_PREFIX + run_id, **details)
            )

    def withdrawn_loads(self) -> set[datetime]:
        """Return the ingest timestamps of the rows in withdrawn runs."""
        withdrawals = (
            entry
            for entry in self._ledger.done()
            if entry.name.startswith(WITHDRAWAL_PREFIX)
        )
        ingest_times_per_run = (
            self._ledger.details(entry).get("loads", ()) for entry in withdrawals
        )
        return {
            from_micros(ts)
            for ingest_times in ingest_times_per_run
            for ts in ingest_times
        }

    def take_over(self, df: DataFrame) -> list[str]:
        """Bulk load multiple runs as if they had been added in sequence, and return the run IDs."""
        self.store.replace([], with_key_range(df))
        max_ingest_time = unix_micros(F.max(INGEST_DATE)).alias("latest")
        runs_df = (
            df.groupBy(RUN_ID)
            .agg(max_ingest_time, count("*"))
            .orderBy("latest", RUN_ID)
        )
        old_watermark = None
        existing_run_ids = set(self.run_ids())
        for run_id, new_watermark, row_count in collect_bounded(runs_df, "runs"):
            if run_id not in existing_run_ids:
                self._ledger.note(
                    run_id,
                    kept_rows=row_count,
                    mark_before=old_watermark,
                    mark_after=new_watermark,
                )
            old_watermark = new_watermark
        return self.run_ids()

    def recover(self) -> None:
        """Complete pending rewrites and withdrawals, and roll back interrupted runs."""
        finish_pending_rewrites(self.store)
        for entry in self._ledger.unfinished():
            log.warning(
                "Settling %s of %s, which stopped halfway",
                entry.name,
                self.store.target,
            )
            if entry.name.startswith(WITHDRAWAL_PREFIX):
                self._finish_withdrawal(entry)
            else:
                self._clear(entry.name)
                self._ledger.abandon(entry)

    def _clear(self, run_id: str) -> None:
        if (existing_df := self.store.read_if_exists()) is not None:
            self.store.clear(
                self.store.layout.partitions_of(filter_by_run(existing_df, run_id))
            )

    def _finish_withdrawal(self, entry: LedgerEntry) -> None:
        self._clear(entry.name.removeprefix(WITHDRAWAL_PREFIX))
        details = self._ledger.details(entry)
        self._ledger.finish(
            entry, **details, kept_rows=0, mark_after=details["mark_before"]
        )

    def _finish(
        self,
        entry: LedgerEntry,
        row_count: int,
        old_watermark: int | None,
        new_watermark: int | None,
    ) -> RunReport:
        self._ledger.finish(
            entry,
            kept_rows=row_count,
            mark_before=old_watermark,
            mark_after=new_watermark,
        )
        return RunReport(
            entry.name,
            row_count,
            from_micros(old_watermark),
            from_micros(new_watermark),
        )

    def _report(self, entry: LedgerEntry) -> RunReport:
        details = self._ledger.details(entry)
        old_watermark = from_micros(details["mark_before"])
        new_watermark = from_micros(details["mark_after"])
        return RunReport(entry.name, details["kept_rows"], old_watermark, new_watermark)
