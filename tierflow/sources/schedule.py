"""The refresh job's run schedule and the assignment of ingested rows to runs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, get, lit, unix_micros, when

from tierflow.functions.basics import ColumnOrName, column, sql_literal
from tierflow.runtime.frames import collect_bounded, create_small_df
from tierflow.spec import INGEST_DATE, RUN_ID
from tierflow.times import MICROSECOND, from_micros, to_micros, utc


@dataclass(frozen=True)
class Run:
    """One run of the refresh job. `presented` is True if its second task (present) succeeded."""

    run_id: str
    started_at: datetime
    presented: bool = True


@dataclass(frozen=True)
class Schedule:
    """Job runs ordered by start time."""

    runs: Sequence[Run]

    @classmethod
    def from_table(cls, job_runs: DataFrame) -> Schedule:
        """Build a schedule from a table with `run_id`, `started_at` and `present_state`."""
        is_presented = col("present_state").eqNullSafe("SUCCESS")
        runs_df = job_runs.select(unix_micros("started_at"), RUN_ID, is_presented)
        rows = collect_bounded(runs_df, "runs")
        return cls(
            [Run(run_id, from_micros(start), ok) for start, run_id, ok in sorted(rows)]
        )

    @classmethod
    def split_at(cls, cutoff: datetime) -> Schedule:
        """Build a two-run schedule: r1 covers rows ingested before `cutoff`, and r2 the rest."""
        return cls([Run("r1", utc(cutoff) - MICROSECOND), Run("r2", utc(datetime.max))])

    def __iter__(self) -> Iterator[Run]:
        return iter(self.runs)

    def last_before(self, cutoff: datetime) -> Run | None:
        """Return the last run that started strictly before `cutoff`, if any."""
        return next(
            (run for run in reversed(self.runs) if run.started_at < utc(cutoff)), None
        )

    def first_run_no(self, timestamp: ColumnOrName) -> Column:
        """Return the zero-based index of the first run that starts at or after `timestamp`.

        Evaluates to the number of runs if none matches. Uses a per-row binary search over the
        start times to avoid a range join or a shuffle.
        """
        starts = _array_literal([to_micros(run.started_at) for run in self], "bigint")
        strides = _array_literal(
            [2**bit for bit in reversed(range(len(self.runs).bit_length()))], "int"
        )
        micros = unix_micros(timestamp)
        return aggregate(
            strides,
            lit(0),
            lambda acc, stride: when(
                get(starts, acc + stride - 1) < micros, acc + stride
            ).otherwise(acc),
        )

    def run_id(self, run_no: ColumnOrName) -> Column:
        """Return the ID of the run at index `run_no`, or null if it is out of range."""
        return get(
            _array_literal([run.run_id for run in self], "string"), column(run_no)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `run_id` of the first run at or after ingestion; drop rows with no such run."""
        has_run = (
            col(INGEST_DATE) <= self.runs[-1].started_at if self.runs else lit(False)
        )
        return df.filter(has_run).withColumn(
            RUN_ID, self.run_id(self.first_run_no(INGEST_DATE))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per run, with `run_no`, `run_id` and `presented`."""
        rows = [(run_no, run.run_id, run.presented) for run_no, run in enumerate(self)]
        return create_small_df(
            spark, rows, "run_no int, run_id string, presented boolean"
        )


def _array_literal(values: Sequence[str | int], element_type: str) -> Column:
    return expr(
        f"CAST(array({', '.join(map(sql_literal, values))}) AS array<{element_type}>)"
    )
