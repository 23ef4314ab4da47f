"""Task arguments, each of which is also exposed as a command-line option."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tierflow.errors import require
from tierflow.plans.bronze import bronze_layout
from tierflow.records.current import ID_BUCKETS
from tierflow.spec import TRAFFIC_SPEC, FeedSpec
from tierflow.storage.rewrite import read_consistent
from tierflow.storage.stores import open_store
from tierflow.times import utc


def _option(
    help_text: str, parse: Callable[[str], Any] = str, default: Any = None
) -> Any:
    return field(default=default, metadata={"help": help_text, "type": parse})


def _flag(help_text: str) -> Any:
    return field(default=False, metadata={"help": help_text, "action": "store_true"})


@dataclass(frozen=True)
class TaskRequest:
    """Arguments for one task. Locations with a slash are directories; others are catalog tables."""

    job: str | None = _option("the job that the task belongs to")
    task: str | None = _option("the task to run")
    source_path: str | None = _option("the place to read")
    target_path: str | None = _option("the place to write")
    run_id: str | None = _option(
        "names a run, stream or report; use the same id to start it again"
    )
    spec: FeedSpec = _option(
        "a JSON file that describes another feed", default=TRAFFIC_SPEC
    )

    bronze_path: str | None = _option("the bronze folder, where that isn't the source")
    silver_table: str | None = _option(
        "the silver table, where that is neither source nor target"
    )
    outlines_path: str | None = _option("the place of the regions' outlines")
    model_path: str | None = _option("the folder of a saved model")
    key_index: str | None = _option(
        "a catalog table for bronze's keys, which speeds up huge loads"
    )
    key_filter: str | None = _option("the place of the Bloom filter of bronze's keys")
    id_buckets: int = _option(
        "buckets per month for new current records", int, ID_BUCKETS
    )

    api_url: str | None = _option(
        "the feed's address; may hold {page}, {offset} and {limit}"
    )
    pages: int | None = _option(
        "how many pages to fetch (default: until one is empty)", int
    )
    page_size: int = _option("records per page (default 1000)", int, 1000)
    connections: int = _option("how many pages to fetch at a time (default 8)", int, 8)

    pulled_at: datetime | None = _option(
        "the pull to take; use the same to resume a load", utc
    )
    until: datetime | None = _option(
        "leave rows stamped after this time for a later run", utc
    )
    as_of: datetime | None = _option(
        "the earlier time that an export of gold refers to", utc
    )
    first_day: date | None = _option("the first day to reprocess", date.fromisoformat)
    last_day: date | None = _option("the last day to reprocess", date.fromisoformat)
    year: int | None = _option("the year to forecast", int)

    checkpoint: str | None = _option(
        "the shared folder in which a stream keeps its progress"
    )
    files_per_batch: int | None = _option(
        "the most files that a stream takes at once", int
    )
    every: int | None = _option(
        "keep a stream running, with a batch every so many seconds", int
    )

    strict: bool = _flag(
        "fail on a bad page among stored answers, or on an unreadable value"
    )
    with_withdrawn: bool = _flag(
        "let a repair of gaps bring back the loads of withdrawn runs"
    )
    skip_nulls: bool = _flag("don't let a run's unknown sum erase a total of gold")

    def require(self, *arg_names: str) -> None:
        """Raise `MissingArgumentError` if any of the named arguments is missing."""
        require(**{arg_name: getattr(self, arg_name) for arg_name in arg_names})

    def read(self, spark: SparkSession, arg_name: str = "source_path") -> DataFrame:
        """Read the directory or table specified by the named argument."""
        self.require(arg_name)
        return read_consistent(
            open_store(spark, getattr(self, arg_name), bronze_layout(self.spec))
        )


# A task executes a request and optionally returns a report to log. Its docstring is its help text.
Task = Callable[[SparkSession, TaskRequest], object]
