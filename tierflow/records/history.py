"""SCD Type 2 history: every version of each record with its validity interval.

Open versions are stored in separate period partitions and move to their `valid_to` month when
closed. A pull is therefore compared only with open versions, and never touches those closed in
earlier months.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tierflow.errors import RunStateError, SchemaError
from tierflow.functions.basics import any_of, zero_if_null
from tierflow.functions.calendar import year_month
from tierflow.operators.changes import build_change_rows
from tierflow.operators.incremental import prefilter_by_batch_keys
from tierflow.records.amendments import get_latest_deliveries
from tierflow.runtime.session import configure
from tierflow.spec import RECORD_ID
from tierflow.storage.tracked import Commit, TableSpec, TrackedTable
from tierflow.times import utc

VERSIONED_FIELDS = (
    "crash_date",
    "report_type",
    "crash_type",
    "injuries_total",
    "injuries_fatal",
)
HISTORY_SHAPE = TableSpec(
    schema="crash_record_id string, version int, valid_from timestamp, valid_to timestamp, "
    + ", ".join(f"{name} string" for name in VERSIONED_FIELDS),
    keys=(RECORD_ID, "version"),
    period=lambda: coalesce(year_month("valid_to"), -year_month("valid_from")),
)


def open_history(spark: SparkSession, table: str) -> TrackedTable:
    """Open the history table by name or path. The table does not have to exist yet."""
    return TrackedTable(configure(spark), table, HISTORY_SHAPE)


def get_current_versions(history: TrackedTable) -> DataFrame:
    """Return the current version of each record without scanning closed versions."""
    periods = history.periods()
    if periods and min(periods) >= 0:
        raise SchemaError(
            f"{history.store.target} doesn't keep open versions apart; rebuild it"
        )
    return history.read_periods(period for period in periods if period < 0)


def merge_pull_into_history(
    deliveries_df: DataFrame, history: TrackedTable, pulled_at: datetime
) -> Commit:
    """Merge one pull, closing each changed record's current version and opening a new one.

    Replaying a merged pull is a no-op. A new pull must be later than all previously merged pulls.
    """
    history.recover()
    merged_pull_times = [
        utc(commit_id.removeprefix("pull ")) for commit_id in history.commit_ids()
    ]
    if utc(pulled_at) not in merged_pull_times and any(
        utc(pulled_at) < pull_time for pull_time in merged_pull_times
    ):
        raise RunStateError(
            f"The pull of {pulled_at} is older than {max(merged_pull_times)}; rebuild in order"
        )
    stored_df = prefilter_by_batch_keys(
        get_current_versions(history), deliveries_df, RECORD_ID
    )
    stored_df = stored_df.select(RECORD_ID, struct(*history.columns).alias("current"))

    current = col("current")
    has_changed = any_of(
        ~current[name].eqNullSafe(col(name)) for name in VERSIONED_FIELDS
    )
    closed_version = current.withField("valid_to", col("pulled_at"))
    new_version = struct(
        RECORD_ID,
        (zero_if_null(current["version"]) + 1).alias("version"),
        col("pulled_at").alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        *VERSIONED_FIELDS,
    )
    change_structs = (
        struct(before.alias("before"), after.alias("after"))
        for before, after in ((current, closed_version), (lit(None), new_version))
    )
    changes_df = (
        get_latest_deliveries(deliveries_df, VERSIONED_FIELDS)
        .join(stored_df, RECORD_ID, "left")
        .filter(
            current.isNull()
            | (has_changed & (col("pulled_at") > current["valid_from"]))
        )
        .select(inline(array(*change_structs)))
    )
    return history.commit(
        f"pull {utc(pulled_at).isoformat()}", build_change_rows(changes_df)
    )
