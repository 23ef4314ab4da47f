"""Trace the curation watermark and backfill the loads that it skipped.

A load is timestamped when it starts but only becomes visible when it commits. If a later load is
curated in between, the watermark advances past the slow load's timestamp, and no regular run ever
processes its rows. The same happens to the remainder of an interrupted load that is curated before
it resumes.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from tierflow.errors import RunStateError, require
from tierflow.functions.basics import total
from tierflow.operators.columns import conform_to_schema, add_audit_columns
from tierflow.operators.incremental import subtract_rows
from tierflow.operators.joins import lookup_join
from tierflow.plans.silver import parse_bronze_rows
from tierflow.runtime.frames import collect_bounded
from tierflow.runtime.scratch import materialize
from tierflow.sources.schedule import Schedule
from tierflow.spec import INGEST_DATE, RUN_ID, TRAFFIC_SPEC, FeedSpec
from tierflow.storage.runs import RunTable
from tierflow.times import from_micros

log = logging.getLogger(__name__)


def assign_loads_to_runs(
    landed: DataFrame, loads: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return each run with its watermarks: one row per newly visible load, or one row if none.

    Each load has its `ingest_date`, `rows` count and `is_kept` flag. Runs don't need to be
    replayed: the latest visible timestamp is either processed or not above the current watermark,
    so it is always the next watermark.
    """
    load_counts = landed.groupBy(INGEST_DATE).agg(count("*").alias("rows"))
    first_run_no = schedule.first_run_no(coalesce("committed_at", INGEST_DATE))
    assigned_loads = materialize(
        lookup_join(load_counts, loads, [INGEST_DATE]).select(
            INGEST_DATE, "rows", first_run_no.alias("run_no")
        )
    )
    latest_per_run = assigned_loads.groupBy("run_no").agg(
        F.max(INGEST_DATE).alias("latest")
    )
    # An unpartitioned window is safe here because there is only one row per run.
    run_window = Window.orderBy("run_no")
    watermarks = (
        lookup_join(schedule.to_frame(landed.sparkSession), latest_per_run, ["run_no"])
        .select("run_no", RUN_ID, F.max("latest").over(run_window).alias("mark_after"))
        .withColumn("mark_before", lag("mark_after").over(run_window))
    )
    is_kept = col("mark_before").isNull() | (col(INGEST_DATE) > col("mark_before"))
    return watermarks.join(assigned_loads, "run_no", "left").withColumn(
        "is_kept", is_kept
    )


def trace_watermarks(
    landed: DataFrame, loads: DataFrame, schedule: Schedule
) -> DataFrame:
    """Return each run's watermarks, kept row count, and cumulative visible and skipped counts."""
    run_stats = (
        assign_loads_to_runs(landed, loads, schedule)
        .groupBy("run_no", RUN_ID, "mark_before", "mark_after")
        .agg(
            total("rows").alias("new_rows"),
            total(when(col("is_kept"), col("rows"))).alias("kept_rows"),
        )
    )
    run_window = Window.orderBy("run_no")
    return run_stats.select(
        RUN_ID,
        "mark_before",
        "mark_after",
        F.sum("new_rows").over(run_window).alias("visible_rows"),
        "kept_rows",
        F.sum(col("new_rows") - col("kept_rows"))
        .over(run_window)
        .alias("skipped_rows"),
    )


def repair_gaps(
    landed: DataFrame,
    silver: RunTable,
    run_id: str,
    spec: FeedSpec = TRAFFIC_SPEC,
    *,
    with_withdrawn: bool = False,
) -> int:
    """Backfill rows at or below the watermark that are missing from silver, as a separate run.

    Only bronze and silver are used to detect gaps. Each repaired load is logged with its existing
    and added row counts. Returns the number of rows added, or 0 if there are no gaps. Loads from a
    rolled-back run count as gaps only if `with_withdrawn` is set.
    """
    require(run_id=run_id)
    silver.recover()
    watermark = silver.mark()
    if watermark is None:
        return 0
    silver_df = silver.read().drop(RUN_ID)
    incomplete_loads = _find_incomplete_loads(
        landed.filter(col(INGEST_DATE) <= watermark), silver_df
    )
    for load_ts in () if with_withdrawn else silver.withdrawn_loads():
        incomplete_loads.pop(load_ts, None)
    if not incomplete_loads:
        return 0
    if silver.report(run_id):
        raise RunStateError(f"Run {run_id} has finished; new gaps need a new run id")

    is_incomplete = col(INGEST_DATE).isin(list(incomplete_loads))
    missing_df = parse_bronze_rows(landed.filter(is_incomplete), spec)
    if any(num_existing for num_existing, _ in incomplete_loads.values()):
        missing_df = subtract_rows(
            missing_df,
            conform_to_schema(silver_df.filter(is_incomplete), missing_df.schema),
        )
    num_added = silver.add_run(
        run_id, add_audit_columns(missing_df, run_id=run_id)
    ).kept_rows
    for load_ts, (num_existing, num_missing) in sorted(incomplete_loads.items()):
        log.warning(
            "The load of %s had %d rows in silver and got %d more",
            load_ts,
            num_existing,
            num_missing,
        )
    return num_added


def _find_incomplete_loads(
    landed: DataFrame, silver_df: DataFrame
) -> dict[datetime, tuple[int, int]]:
    """Map each load with fewer rows in silver than in bronze to its (existing, missing) counts."""
    load_micros = unix_micros(INGEST_DATE).alias("load")
    is_curated = col("is_curated")
    load_counts = (
        landed.select(load_micros, lit(False).alias("is_curated"))
        .union(silver_df.select(load_micros, lit(True)))
        .groupBy("load")
        .agg(
            count_if(is_curated).alias("in_silver"),
            count_if(~is_curated).alias("in_bronze"),
        )
    )
    incomplete = collect_bounded(
        load_counts.filter(col("in_silver") < col("in_bronze")), "loads"
    )
    return {
        from_micros(micros): (in_silver, in_bronze - in_silver)
        for micros, in_silver, in_bronze in incomplete
    }


def with_visible_at(landed: DataFrame, load_parts: DataFrame) -> DataFrame:
    """Add each row's `visible_at` time, for loads committed in parts split by raw crash time."""

    def starts_at_or_before_row(part: Column) -> Column:
        return part["from_date"] <= coalesce(TRAFFIC_SPEC.event_time, lit(""))

    parts_array = collect_list(struct("from_date", "visible_at")).alias("_parts")
    joined = lookup_join(
        landed, load_parts.groupBy(INGEST_DATE).agg(parts_array), [INGEST_DATE]
    )
    visible_at = array_max(F.filter("_parts", starts_at_or_before_row)["visible_at"])
    return joined.withColumn("visible_at", coalesce(visible_at, INGEST_DATE)).drop(
        "_parts"
    )
