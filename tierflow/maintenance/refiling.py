"""Relocate bronze rows written to the wrong partition because of an incorrect or missing month."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, month, year

from tierflow.functions.parsing import parse_time
from tierflow.runtime.frames import collect_bounded, create_small_df
from tierflow.spec import TRAFFIC_SPEC, FeedSpec
from tierflow.storage.rewrite import finish_pending_rewrites, rewrite_partitions
from tierflow.storage.stores import Store

log = logging.getLogger(__name__)

MOVE_REPORT_SCHEMA = (
    "from_year int, from_month int, to_year int, to_month int, moved_rows bigint"
)


def relocate_misplaced_rows(bronze: Store, spec: FeedSpec = TRAFFIC_SPEC) -> DataFrame:
    """Move rows to the year/month partition of their event time and return a report of the moves.

    Rows with an unparseable event time stay in place. Only partitions that lose or gain rows are
    rewritten.
    """
    finish_pending_rewrites(bronze)
    bronze_df = bronze.read_if_exists()
    if bronze_df is None:
        return create_small_df(bronze.spark, [], MOVE_REPORT_SCHEMA)
    event_time = parse_time(spec.event_time)
    target_partition = {
        spec.year: coalesce(year(event_time), spec.year),
        spec.month: coalesce(month(event_time), spec.month),
    }
    pair_counts = bronze_df.groupBy(
        spec.year, spec.month, *target_partition.values()
    ).count()
    pair_counts = [
        (row[:2], row[2:4], row[4])
        for row in collect_bounded(pair_counts, "pairs of partitions")
    ]
    moves = [
        (source, target, count)
        for source, target, count in pair_counts
        if source != target
    ]
    affected_partitions = {
        partition for source, target, _ in moves for partition in (source, target)
    }
    rewrite_partitions(
        bronze,
        affected_partitions,
        bronze_df.filter(bronze.layout.within(affected_partitions)).withColumns(
            target_partition
        ),
        expected_rows=sum(
            count for source, _, count in pair_counts if source in affected_partitions
        ),
    )
    log.info("Moved %d rows of %s", sum(count for _, _, count in moves), bronze.target)
    return create_small_df(
        bronze.spark,
        [(*source, *target, count) for source, target, count in moves],
        MOVE_REPORT_SCHEMA,
    )
