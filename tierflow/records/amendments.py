"""Find the amendments that bronze drops and compute corrections to the daily totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, year

from tierflow.functions.basics import any_of, column, alias_columns, total
from tierflow.functions.keys import is_valid_key
from tierflow.operators.changes import add
from tierflow.operators.incremental import prefilter_by_batch_keys
from tierflow.operators.joins import lookup_join
from tierflow.plans.silver import parse_bronze_rows
from tierflow.runtime.session import configure
from tierflow.spec import INJURY_FIELDS, RECORD_ID, TRAFFIC_SPEC
from tierflow.storage.tracked import Commit, TableSpec, TrackedTable

COMPARED_FIELDS = (
    *TRAFFIC_SPEC.times,
    *TRAFFIC_SPEC.categories,
    "num_units",
    "posted_speed_limit",
    *INJURY_FIELDS,
)
DELTA_COLUMNS = {
    "crash_records": "records_delta",
    "fatalities": "fatalities_delta",
    "injuries": "injuries_delta",
}
CORRECTED_SUMMARY_SHAPE = TableSpec(
    schema="report_type string, crash_type string, crash_date date, "
    "crash_records bigint, fatalities bigint, injuries bigint",
    keys=TRAFFIC_SPEC.group,
    period=lambda: year("crash_date"),
)


def get_latest_deliveries(
    deliveries_df: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest delivery per valid record ID, by `pulled_at` and then `delivery_id`.

    `fields`, if given, limits the payload columns. This uses an aggregate rather than a window, so
    the deliveries for a hot key are reduced to one per task before the shuffle.
    """
    order_columns = ("pulled_at", "delivery_id")
    if fields is None:
        fields = [
            name
            for name in deliveries_df.columns
            if name not in (RECORD_ID, *order_columns)
        ]
    latest = max_by(
        struct(*order_columns, *map(column, fields)), struct(*order_columns)
    )
    return (
        deliveries_df.filter(is_valid_key(RECORD_ID))
        .groupBy(RECORD_ID)
        .agg(latest.alias("latest"))
        .select(RECORD_ID, "latest.*")
    )


def find_changed_fields(
    bronze_df: DataFrame,
    deliveries_df: DataFrame,
    fields: Sequence[str] = COMPARED_FIELDS,
) -> DataFrame:
    """Return stored values that differ, as raw strings, from the record's latest delivery."""
    stored_df = bronze_df.select(RECORD_ID, struct(*fields).alias("stored"))
    stored_df = prefilter_by_batch_keys(stored_df, deliveries_df, RECORD_ID)
    value_pairs = (
        struct(
            lit(name).alias("field"),
            col("stored")[name].alias("stored_value"),
            column(name).alias("delivered_value"),
        )
        for name in fields
    )
    return (
        lookup_join(
            stored_df,
            get_latest_deliveries(deliveries_df, fields),
            [RECORD_ID],
            "inner",
        )
        .select(RECORD_ID, inline(array(*value_pairs)), "pulled_at")
        .filter(~col("stored_value").eqNullSafe(col("delivered_value")))
        .distinct()
    )


def compute_corrections(bronze_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Compute per-group deltas from replacing stored records with their latest delivery.

    All of a record's stored rows are retracted and the delivery is added once, each in its own
    group, so a record that moved to another day or type corrects two groups.
    """
    fields = (*TRAFFIC_SPEC.group, *TRAFFIC_SPEC.sums.values())
    latest_df = get_latest_deliveries(deliveries_df, fields).select(RECORD_ID, *fields)
    stored_df = prefilter_by_batch_keys(
        bronze_df.select(RECORD_ID, *fields), deliveries_df, RECORD_ID
    )
    retracted_df = lookup_join(
        stored_df, latest_df.select(RECORD_ID), [RECORD_ID], "left_semi"
    )
    added_df = lookup_join(
        latest_df, stored_df.select(RECORD_ID).distinct(), [RECORD_ID], "left_semi"
    )
    signed_df = retracted_df.withColumn("sign", lit(-1)).unionByName(
        added_df.withColumn("sign", lit(1))
    )
    deltas_df = _aggregate_signed_totals(signed_df).withColumnsRenamed(DELTA_COLUMNS)
    return deltas_df.filter(any_of(col(name) != 0 for name in DELTA_COLUMNS.values()))


def create_corrected_summary(bronze_df: DataFrame, table: str) -> TrackedTable:
    """Write a daily summary of the bronze rows that corrections can be merged into.

    Unlike in gold, null counts are treated as 0: after a retraction, a total that should be null
    would be indistinguishable from one that has dropped to 0.
    """
    summary = open_corrected_summary(bronze_df.sparkSession, table)
    summary.merge(
        "initial", _aggregate_signed_totals(bronze_df.withColumn("sign", lit(1)))
    )
    return summary


def open_corrected_summary(spark: SparkSession, table: str) -> TrackedTable:
    """Open the corrected summary table by name or path."""
    return TrackedTable(configure(spark), table, CORRECTED_SUMMARY_SHAPE)


def apply_corrections(
    deltas_df: DataFrame, summary: TrackedTable, commit_id: str
) -> Commit:
    """Idempotently add `compute_corrections` deltas to the summary and delete empty groups."""
    return summary.merge(
        commit_id,
        deltas_df.withColumnsRenamed(
            {delta: measure for measure, delta in DELTA_COLUMNS.items()}
        ),
        dict.fromkeys(DELTA_COLUMNS, add),
        delete_when=lambda group: group[TRAFFIC_SPEC.count] == 0,
    )


def _aggregate_signed_totals(raw_df: DataFrame) -> DataFrame:
    sign = col("sign")
    sums = {
        name: total(sign * col(field).cast("bigint"))
        for name, field in TRAFFIC_SPEC.sums.items()
    }
    return (
        parse_bronze_rows(raw_df)
        .groupBy(*TRAFFIC_SPEC.group)
        .agg(*alias_columns({TRAFFIC_SPEC.count: total(sign), **sums}))
    )
