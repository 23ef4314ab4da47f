"""Profile the feed's fields and detect schema drift against bronze."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    explode,
    lit,
    map_from_arrays,
    posexplode_outer,
    size,
    substr,
    transform,
    when,
)

from tierflow.functions.basics import zero_if_null
from tierflow.functions.json_text import JSON_VALUE_TYPES, infer_field_types
from tierflow.operators.drift import get_column_types
from tierflow.runtime.frames import collect_bounded
from tierflow.runtime.scratch import materialize, materialize_with_metrics
from tierflow.sources.pages import explode_records
from tierflow.sources.records import COMPUTED_PREFIX
from tierflow.spec import INGEST_DATE, TRAFFIC_SPEC, FeedSpec

log = logging.getLogger(__name__)


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return counts by JSON type, the absent count, and first and last pull per source field."""
    # Each record, even an empty one, has exactly one row at position 0 or null, used to count it.
    fields_df = explode_records(responses, "pulled_at").select(
        "pulled_at",
        posexplode_outer(infer_field_types("record")).alias("position", "entry"),
    )
    type_counts = {
        f"{json_type}_values": count_if(col("entry.kind") == json_type)
        for json_type in JSON_VALUE_TYPES
    }
    field_stats_df, metrics = materialize_with_metrics(
        fields_df.groupBy(col("entry.field").alias("field")).agg(
            *(count.alias(name) for name, count in type_counts.items()),
            F.count("*").alias("present"),
            count_if(zero_if_null("position") == 0).alias("leads"),
            F.min("pulled_at").alias("first_pull"),
            F.max("pulled_at").alias("last_pull"),
        ),
        records=zero_if_null(F.sum("leads")),
    )
    absent_count = (lit(metrics["records"]) - col("present")).alias("absent")
    named_fields_df = field_stats_df.filter(col("field").isNotNull())
    return named_fields_df.select(
        "field", *type_counts, absent_count, "first_pull", "last_pull"
    )


def detect_drift_by_pull(
    responses: DataFrame, bronze_df: DataFrame, spec: FeedSpec = TRAFFIC_SPEC
) -> DataFrame:
    """Compare each non-empty pull's fields with bronze's non-derived columns, by name.

    `status` is "same", "added", "missing" or "type_changed"; all but "same" are also logged.
    `incoming_filled` counts the pull's records with a non-null value in the column.
    """
    entries_df = explode_records(responses, "pulled_at").withColumn(
        "entries", infer_field_types("record")
    )
    names_df = entries_df.select(
        "pulled_at",
        _column_names(F.filter("entries", lambda entry: entry["kind"] != "null")).alias(
            "filled"
        ),
        _column_names(col("entries")).alias("sent"),
    )
    # Explode both arrays at once: positions within the first array are the non-null fields.
    exploded_names = posexplode_outer(concat("filled", "sent"))
    incoming_df = materialize(
        names_df.select("pulled_at", size("filled").alias("size"), exploded_names)
        .groupBy("pulled_at", col("col").alias("column_name"))
        .agg(count_if(col("pos") < col("size")).alias("filled"))
    )
    stored_types = get_column_types(bronze_df.drop(spec.year, INGEST_DATE).schema)
    stored_type_map = map_from_arrays(
        lit(list(stored_types)), lit(list(stored_types.values()))
    )
    expected_df = incoming_df.select("pulled_at").distinct()
    expected_df = expected_df.select(
        "*", explode(stored_type_map).alias("column_name", "stored_type")
    )

    is_present = col("filled").isNotNull()
    stored_type = col("stored_type")
    status = (
        when(~is_present, "missing")
        .when(stored_type.isNull(), "added")
        .when(stored_type != "string", "type_changed")
        .otherwise("same")
    )
    drift_df = (
        incoming_df.filter(col("column_name").isNotNull())
        .join(expected_df, ["pulled_at", "column_name"], "full")
        .select(
            "pulled_at",
            "column_name",
            when(is_present, "string").alias("incoming_type"),
            stored_type,
            status.alias("status"),
            zero_if_null("filled").alias("incoming_filled"),
        )
    )
    _log_drift_warnings(drift_df)
    return drift_df


def _column_names(entries: Column) -> Column:
    def strip_prefix(entry: Column) -> Column:
        stripped_name = substr(entry["field"], lit(len(COMPUTED_PREFIX) + 1))
        return when(
            entry["field"].startswith(COMPUTED_PREFIX), stripped_name
        ).otherwise(entry["field"])

    return array_distinct(transform(entries, strip_prefix))


def _log_drift_warnings(drift_df: DataFrame) -> None:
    drift_counts_df = (
        drift_df.filter(col("status") != "same")
        .groupBy("column_name", "status")
        .count()
    )
    for name, status, pull_count in sorted(
        collect_bounded(drift_counts_df, "drifting columns")
    ):
        log.warning("Column %s has status %s in %d pulls", name, status, pull_count)
