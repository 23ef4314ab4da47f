"""Tasks that publish the result of a check, a report, an estimate or a model.

Each result is written to the target partition `edition` = --run_id. Earlier editions are retained,
and a rerun overwrites only its own partition. The source is bronze unless the help says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierflow.geo import grids, incidents, regions, zones
from tierflow.maintenance.layers import audit_layers
from tierflow.models import forecast, injury_risk, nowcast, rate_factors, report_types
from tierflow.operators.incremental import find_new_records
from tierflow.plans.bronze import to_bronze_format
from tierflow.plans.gold import open_gold
from tierflow.plans.silver import open_silver
from tierflow.quality import feed_fields, profiles, rules, sampling
from tierflow.records import amendments
from tierflow.reports import breakdowns, patterns, streets, trends
from tierflow.sketches import delays, distinct, frequent
from tierflow.sketches.key_filter import KeyFilter
from tierflow.sources.pages import page_outcomes
from tierflow.storage.layout import Layout
from tierflow.storage.stores import get_companion_target, open_store
from tierflow.streaming import deliveries, monitors
from tierflow.tasks.request import TaskRequest, Task

EDITION_COLUMN = "edition"

Analysis = Callable[[SparkSession, TaskRequest], DataFrame]


def _published(analysis: Analysis, help_text: str | None = None) -> Task:
    """Build a task that writes an analysis as one edition. Help defaults to its docstring."""

    def task(spark: SparkSession, request: TaskRequest) -> str:
        request.require("target_path", "run_id")
        result_df = analysis(spark, request).withColumn(
            EDITION_COLUMN, lit(request.run_id)
        )
        store = open_store(
            spark, request.target_path, Layout({EDITION_COLUMN: "string"})
        )
        return f"{store.replace([(request.run_id,)], result_df, shuffle=False)['rows']:,} rows"

    task.__doc__ = help_text or analysis.__doc__
    return task


def _make_source_task(
    transform: Callable[..., DataFrame], help_text: str, *extra_inputs: str
) -> Task:
    """Build a task that publishes a transform of the source and any extra named inputs."""

    def analysis(spark: SparkSession, request: TaskRequest) -> DataFrame:
        return transform(
            *(request.read(spark, name) for name in ("source_path", *extra_inputs))
        )

    return _published(analysis, help_text)


def _check_pages(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Report each page's outcome in stored HTTP responses; with --strict, raise on failed pages."""
    return page_outcomes(request.read(spark), fail_pull=request.strict)


def _check_schema_drift(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Detect schema drift between each pull of stored HTTP responses and --bronze_path."""
    landed = request.read(spark, "bronze_path")
    return feed_fields.detect_drift_by_pull(request.read(spark), landed, request.spec)


def _unseen(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Find deliveries missing from --bronze_path and convert them to bronze format."""
    landed = request.read(spark, "bronze_path")
    return to_bronze_format(
        find_new_records(request.read(spark), landed, request.spec.key), request.spec
    )


def _find_amendments(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Find values in --bronze_path that later deliveries have amended."""
    return amendments.find_changed_fields(
        request.read(spark, "bronze_path"), request.read(spark)
    )


def _compute_corrections(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Compute corrections to the daily totals from deliveries that amend --bronze_path."""
    return amendments.compute_corrections(
        request.read(spark, "bronze_path"), request.read(spark)
    )


def _compare_layer_counts(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Compare monthly record counts in gold with --bronze_path and --silver_table."""
    silver = open_silver(spark, request.silver_table)
    gold = open_gold(spark, request.source_path)
    return audit_layers(request.read(spark, "bronze_path"), silver, gold)


def _export_snapshot(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Export a snapshot of gold as it was published at --as_of."""
    request.require("as_of")
    gold = open_gold(spark, request.source_path, request.spec)
    return gold.as_of(gold.version_at(request.as_of))


def _export_net_changes(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Export the net change to each gold row since --as_of."""
    request.require("as_of")
    gold = open_gold(spark, request.source_path, request.spec)
    return gold.net_changes_since(gold.version_at(request.as_of))


def _export_commit_history(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Export gold's merge and repair history, with rows inserted, updated and deleted."""
    return open_gold(spark, request.source_path, request.spec).read_history()


def _read_record_states(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Read the latest state of each record published by `stream states`."""
    request.require("source_path")
    return deliveries.read_record_states(spark, request.source_path)


def _report_lateness(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Report the counts from `stream lateness` per crash day."""
    request.require("source_path")
    return deliveries.read_lateness_by_day(spark, request.source_path)


def _estimate_distinct_counts(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Estimate distinct ids and addresses from per-load sketches stored alongside the target."""
    sketches = distinct.open_sketches(
        spark, get_companion_target(request.target_path, "sketches")
    )
    distinct.sketch_new_loads(request.read(spark), sketches)
    return distinct.estimate_distinct(sketches.read())


def _update_bloom_filter(spark: SparkSession, request: TaskRequest) -> None:
    """Add the source keys to the Bloom filter at the target."""
    request.require("target_path")
    KeyFilter(spark, request.target_path).add(request.read(spark), request.spec.key)


def _probe_bloom_filter(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Flag deliveries whose key may be in the Bloom filter at --key_filter."""
    request.require("key_filter")
    return KeyFilter(spark, request.key_filter).screen(
        request.read(spark), request.spec.key
    )


def _train_injury_model(spark: SparkSession, request: TaskRequest) -> None:
    """Train an injury risk model on crash conditions and save it to a new --model_path."""
    request.require("model_path")
    injury_risk.train_risk_model(request.read(spark), request.model_path)


def _score_injury_risk(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Score each record's injury risk with the model at --model_path."""
    request.require("model_path")
    return injury_risk.score_risk(request.read(spark), request.model_path)


def _impute_report_types(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Impute the most likely report type for each record that is missing one."""
    landed = request.read(spark)
    model = report_types.train_type_model(landed)
    return report_types.predict_types(
        landed.filter(report_types.is_type_missing()), model
    )


def _forecast_daily_records(spark: SparkSession, request: TaskRequest) -> DataFrame:
    """Forecast each region's daily record counts for --year from prior years."""
    request.require("year")
    return forecast.forecast_year(request.read(spark), request.year)


CHECK_TASKS: dict[str, Task] = {
    "pages": _published(_check_pages),
    "fields": _make_source_task(
        feed_fields.profile_fields, "The fields in stored HTTP answers."
    ),
    "drift": _published(_check_schema_drift),
    "unseen": _published(_unseen),
    "amendments": _published(_find_amendments),
    "corrections": _published(_compute_corrections),
    "layers": _published(_compare_layer_counts),
    "columns": _make_source_task(
        profiles.profile_text_columns, "Gaps and values of each text column."
    ),
    "categories": _make_source_task(
        profiles.drift_by_load, "New category values and mixes per load."
    ),
    "rules": _make_source_task(
        rules.score_loads, "How well each load keeps the consistency rules."
    ),
    "conflicts": _make_source_task(
        rules.key_conflicts, "Groups whose calendar fields disagree."
    ),
    "locations": _make_source_task(
        rules.check_locations, "Each location against its coordinates."
    ),
    "regions": _make_source_task(
        regions.wrong_regions,
        "Stored regions that --outlines_path contradicts.",
        "outlines_path",
    ),
    "sample": _make_source_task(
        sampling.draw_sample, "A repeatable sample of ids to check by hand."
    ),
}
REPORT_TASKS: dict[str, Task] = {
    "subtotals": _make_source_task(
        breakdowns.subtotals, "Totals by year, report type and crash type."
    ),
    "hours": _make_source_task(
        breakdowns.by_hour_of_week, "Records and injury rate by hour of the week."
    ),
    "speed": _make_source_task(
        breakdowns.severity_by_speed_limit, "Worst injuries by speed limit."
    ),
    "notification": _make_source_task(
        breakdowns.notification_delays, "The time until police are told."
    ),
    "trend": _make_source_task(
        trends.trailing_totals, "Daily records per region, with trailing totals."
    ),
    "years": _make_source_task(
        trends.compare_with_prior_year,
        "Each month beside the year before, for the regions of --outlines_path.",
        "outlines_path",
    ),
    "spikes": _make_source_task(
        trends.find_spikes, "Days with far more records than usual."
    ),
    "arrivals": _make_source_task(
        trends.completeness_over_time, "How months fill up over later loads."
    ),
    "patterns": _make_source_task(
        patterns.frequent_conditions, "Frequent combinations of conditions."
    ),
    "streets": _make_source_task(
        streets.worst_streets, "The worst streets of each region and year."
    ),
    "blocks": _make_source_task(
        streets.rank_blocks_by_harm, "All street blocks, ranked by severe harm."
    ),
    "density": _make_source_task(
        grids.smoothed_density, "A smoothed map grid of records."
    ),
    "hotspots": _make_source_task(grids.find_hot_spots, "Clusters of dense map cells."),
    "pairs": _make_source_task(
        incidents.pair_reports, "Pairs of ids that are close in time and place."
    ),
    "incidents": _make_source_task(
        incidents.group_reports, "Chains of such ids, as incidents."
    ),
    "zones": _make_source_task(
        zones.divide_into_zones, "Twelve compact zones with their centres."
    ),
    "episodes": _make_source_task(
        monitors.street_episodes, "Runs of records, from `stream streets`."
    ),
    "states": _published(_read_record_states),
    "lateness": _published(_report_lateness),
}
EXPORT_TASKS: dict[str, Task] = {
    "snapshot": _published(_export_snapshot),
    "changes": _published(_export_net_changes),
    "history": _published(_export_commit_history),
}
ESTIMATE_TASKS: dict[str, Task] = {
    "distinct": _published(_estimate_distinct_counts),
    "delays": _make_source_task(
        delays.landing_delays, "Quantiles of the time from crash to bronze."
    ),
    "blocks": _make_source_task(
        frequent.frequent_blocks, "The street blocks with the most records."
    ),
    "keys": _update_bloom_filter,
    "screen": _published(_probe_bloom_filter),
}
MODEL_TASKS: dict[str, Task] = {
    "train": _train_injury_model,
    "score": _published(_score_injury_risk),
    "impute": _published(_impute_report_types),
    "factors": _make_source_task(
        rate_factors.fit_rate_factors, "The effects of conditions on injuries."
    ),
    "forecast": _published(_forecast_daily_records),
    "nowcast": _make_source_task(
        nowcast.nowcast_months, "Each month's expected final record count."
    ),
}
