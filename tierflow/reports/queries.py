"""Report queries that run against an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.reports import breakdowns, patterns, streets, trends
from tierflow.sources.archive import Archive


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record, fatality and injury subtotals over year, report type and crash type."""
    return breakdowns.subtotals(Archive(spark, data_dir).bronze())


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of records and the injury rate for each hour of the week."""
    return breakdowns.by_hour_of_week(Archive(spark, data_dir).bronze())


def speed_limit_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate records by posted speed limit and most severe injury."""
    return breakdowns.severity_by_speed_limit(Archive(spark, data_dir).bronze())


def notification_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact statistics of the police notification lag per year and report type."""
    return breakdowns.notification_delays(Archive(spark, data_dir).bronze())


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily record counts per region with rolling 7-day and 28-day totals."""
    return trends.trailing_totals(Archive(spark, data_dir).bronze())


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's monthly record and injury counts with the prior year."""
    archive = Archive(spark, data_dir)
    return trends.compare_with_prior_year(archive.bronze(), archive.outlines())


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily counts far above their weekday baseline, e.g. from storms or duplicate loads."""
    return trends.find_spikes(Archive(spark, data_dir).bronze())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash month's cumulative record count by ingestion delay."""
    return trends.completeness_over_time(Archive(spark, data_dir).bronze())


def condition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of crash conditions and their injury rate lift."""
    return patterns.frequent_conditions(Archive(spark, data_dir).bronze())


def worst_streets_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five streets with the most injuries in each region and year."""
    return streets.worst_streets(Archive(spark, data_dir).bronze())


def high_injury_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank blocks by fatal and severe injuries, flagging the fewest that cover half the total."""
    return streets.rank_blocks_by_harm(Archive(spark, data_dir).bronze())
