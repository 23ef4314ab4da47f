"""Queries that train the models on earlier archived data and evaluate them on later data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.record_fields import crash_time
from tierflow.models import injury_risk, report_types
from tierflow.models.forecast import forecast_year
from tierflow.models.nowcast import nowcast_months
from tierflow.models.rate_factors import fit_rate_factors
from tierflow.runtime.scratch import Workspace, materialize
from tierflow.sources.archive import CUTOVER, Archive

log = logging.getLogger(__name__)


def injury_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an injury risk model on pre-cutover records, then score the later records."""
    landed = Archive(spark, data_dir).bronze()
    model_path = Workspace(spark).folder("risk_model")
    injury_risk.train_risk_model(landed.filter(crash_time() < CUTOVER), model_path)
    scored_df = materialize(
        injury_risk.score_risk(landed.filter(crash_time() >= CUTOVER), model_path)
    )
    log.info("On the scored records: %s", injury_risk.evaluate_risk_scores(scored_df))
    return scored_df


def report_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the report type for records missing one and for a labelled post-cutover holdout."""
    landed = Archive(spark, data_dir).bronze().filter(crash_time().isNotNull())
    model = report_types.train_type_model(landed.filter(crash_time() < CUTOVER))
    is_holdout = report_types.is_labelled() & (crash_time() >= CUTOVER)
    inference_df = landed.filter(report_types.is_type_missing() | is_holdout)
    predictions_df = materialize(report_types.predict_types(inference_df, model))
    log.info(
        "Accuracy on held-out records: %s",
        report_types.compute_accuracy(predictions_df),
    )
    return predictions_df


def injury_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of collision kind, lighting and weather on the injury rate."""
    return fit_rate_factors(Archive(spark, data_dir).bronze())


def daily_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's daily record counts a year ahead, alongside the actual counts."""
    return forecast_year(Archive(spark, data_dir).bronze(), CUTOVER.year)


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's final count from the late-arriving reports of earlier months."""
    return nowcast_months(Archive(spark, data_dir).bronze())
