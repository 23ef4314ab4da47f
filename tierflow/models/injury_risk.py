"""Predict the probability of injury from a crash's conditions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, dayofweek, floor, hour, month, when

from tierflow.functions.parsing import normalize_text, parse_int
from tierflow.functions.record_fields import crash_time, total_injuries
from tierflow.models.classifier import build_feature_values, train, with_probabilities
from tierflow.runtime.frames import collect_bounded
from tierflow.spec import RECORD_ID

RISK_HISTOGRAM_BINS = 10_000


@dataclass(frozen=True)
class RiskMetrics:
    """Evaluation metrics for risk scores on labelled records. Undefined metrics are None."""

    labelled_rows: int
    area_under_roc: float | None
    mean_risk: float | None
    injured_share: float | None


def _build_features() -> Column:
    """Build features from the fields that are known before the crash outcome."""
    timestamp = col("crash_timestamp")
    return build_feature_values(
        {
            "hour": hour(timestamp),
            "weekday": dayofweek(timestamp),
            "month": month(timestamp),
            **{name: parse_int(name) for name in ("posted_speed_limit", "num_units")},
            **{
                name: normalize_text(name)
                for name in ("collision_kind", "weather", "lighting")
            },
        }
    )


def _build_examples(landed: DataFrame) -> DataFrame:
    injured = when(total_injuries() >= 0, total_injuries() > 0)
    timestamped_df = landed.withColumn("crash_timestamp", crash_time())
    return timestamped_df.select(
        RECORD_ID, "crash_timestamp", injured.alias("injured"), _build_features()
    )


def train_risk_model(landed: DataFrame, model_path: str) -> None:
    """Train on labelled raw records and save the model to `model_path`, which must not exist."""
    examples_df = _build_examples(landed).withColumn(
        "label", col("injured").cast("int")
    )
    train(examples_df.dropna(subset="label"), classes=2).save(model_path)


def score_risk(landed: DataFrame, model_path: str) -> DataFrame:
    """Score raw records with the saved model, returning the `risk` and the `injured` label."""
    scored_df = with_probabilities(
        _build_examples(landed), PipelineModel.load(model_path)
    )
    return scored_df.withColumn("risk", col("probabilities")[1]).drop("probabilities")


def evaluate_risk_scores(scored_df: DataFrame) -> RiskMetrics:
    """Compute metrics from a fine-grained score histogram, in one pass with no global sort."""
    bins_df = (
        scored_df.filter(col("injured").isNotNull())
        .groupBy(floor(col("risk") * RISK_HISTOGRAM_BINS))
        .agg(count_if("injured"), count_if(~col("injured")), F.sum("risk"))
    )
    total_positives = total_negatives = total_risk = concordant_pairs = 0
    histogram = sorted(collect_bounded(bins_df, "risks", RISK_HISTOGRAM_BINS + 1))
    for _, positives, negatives, risk_sum in histogram:
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives = total_positives + positives
        total_negatives = total_negatives + negatives
        total_risk = total_risk + risk_sum
    if not (row_count := total_positives + total_negatives):
        return RiskMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )
    return RiskMetrics(
        row_count, auc, total_risk / row_count, total_positives / row_count
    )
