"""Impute missing report types so that those records can be assigned to a group in gold."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    element_at,
    floor,
    lit,
    log2,
    signum,
    when,
)

from tierflow.functions.parsing import normalize_text
from tierflow.functions.record_fields import (
    crash_time,
    notification_delay_millis,
    total_injuries,
)
from tierflow.models.classifier import build_feature_values, train, with_probabilities
from tierflow.spec import RECORD_ID
from tierflow.times import MILLIS_PER_MINUTE

REPORT_TYPES = ("SCENE", "DESK", "ONLINE")


def is_labelled() -> Column:
    """Return whether the record's report type exactly matches one of the known types."""
    return col("report_type").isin(*REPORT_TYPES)


def is_type_missing() -> Column:
    """Return whether the record's report type is null or empty."""
    return col("report_type").isNull() | (col("report_type") == "")


def _build_features() -> Column:
    delay_minutes = notification_delay_millis() / MILLIS_PER_MINUTE
    return build_feature_values(
        {
            # Log-scale buckets, two per doubling of the delay. Negative delays become null.
            "delay": floor(2 * log2(when(delay_minutes >= 0, delay_minutes + 1))),
            "hurt": signum(total_injuries()),
            **{
                name: normalize_text(name)
                for name in ("crash_type", "collision_kind", "hit_and_run")
            },
        }
    )


def train_type_model(landed: DataFrame) -> PipelineModel:
    """Train a report type classifier on the labelled raw records."""
    label = array_position(lit(list(REPORT_TYPES)), col("report_type")) - 1
    examples_df = landed.filter(is_labelled()).select(
        _build_features(), label.cast("int").alias("label")
    )
    return train(examples_df, classes=len(REPORT_TYPES))


def predict_types(landed: DataFrame, model: PipelineModel) -> DataFrame:
    """Return the most likely report type and its probability for each raw record."""
    features_df = landed.select(
        RECORD_ID,
        crash_time().alias("crash_timestamp"),
        "report_type",
        _build_features(),
    )
    confidence = array_max("probabilities")
    predicted_index = array_position("probabilities", confidence).cast("int")
    predicted = element_at(lit(list(REPORT_TYPES)), predicted_index)
    scored_df = with_probabilities(features_df, model)
    prediction_exprs = {"predicted": predicted, "confidence": confidence}
    return scored_df.withColumns(prediction_exprs).drop("probabilities")


def compute_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the prediction accuracy on labelled records, or None if there are none."""
    is_correct = (col("predicted") == col("report_type")).cast("int")
    return predictions_df.filter(is_labelled()).agg(avg(is_correct)).first()[0]
