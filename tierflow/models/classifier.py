"""Logistic regression on categorical features, trained on aggregated, count-weighted examples."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, count, lit

from tierflow.functions.basics import total
from tierflow.runtime.frames import create_small_df
from tierflow.runtime.scratch import materialize_with_metrics

FEATURES_COL = "feature_values"
# Ridge penalty strength as an equivalent number of records; its effect shrinks as the data grows.
PRIOR_RECORDS = 2.0


def build_feature_values(features: Mapping[str, Column]) -> Column:
    """Encode features as an array of `name=value` tokens. Null is treated as its own category."""
    tokens = (
        concat_ws("=", lit(name), features[name].cast("string")) for name in features
    )
    return array(*tokens).alias(FEATURES_COL)


def train(examples_df: DataFrame, classes: int) -> PipelineModel:
    """Fit a model to rows with `feature_values` and a `label` from 0 to `classes` - 1.

    The input is scanned once to count identical examples; the optimizer iterates over the counts.
    """
    counts_df, metrics = materialize_with_metrics(
        examples_df.groupBy(FEATURES_COL, "label").agg(
            count("*").cast("double").alias("weight")
        ),
        records=total("weight"),
    )
    # A small pseudocount per class keeps the model defined when a class has no training examples.
    prior = [(["prior"], label, 0.1) for label in range(classes)]
    prior = create_small_df(
        examples_df.sparkSession, prior, "f array<string>, label int, weight double"
    )
    # Spark's default vocabulary size would drop the rarest values.
    encoder = CountVectorizer(
        inputCol=FEATURES_COL, outputCol="features", vocabSize=2**31 - 1
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_RECORDS / max(metrics["records"], 1),
        standardization=False,
        tol=1e-4,
    )
    model = Pipeline(stages=[encoder, regression]).fit(counts_df.union(prior))
    # The training summary references the SparkSession, which can't be serialized for scoring tasks.
    model.stages[-1]._java_obj.setSummary(
        examples_df.sparkSession._jvm.scala.Option.empty()
    )
    return model


def with_probabilities(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace `feature_values` with per-class `probabilities`. Unseen values are ignored."""
    passthrough_cols = df.drop(FEATURES_COL).columns
    probabilities = vector_to_array("probability").alias("probabilities")
    return model.transform(df).select(*passthrough_cols, probabilities)
