"""Forecast a year of daily record counts per region, alongside the actual counts.

Daily counts for a single region are too sparse to model, so trend, seasonality and day-of-week
effects are fitted to citywide totals, and the forecast is allocated to regions by historical share.
The same model handles any length of history: a ridge penalty prevents overfitting on short ones,
and Huber loss limits the influence of outliers such as storms or duplicate loads.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    cos,
    count,
    date_diff,
    dayofweek,
    exp,
    explode,
    greatest,
    lead,
    lit,
    make_date,
    sequence,
    sin,
    sqrt,
    when,
)

from tierflow.functions.basics import zero_if_null
from tierflow.functions.record_fields import region
from tierflow.operators.joins import lookup_join
from tierflow.operators.placing import filter_valid_dates
from tierflow.runtime.scratch import materialize, materialize_with_metrics

DAYS_PER_YEAR = 365.25
SEASON_HARMONICS = 2
# Ridge penalty strength as an equivalent number of days; its effect shrinks as the history grows.
PRIOR_DAYS = 5.0
# Residual, in Poisson standard deviations, at which the loss switches from quadratic to linear.
HUBER_DEVIATIONS = 2.5
IRLS_ITERATIONS = 4


def forecast_year(landed: DataFrame, year: int) -> DataFrame:
    """Return `actual`, `baseline` and `forecast` per day of `year` for each region seen before it.

    The training period runs from the earliest record up to, but excluding, the start of the year.
    The baseline is the region's daily mean over that period.
    """
    year_start = make_date(lit(year), lit(1), lit(1))
    crash_date = col("crash_date")
    age_days = date_diff(year_start, crash_date)
    daily_df = materialize(
        filter_valid_dates(landed.filter(region().isNotNull()))
        .groupBy(region().alias("region"), crash_date)
        .agg(count("*").alias("actual"))
    )
    citywide_df, history_metrics = materialize_with_metrics(
        daily_df.filter(age_days > 0)
        .groupBy(crash_date)
        .agg(F.sum("actual").alias("records")),
        days=F.max(age_days),
        median=zero_if_null(F.median("records")),
    )
    prediction = _fit_citywide_model(
        _fill_missing_days(citywide_df, year_start),
        _calendar_terms(year_start),
        history_metrics["median"],
    )
    regions_df, totals = materialize_with_metrics(
        lookup_join(daily_df, citywide_df, ["crash_date"], "inner")
        .groupBy("region")
        .agg(
            (F.sum("actual") / lit(history_metrics["days"])).alias("baseline"),
            F.sum(col("actual") * _huber_weight(prediction)).alias("usual"),
        ),
        usual=F.sum("usual"),
    )
    forecast_dates = sequence(year_start, add_months(year_start, 12) - 1)
    region_share = col("usual") / lit(totals["usual"])
    return (
        regions_df.withColumn("crash_date", explode(forecast_dates))
        .join(
            daily_df.filter(F.year(crash_date) == year),
            ["region", "crash_date"],
            "left",
        )
        .select(
            "region",
            crash_date,
            zero_if_null("actual").alias("actual"),
            "baseline",
            (greatest(prediction, lit(0.0)) * region_share).alias("forecast"),
        )
    )


def _fill_missing_days(citywide_df: DataFrame, year_start: Column) -> DataFrame:
    """Zero-fill `records` from the first observed date until `year_start`, and add a `weight`.

    The weight of filled days decays with the length of the gap, because a long gap, such as one
    after an outlying old date, more likely means the feed wasn't being collected.
    """
    observed_date = col("seen")
    # This unpartitioned window processes only one row per day.
    next_date = coalesce(
        lead(observed_date).over(Window.orderBy(observed_date)), year_start
    )
    spans_df = citywide_df.withColumnRenamed("crash_date", "seen").withColumn(
        "until", next_date - 1
    )
    is_observed = col("crash_date") == observed_date
    gap_weight = exp(date_diff(observed_date, "until") / DAYS_PER_YEAR)
    return spans_df.withColumn(
        "crash_date", explode(sequence(observed_date, "until"))
    ).select(
        "crash_date",
        when(is_observed, col("records")).otherwise(0).alias("records"),
        when(is_observed, 1.0).otherwise(gap_weight).alias("weight"),
    )


def _fit_citywide_model(
    daily_df: DataFrame, terms: list[Column], median: float
) -> Column:
    """Fit citywide daily counts and return an expression that predicts them from `crash_date`.

    Uses iteratively reweighted least squares (IRLS). Spark aggregates the normal equations, one per
    term. The first term is the intercept.
    """
    term_cols = [f"term_{i}" for i in range(len(terms))]
    daily_df = materialize(
        daily_df.withColumns(dict(zip(term_cols, terms, strict=True)))
    )
    pairs = combinations_with_replacement([*term_cols, "records"], 2)
    moment_exprs = [
        f"coalesce(sum(weight * {left} * {right}), 0)" for left, right in pairs
    ]
    penalty = np.diag([1e-9] + [PRIOR_DAYS] * (len(terms) - 1))
    coefficients = [median] + [0.0] * (len(terms) - 1)
    for _ in range(IRLS_ITERATIONS):
        robust_weight = _huber_weight(
            _linear_combination(list(map(col, term_cols)), coefficients)
        )
        moments = np.zeros((len(terms) + 1, len(terms) + 1))
        weighted_df = daily_df.withColumn("weight", col("weight") * robust_weight)
        moments[np.triu_indices_from(moments)] = weighted_df.selectExpr(
            *moment_exprs
        ).first()
        moments += np.triu(moments, 1).T
        coefficients = np.linalg.solve(
            moments[:-1, :-1] + penalty, moments[:-1, -1]
        ).tolist()
    return _linear_combination(terms, coefficients)


def _linear_combination(terms: list[Column], coefficients: list[float]) -> Column:
    return sum(
        (term * coef for term, coef in zip(terms, coefficients, strict=True)), lit(0.0)
    )


def _huber_weight(prediction: Column) -> Column:
    """Return the Huber weight: 1 for residuals within the threshold, decreasing beyond it."""
    threshold = HUBER_DEVIATIONS * sqrt(greatest(prediction, lit(1.0)))
    return threshold / greatest(threshold, F.abs(col("records") - prediction))


def _calendar_terms(year_start: Column) -> list[Column]:
    years = date_diff("crash_date", year_start) / DAYS_PER_YEAR
    weekday_terms = (
        (dayofweek("crash_date") == weekday).cast("double") for weekday in range(1, 8)
    )
    angles = (
        years * (math.tau * harmonic) for harmonic in range(1, SEASON_HARMONICS + 1)
    )
    fourier_terms = (trig_fn(angle) for angle in angles for trig_fn in (sin, cos))
    return [lit(1.0), years, *weekday_terms, *fourier_terms]
