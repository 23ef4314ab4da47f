"""Estimate the separate effects of collision kind, lighting and weather on injuries per record.

Iterative proportional fitting rescales one column's factors at a time until expected injuries match
observed injuries at every level. This is the maximum-likelihood fit of a multiplicative Poisson
model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide

from tierflow.errors import ConvergenceError
from tierflow.functions.parsing import normalize_text
from tierflow.functions.record_fields import total_injuries
from tierflow.runtime.scratch import materialize, release

FACTOR_COLUMNS = {
    "collision_kind": "kind_factor",
    "lighting": "lighting_factor",
    "weather": "weather_factor",
}
# A level has converged when its residual is within either tolerance.
RELATIVE_TOLERANCE = 0.0005
ABSOLUTE_TOLERANCE = 0.005
ITERATIONS_PER_CHECK = 3
MAX_CONVERGENCE_CHECKS = 500


def fit_rate_factors(landed: DataFrame) -> DataFrame:
    """Fit the rate factors and return one row per combination of conditions.

    Each row has the record count, observed injuries, the three factors and expected injuries. The
    input is scanned once; all iterations run on the aggregated combinations.
    """
    conditions = (
        coalesce(normalize_text(name), lit("UNKNOWN")).alias(name)
        for name in FACTOR_COLUMNS
    )
    cells_df = (
        landed.filter(total_injuries() >= 0)
        .groupBy(*conditions)
        .agg(
            count("*").alias("crash_records"), F.sum(total_injuries()).alias("injuries")
        )
        .withColumns(dict.fromkeys(FACTOR_COLUMNS.values(), lit(1.0)))
    )
    previous_dfs: list[DataFrame] = []
    for _ in range(MAX_CONVERGENCE_CHECKS):
        for condition_col in list(FACTOR_COLUMNS) * ITERATIONS_PER_CHECK:
            cells_df = _rescale_factor(cells_df, condition_col)
        cells_df = materialize(cells_df)
        release(*previous_dfs)
        previous_dfs = [cells_df]
        if _find_unconverged_levels(cells_df).isEmpty():
            return cells_df.withColumn("expected_injuries", _expected_injuries())
    raise ConvergenceError(
        f"The factors still don't fit after {MAX_CONVERGENCE_CHECKS * ITERATIONS_PER_CHECK:,} sweeps"
    )


def _expected_injuries() -> Column:
    kind, lighting, weather = map(col, FACTOR_COLUMNS.values())
    return col("crash_records") * kind * lighting * weather


def _rescale_factor(cells_df: DataFrame, condition_col: str) -> DataFrame:
    level_window = Window.partitionBy(condition_col)
    ratio = try_divide(
        F.sum("injuries").over(level_window),
        F.sum(_expected_injuries()).over(level_window),
    )
    factor_col = FACTOR_COLUMNS[condition_col]
    return cells_df.withColumn(factor_col, col(factor_col) * coalesce(ratio, lit(1.0)))


def _find_unconverged_levels(cells_df: DataFrame) -> DataFrame:
    tolerance = greatest(
        F.sum("injuries") * RELATIVE_TOLERANCE, lit(ABSOLUTE_TOLERANCE)
    )
    return (
        cells_df.withColumn("excess", _expected_injuries() - col("injuries"))
        .unpivot(["injuries", "excess"], list(FACTOR_COLUMNS), "condition", "value")
        .groupBy("condition", "value")
        .agg((F.abs(F.sum("excess")) > tolerance).alias("is_off"))
        .filter("is_off")
    )
