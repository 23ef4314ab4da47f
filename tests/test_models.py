"""Tests that evaluate models on holdout data or check the invariants of their fit."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import create_df, record
from tests.comparing import assert_matches_sql
from tierflow.equivalent_sql import with_shared_views
from tierflow.errors import ConvergenceError
from tierflow.geo.zones import divide_into_zones
from tierflow.models import classifier, injury_risk, queries
from tierflow.models.forecast import forecast_year
from tierflow.models.rate_factors import FACTOR_COLUMNS
from tierflow.operators.placing import filter_valid_coordinates
from tierflow.sources.archive import Archive
from tierflow.spec import REGION


@pytest.fixture(params=["awkward", "sf0.01"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def test_injury_risk_on_holdout_data(spark, data_root):
    scored_df = queries.injury_risk_model(spark, str(data_root / "sf0.01"))
    scored_pdf = scored_df.toPandas()
    labelled_pdf = scored_pdf.dropna(subset="injured")
    is_injured = labelled_pdf.injured.astype(bool)
    auc = (labelled_pdf.risk.rank()[is_injured].mean() - (is_injured.sum() + 1) / 2) / (
        ~is_injured
    ).sum()

    assert (
        scored_pdf.risk.between(0, 1).all()
        and scored_pdf.crash_timestamp.dt.year.min() == 2024
    )
    assert auc >= 0.72
    assert labelled_pdf.risk.mean() == pytest.approx(is_injured.mean(), abs=0.04)
    assert injury_risk.evaluate_risk_scores(scored_df).area_under_roc == pytest.approx(
        auc, abs=0.001
    )


def test_risk_model_with_empty_training_set_scores_every_record(
    spark, awkward_dir, tmp_path
):
    bronze_df = Archive(spark, awkward_dir).bronze()
    model_path = str(tmp_path / "model")
    injury_risk.train_risk_model(bronze_df.limit(0), model_path)
    risks = [
        row.risk for row in injury_risk.score_risk(bronze_df, model_path).collect()
    ]
    assert risks == [pytest.approx(0.5)] * bronze_df.count()


def test_classifier_learns_strong_predictors_despite_many_noise_features(spark):
    signal_df = spark.range(20_000).selectExpr(
        "array(string(id % 2)) AS f", "int(id % 2) AS label"
    )
    noise_df = spark.range(6_000).selectExpr(
        "array('junk' || id DIV 2) AS f", "int(id % 2) AS label"
    )
    model = classifier.train(
        signal_df.union(noise_df).toDF(classifier.FEATURES_COL, "label"), classes=2
    )
    scored_df = classifier.with_probabilities(
        signal_df.toDF(classifier.FEATURES_COL, "label"), model
    )
    assert scored_df.selectExpr("min(probabilities[label])").first()[0] > 0.99


def test_report_type_imputation_on_holdout_data(spark, data_dir, awkward_dir):
    predictions_pdf = queries.report_type_imputation(spark, data_dir).toPandas()
    labelled_pdf = predictions_pdf[predictions_pdf.report_type.fillna("") != ""]
    assert (
        len(labelled_pdf) < len(predictions_pdf)
        and labelled_pdf.crash_timestamp.dt.year.min() == 2024
    )
    assert predictions_pdf.predicted.isin(["SCENE", "DESK", "ONLINE"]).all()
    assert predictions_pdf.confidence.between(1 / 3, 1).all()
    assert (
        data_dir == awkward_dir
        or (labelled_pdf.predicted == labelled_pdf.report_type).mean() >= 0.75
    )


def test_rate_factors_reproduce_marginal_injury_totals(spark, data_dir):
    cells_pdf = queries.injury_rate_factors(spark, data_dir).toPandas()
    product = cells_pdf[["crash_records", *FACTOR_COLUMNS.values()]].prod(axis=1)
    assert list(cells_pdf.expected_injuries) == pytest.approx(list(product))
    for condition_col, factor_col in FACTOR_COLUMNS.items():
        grouped = cells_pdf.groupby(condition_col)
        assert (grouped[factor_col].nunique() == 1).all() and (
            cells_pdf[factor_col] >= 0
        ).all()
        observed_totals = pytest.approx(
            list(grouped.injuries.sum()), rel=0.001, abs=0.01
        )
        assert list(grouped.expected_injuries.sum()) == observed_totals


def test_forecast_beats_baseline_without_data_leakage(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    sort_cols = ["region", "crash_date"]
    forecast_pdf = (
        queries.daily_count_forecast(spark, data_dir).orderBy(sort_cols).toPandas()
    )
    assert (forecast_pdf.groupby("region").size() == 366).all() and (
        forecast_pdf.forecast >= 0
    ).all()
    baseline_error = ((forecast_pdf.baseline - forecast_pdf.actual) ** 2).sum()
    assert (
        (forecast_pdf.forecast - forecast_pdf.actual) ** 2
    ).sum() <= 0.99 * baseline_error

    train_df = Archive(spark, data_dir).bronze().where(col("crash_date") < "2024")
    train_only_pdf = forecast_year(train_df, 2024).orderBy(sort_cols).toPandas()
    assert (
        np.allclose(train_only_pdf.forecast, forecast_pdf.forecast, rtol=1e-9)
        and train_only_pdf.actual.sum() == 0
    )


def test_forecast_is_robust_to_duplicate_load_and_outlier_date(spark):
    days = [date(2024, 1, 1) - timedelta(days_ago) for days_ago in range(1, 800)] * 4
    days += [date(2023, 6, 1)] * 2000 + [date.min]
    bronze_df = create_df(
        spark, [record("a", day.isoformat(), **{REGION: "1"}) for day in days]
    )
    forecast = forecast_year(bronze_df, 2024).toPandas().forecast
    assert list(forecast) == pytest.approx([4] * 366, abs=0.2)


def test_forecast_uses_full_history_and_does_not_overfit_short_history(spark):
    def run_forecast(num_days: int, daily_count_expr: str):
        bronze_df = spark.range(1, num_days + 1).selectExpr(
            "string(DATE '2024-01-01' - int(id)) || 'T08:00:00.000' AS crash_date",
            f"explode(array_repeat('1', {daily_count_expr})) AS {REGION}",
        )
        return forecast_year(bronze_df, 2024).toPandas().forecast

    assert run_forecast(2_922, "if(id > 1461, 16, 4)").mean() < 3
    assert run_forecast(3, "int(12 - 2 * id)").between(7, 9).all()


def test_zone_clustering_raises_when_not_converged(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("tierflow.geo.zones.MAX_PASSES", 0)
    with pytest.raises(ConvergenceError):
        divide_into_zones(Archive(spark, awkward_dir).bronze())


def test_forecast_actuals_and_baseline_match_sql(spark, awkward_dir):
    forecast_df = queries.daily_count_forecast(spark, awkward_dir)
    reference_sql = """
        WITH used AS (FROM curated WHERE region IS NOT NULL),
             before AS (FROM used WHERE year(day) < 2024)
        SELECT r.region, d::DATE AS crash_date,
               (SELECT count(*) FROM used u WHERE u.region = r.region AND day = d) AS actual,
               baseline
        FROM (SELECT region,
                     count(*) / (SELECT DATE '2024-01-01' - min(day) FROM before) AS baseline,
                     unnest(range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS d
              FROM before GROUP BY region) r"""
    assert_matches_sql(
        forecast_df.drop("forecast"), with_shared_views(reference_sql), awkward_dir
    )
    assert np.isfinite(forecast_df.toPandas().forecast).all()


def test_zones_are_compact_and_centred_on_their_points(spark, data_dir):
    bronze_df = Archive(spark, data_dir).bronze()
    zones_pdf = divide_into_zones(bronze_df).toPandas()
    points = (
        filter_valid_coordinates(bronze_df)
        .select("longitude", "latitude")
        .toPandas()
        .to_numpy()
    )
    km_per_degree = 111.195 * np.array([np.cos(np.radians(points[:, 1].mean())), 1])
    points = points * km_per_degree
    centroids = zones_pdf[["longitude", "latitude"]].to_numpy() * km_per_degree
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    assert list(zones_pdf.sort_values(["longitude", "latitude"]).zone) == list(
        range(1, 13)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 5
    )
    for i, zone in zones_pdf.iterrows():
        in_zone = squared_distances.argmin(axis=1) == i
        assert zone.crash_records == in_zone.sum()
        assert zone.rms_km == pytest.approx(
            np.sqrt(squared_distances[in_zone, i].mean()), abs=1e-6
        )
        assert np.linalg.norm(points[in_zone].mean(axis=0) - centroids[i]) <= 0.05


def test_small_input_gets_one_zone_per_distinct_position(spark):
    positions = [("2", "1"), ("2", "1.0"), ("3", "-1"), ("0", "0"), ("91", "1")]
    df = create_df(
        spark, [{"latitude": lat, "longitude": lon} for lat, lon in positions]
    )
    assert divide_into_zones(df).collect() == [(1, 3, -1, 1, 0), (2, 2, 1, 2, 0)]
