"""Tests that check regressions against NumPy and predictive model accuracy on held-out days."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from kerbside import schemas
from kerbside.equivalent_sql import build_equivalent_sql
from kerbside.functions.dates import to_local_date
from kerbside.models import forecast, pest_risk, regression, segments
from kerbside.plans.silver import SilverViews
from kerbside.storage.tables import ParquetTables
from tests.builders import rows
from tests.comparison import run_sql

TEMPERATURE, RAIN, WEEKEND = regression.PREDICTORS


@pytest.fixture(scope="module")
def series(medium_dir) -> pd.DataFrame:
    return run_sql(
        build_equivalent_sql("municipal_daily_series"), medium_dir
    ).to_pandas()


def generate_synthetic_series(name: str, days: int = 60, **overrides) -> pd.DataFrame:
    rng = np.random.default_rng(3)
    return pd.DataFrame(
        {
            "concelho_norm": name,
            TEMPERATURE: rng.normal(20, 5, days),
            RAIN: rng.exponential(3, days),
            WEEKEND: (np.arange(days) % 7 > 4).astype(int),
            "complaints": rng.poisson(9, days),
        }
    ).assign(**overrides)


def build_silver_before(spark, tables_dir: str, cutoff_date: date) -> SilverViews:
    tables = {name: ParquetTables(spark, tables_dir)[name] for name in schemas.TABLES}
    incidents_df = tables["incidents"].filter(
        to_local_date(col("dt_registo")) < cutoff_date
    )
    return SilverViews({**tables, "incidents": incidents_df})


def test_linear_models_match_numpy_least_squares(spark, medium_dir, series):
    fits = regression.complaint_weather_regression(spark, medium_dir).collect()
    assert sorted(row.concelho_norm for row in fits) == sorted(
        series.concelho_norm.unique()
    )
    for name, days_used, *actual in fits:
        daily_pdf = series[series.concelho_norm == name].dropna(
            subset=[TEMPERATURE, RAIN]
        )
        expected = [None] * 5
        if len(daily_pdf) >= 30:
            design_matrix = np.column_stack(
                [np.ones(len(daily_pdf)), daily_pdf[[TEMPERATURE, RAIN, WEEKEND]]]
            )
            coefficients, [ss_residual], *_ = np.linalg.lstsq(
                design_matrix, daily_pdf.complaints
            )
            ss_total = daily_pdf.complaints.var(ddof=0) * len(daily_pdf)
            expected = [pytest.approx(value, rel=1e-7) for value in coefficients]
            expected.append(
                pytest.approx(1 - ss_residual / ss_total, rel=1e-7)
                if ss_total
                else None
            )
        assert (days_used, actual) == (len(daily_pdf), expected)


def test_linear_models_handle_degenerate_inputs(spark):
    cases = [
        generate_synthetic_series("short", days=29),
        generate_synthetic_series("dry", **{RAIN: 0.1}),
        generate_synthetic_series(
            "collinear", **{RAIN: lambda pdf: 0.3 * pdf[TEMPERATURE] - pdf[WEEKEND]}
        ),
        generate_synthetic_series("steady", complaints=4),
    ]
    fits = regression.fit_linear_models(
        spark.createDataFrame(pd.concat(cases))
    ).collect()
    results = {name: fit for name, _, *fit in fits}
    assert results.pop("steady") == pytest.approx([4, 0, 0, 0, None])
    assert results == dict.fromkeys(["short", "dry", "collinear"], [None] * 5)


def test_rate_model_solves_likelihood_equations(spark, medium_dir, series):
    daily_pdf = series[series[TEMPERATURE].notna() & (series[RAIN] >= 0)]
    daily_pdf = daily_pdf.assign(
        usual=daily_pdf.groupby("concelho_norm").complaints.transform("mean")
    )
    daily_pdf = daily_pdf[daily_pdf.usual > 0]
    design_matrix = np.column_stack(
        [
            np.ones(len(daily_pdf)),
            daily_pdf[TEMPERATURE],
            np.log1p(daily_pdf[RAIN]),
            daily_pdf[WEEKEND],
        ]
    )
    terms_pdf = regression.complaint_rate_model(spark, medium_dir).toPandas()
    fitted_counts = daily_pdf.usual * np.exp(design_matrix @ terms_pdf.coefficient)
    assert design_matrix.T @ fitted_counts == pytest.approx(
        design_matrix.T @ daily_pdf.complaints, rel=1e-9
    )
    assert list(terms_pdf.observations) == [len(daily_pdf)] * 4


@pytest.mark.parametrize(
    "columns",
    [
        {RAIN: 0.0},
        {"complaints": 0},
        {"complaints": lambda days: 5 * (1 - days[WEEKEND])},
    ],
    ids=["constant rain", "no complaints", "none on weekends"],
)
def test_rate_model_returns_nulls_without_finite_fit(spark, columns):
    terms_df = regression.fit_rate_model(
        spark.createDataFrame(generate_synthetic_series("one", **columns))
    )
    assert rows(terms_df, "coefficient", "rate_ratio") == {(None, None): 4}


def test_forecast_beats_previous_month_baseline_without_leakage(
    spark, medium_dir, series, warehouse
):
    forecast_df = forecast.complaint_forecast(spark, medium_dir)
    forecast_pdf = forecast_df.toPandas()
    november_pdf = series[
        series.data_referencia.between(date(2025, 11, 1), date(2025, 11, 30))
    ]
    baseline = forecast_pdf.concelho_norm.map(
        november_pdf.groupby("concelho_norm").complaints.mean()
    )
    assert len(forecast_pdf) == 30 * series.concelho_norm.nunique()
    assert (
        np.isfinite(forecast_pdf.predicted).all()
        and (forecast_pdf.predicted >= 0).all()
    )
    assert (forecast_pdf.predicted - forecast_pdf.actual).abs().mean() < (
        baseline - forecast_pdf.actual
    ).abs().mean()

    silver_before_december = build_silver_before(spark, medium_dir, date(2025, 12, 1))
    history_only_df = forecast.backtest(silver_before_december, warehouse)
    assert rows(history_only_df.drop("actual")) == rows(forecast_df.drop("actual"))


def test_pest_risk_meets_auc_threshold_without_leakage(spark, medium_dir, warehouse):
    scores_df = pest_risk.pest_risk_scores(spark, medium_dir)
    scores_pdf = scores_df.toPandas()
    positive_scores, negative_scores = (
        scores_pdf.risk[scores_pdf.had_pests == label].to_numpy() for label in (1, 0)
    )
    assert scores_pdf.risk.between(0, 1).all()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.68

    cutoff_date = date(2025, 12, 10)
    history_only_df = pest_risk.backtest(
        build_silver_before(spark, medium_dir, cutoff_date), warehouse
    )
    through_cutoff_dfs = [
        df.filter(col("data_referencia") <= cutoff_date)
        for df in (history_only_df, scores_df)
    ]
    assert rows(through_cutoff_dfs[0].drop("had_pests")) == rows(
        through_cutoff_dfs[1].drop("had_pests")
    )


def test_models_predict_zero_without_complaints(spark, small_dir, warehouse):
    silver_without_complaints = build_silver_before(spark, small_dir, date(1900, 1, 1))
    assert set(
        rows(forecast.backtest(silver_without_complaints, warehouse), "predicted")
    ) == {(0.0,)}
    assert set(
        rows(pest_risk.backtest(silver_without_complaints, warehouse), "risk")
    ) == {(0.0,)}


def test_segments_are_compact_converged_and_deterministic(spark, medium_dir):
    segments_df = segments.parish_segments(spark, medium_dir)
    segments_pdf = segments_df.toPandas()
    features = np.column_stack(
        [
            np.log(segments_pdf.complaints),
            segments_pdf.share_recolha,
            segments_pdf.share_pragas,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == {1, 2, 3, 4}
    centroids = np.array(
        [
            features[segments_pdf.segment == segment].mean(axis=0)
            for segment in (1, 2, 3, 4)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(squared_distances.argmin(axis=1) + 1) == list(segments_pdf.segment)
    assert squared_distances.min(axis=1).sum() <= 0.65 * (features**2).sum()
    assert rows(
        segments.segment_profiles(segments_df.drop("segment").repartition(5))
    ) == rows(segments_df)


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_segment_count_is_capped_by_distinct_profiles(spark, distinct):
    volumes = [30] * 50 + [31, 32, 10_000, 10_001][: distinct - 1]
    profiles_df = spark.createDataFrame(
        [(volume, 0.5, 0.0) for volume in volumes], segments.PROFILE_FEATURES
    )
    actual = rows(segments.segment_profiles(profiles_df), "segment")
    assert sorted(actual) == [(segment,) for segment in range(1, min(distinct, 4) + 1)]
