"""Regression of complaints on temperature, rain and weekends, per municipality and pooled."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    isnotnull,
    lit,
    ln,
    log1p,
    when,
)

from kerbside.analytics.weather_effects import RAIN, TEMPERATURE, municipal_daily_series
from kerbside.functions.statistics import has_variance
from kerbside.operators.relational import create_literal_df
from kerbside.schemas import MUNICIPALITY
from kerbside.storage.scratch import materialize

WEEKEND = "is_fim_de_semana"
OUTCOME = "complaints"
PREDICTORS = (TEMPERATURE, RAIN, WEEKEND)
VARIABLES = (*PREDICTORS, OUTCOME)

SLOPE_COLUMNS = ("per_degree", "per_mm", "weekend_effect")
MIN_DAYS = 30
# Predictors are collinear if the determinant of their correlation matrix is no more than this.
COLLINEARITY_THRESHOLD = 1e-12

RATE_TERMS = ("intercept", "temperature", "rain", "weekend")
MAX_ITERATIONS = 25
TOLERANCE = 1e-8


def fit_linear_models(daily_df: DataFrame) -> DataFrame:
    """Fit ordinary least squares per municipality, using days with both temperature and rain data.

    A single aggregation computes the means and covariances. Cramer's rule then solves the three
    normal equations as column expressions, so a municipality's rows are never collected.
    """
    # Null out incomplete days rather than filtering, so every municipality keeps its output row.
    has_weather = isnotnull(TEMPERATURE) & isnotnull(RAIN)
    masked_df = daily_df.withColumns(
        {name: when(has_weather, col(name)) for name in VARIABLES}
    )
    moments_df = masked_df.groupBy(MUNICIPALITY).agg(
        count(OUTCOME).alias("days_used"), *_moment_aggregates()
    )
    can_fit = (col("days_used") >= MIN_DAYS) & _has_unique_solution()
    determinant = when(can_fit, _determinant(PREDICTORS))
    slopes = {
        slope: _determinant(
            [OUTCOME if name == predictor else name for name in PREDICTORS]
        )
        / determinant
        for slope, predictor in zip(SLOPE_COLUMNS, PREDICTORS)
    }
    terms = [(col(slope), name) for slope, name in zip(SLOPE_COLUMNS, PREDICTORS)]
    intercept = _mean(OUTCOME) - sum(slope * _mean(name) for slope, name in terms)
    explained_variance = sum(
        slope * _covariance(name, OUTCOME) for slope, name in terms
    )
    total_variance = when(_has_variance(OUTCOME), _covariance(OUTCOME, OUTCOME))
    return moments_df.withColumns(slopes).select(
        MUNICIPALITY,
        "days_used",
        intercept.alias("intercept"),
        *SLOPE_COLUMNS,
        (explained_variance / total_variance).alias("r_squared"),
    )


def fit_rate_model(daily_df: DataFrame) -> DataFrame:
    """Fit a pooled Poisson regression, using the log of each municipality's mean as the offset.

    Rain is transformed to ln(1 + mm). The coefficients are null if there is no unique, finite fit,
    either because the predictors are collinear or because a coefficient diverges.
    """
    baseline = avg(OUTCOME).over(Window.partitionBy(MUNICIPALITY))
    training_df = materialize(
        daily_df.filter(isnotnull(TEMPERATURE) & (col(RAIN) >= 0))
        .withColumns({RAIN: log1p(RAIN), "usual": baseline})
        .filter(col("usual") > 0)
        .select(*PREDICTORS, OUTCOME, ln("usual").alias("offset"))
    )
    moments_df = training_df.agg(
        count("*").alias("observations"), *_moment_aggregates()
    )
    num_observations, can_fit = moments_df.select(
        "observations", _has_unique_solution()
    ).first()

    coefficients = [None] * len(RATE_TERMS)
    if can_fit:
        poisson = GeneralizedLinearRegression(
            family="poisson",
            labelCol=OUTCOME,
            offsetCol="offset",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        assembler = VectorAssembler(inputCols=list(PREDICTORS), outputCol="features")
        model = poisson.fit(assembler.transform(training_df))
        if model.summary.numIterations < MAX_ITERATIONS:
            coefficients = [model.intercept, *map(float, model.coefficients)]

    terms_df = create_literal_df(
        daily_df.sparkSession,
        list(zip(RATE_TERMS, coefficients)),
        "term string, coefficient double",
    )
    return terms_df.withColumns(
        {
            "rate_ratio": exp("coefficient"),
            "observations": lit(num_observations).cast("bigint"),
        }
    )


def complaint_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate extra complaints per degree, per mm of rain and on weekends, by municipality."""
    return fit_linear_models(municipal_daily_series(spark, data_dir))


def complaint_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the complaint rate ratios for temperature, rain and weekends."""
    return fit_rate_model(municipal_daily_series(spark, data_dir))


def _moment_aggregates() -> list[Column]:
    return [
        *[avg(name).alias(f"mean_{name}") for name in VARIABLES],
        *[has_variance(col(name)).alias(f"varies_{name}") for name in VARIABLES],
        *[
            covar_pop(a, b).alias(f"covariance_{a}_{b}")
            for a, b in combinations_with_replacement(sorted(VARIABLES), 2)
        ],
    ]


def _mean(name: str) -> Column:
    return col(f"mean_{name}")


def _has_variance(name: str) -> Column:
    return col(f"varies_{name}")


def _covariance(a: str, b: str) -> Column:
    return col(f"covariance_{min(a, b)}_{max(a, b)}")


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 covariance matrix of the predictors against ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(row, column) for column in columns] for row in PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _has_unique_solution() -> Column:
    variance_product = math.prod(_covariance(name, name) for name in PREDICTORS)
    all_have_variance = (
        _has_variance(TEMPERATURE) & _has_variance(RAIN) & _has_variance(WEEKEND)
    )
    return all_have_variance & (
        _determinant(PREDICTORS) > COLLINEARITY_THRESHOLD * variance_product
    )
