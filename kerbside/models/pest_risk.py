"""Predict each parish's daily pest report probability from prior complaints, weekday and weather."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, ln

from kerbside.analytics.weather_effects import RAIN, TEMPERATURE
from kerbside.models.features import (
    DECIMALS,
    HOLDOUT_PERIOD,
    build_day_features,
    get_lookback_period,
)
from kerbside.operators.relational import fill_nulls_with_zero
from kerbside.operators.spine import Period, build_date_spine
from kerbside.plans import gold, silver
from kerbside.plans.silver import SilverViews
from kerbside.schemas import DAY, MUNICIPALITY, PARISH
from kerbside.storage.publishing import publish
from kerbside.storage.scratch import materialize
from kerbside.storage.warehouse import Warehouse

MODEL_TABLE = "pest_risk_model"

TRAINING_DAYS = 84
LONG_MEMORY_DAYS, SHORT_MEMORY_DAYS = 56, 7
L2_PENALTY = 1e-3


def build_parish_day_features(views: SilverViews, period: Period) -> DataFrame:
    """Build the ``had_pests`` label and ``features`` vector for each parish key and day.

    Features exclude same-day complaints to avoid label leakage.
    """
    extended_period = Period(
        get_lookback_period(period, LONG_MEMORY_DAYS).start, period.end
    )
    weather = (
        gold.aggregate_daily_weather(views.weather)
        .filter(period.holds(col(DAY)))
        .join(silver.get_municipality_parish_pairs(views.geography), MUNICIPALITY)
        .groupBy(DAY, PARISH)
        .agg(*[avg(name).alias(name) for name in (TEMPERATURE, RAIN)])
    )
    counts = gold.aggregate_daily_incidents(views.incidents).withColumnRenamed(
        "data_ref", DAY
    )
    daily_df = (
        build_date_spine(silver.get_parish_keys(views.geography), extended_period, DAY)
        .join(counts.filter(extended_period.holds(col(DAY))), [DAY, PARISH], "left")
        .join(weather, [DAY, PARISH], "left")
    )
    pests_col = "total_queixas_pragas"
    complaints_col = "total_queixas"

    def log_rolling_sum(count_col: str, lookback_days: int) -> Column:
        trailing_window = (
            Window.partitionBy(PARISH).orderBy(DAY).rowsBetween(-lookback_days, -1)
        )
        return ln(F.sum(count_col).over(trailing_window) + 0.5)

    rolling_features = [
        log_rolling_sum(pests_col, LONG_MEMORY_DAYS),
        log_rolling_sum(pests_col, SHORT_MEMORY_DAYS),
        log_rolling_sum(complaints_col, LONG_MEMORY_DAYS),
    ]
    had_pests = (col(pests_col) > 0).cast("int").alias("had_pests")
    return (
        fill_nulls_with_zero(daily_df, [pests_col, complaints_col])
        .select(
            PARISH,
            DAY,
            had_pests,
            array(*rolling_features, *build_day_features()).alias("features"),
        )
        .filter(period.holds(col(DAY)))
        .withColumn("features", array_to_vector(col("features")))
    )


def train_pest_model(features_df: DataFrame, warehouse: Warehouse) -> None:
    """Fit a logistic regression on the output of :func:`build_parish_day_features` and save it."""
    model = LogisticRegression(labelCol="had_pests", regParam=L2_PENALTY).fit(
        features_df
    )
    publish(warehouse.spark, warehouse.path(MODEL_TABLE), model.save)


def score(features_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Score the output of :func:`build_parish_day_features` with the saved model.

    The ``features`` column is replaced by ``risk``.
    """
    scored = LogisticRegressionModel.load(warehouse.path(MODEL_TABLE)).transform(
        features_df
    )
    risk = F.round(vector_to_array(col("probability"))[1], DECIMALS)
    return scored.select(*features_df.drop("features").columns, risk.alias("risk"))


def backtest(
    views: SilverViews,
    warehouse: Warehouse,
    holdout: Period = HOLDOUT_PERIOD,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Train on the days before the holdout period, then score each parish on each holdout day.

    ``training_days`` limits the number of labelled training rows per parish.
    """
    train_period = get_lookback_period(holdout, training_days)
    features_df = materialize(
        build_parish_day_features(views, Period(train_period.start, holdout.end))
    )
    features_df = features_df.withColumnRenamed(PARISH, "freguesia_norm")
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("risk", lit(0.0))
    train_pest_model(features_df.filter(train_period.holds(col(DAY))), warehouse)
    return score(features_df.filter(holdout.holds(col(DAY))), warehouse)


def pest_risk_scores(
    spark: SparkSession, data_dir: str, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Return each parish's daily pest report risk in the December holdout, to plan inspections.

    The classifier is trained on the last ``training_days`` before December.
    """
    return backtest(
        SilverViews.over(spark, data_dir),
        Warehouse.scratch(spark),
        HOLDOUT_PERIOD,
        training_days,
    )
