"""Forecast daily complaints as a per-municipality level times a weekday and weather factor."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    least,
    lit,
    ln,
    month,
    year,
)

from kerbside.analytics.weather_effects import build_daily_series
from kerbside.models.features import DECIMALS, HOLDOUT_PERIOD, build_day_features
from kerbside.operators.spine import Period
from kerbside.plans.gold import REPORTING_PERIOD
from kerbside.plans.silver import SilverViews
from kerbside.schemas import DAY, MUNICIPALITY
from kerbside.storage.publishing import publish
from kerbside.storage.scratch import materialize
from kerbside.storage.warehouse import Warehouse

DAY_FACTORS_TABLE = "forecast_day_factors"
LEVELS_TABLE = "forecast_levels"

# Half-life of the exponential decay that weights days when estimating the level.
HALF_LIFE_DAYS = 60
# Spikes are capped at BURST_FACTOR times the mean daily count, plus BURST_ALLOWANCE complaints.
BURST_FACTOR, BURST_ALLOWANCE = 2, 5
L2_PENALTY = 1e-4


def train_forecast(history: DataFrame, warehouse: Warehouse) -> None:
    """Fit the model on the given rows of the daily series and save it.

    The day factors come from one Poisson regression on weekday and weather, shared by all
    municipalities. A municipality's level is its weighted sum of complaints divided by the weighted
    sum of the factors for the same days.

    Complaints are published per half-year, and some half-years have very low coverage. Each day is
    therefore compared with its own half-year's mean, and its weight in the level is proportional to
    that half-year's recorded volume.
    """
    history = history.withColumn("half", year(DAY) * 2 + (month(DAY) > 6).cast("int"))
    coverage = history.groupBy("half").agg(avg("complaints").alias("recorded"))
    municipality_window = Window.partitionBy(MUNICIPALITY)
    baseline = col("usual")
    complaints = col("complaints")
    train_df = materialize(
        history.join(coverage, "half")
        .withColumns(
            {
                "usual": avg(complaints).over(Window.partitionBy(MUNICIPALITY, "half")),
                "age": datediff(F.max(DAY).over(municipality_window), DAY),
            }
        )
        .filter(col("recorded") > 0)
        .withColumn(
            "label", least(complaints, BURST_FACTOR * baseline + BURST_ALLOWANCE)
        )
    )
    if train_df.isEmpty():
        warehouse.replace(
            LEVELS_TABLE, train_df.select(MUNICIPALITY, baseline.alias("level"))
        )
        return

    poisson = GeneralizedLinearRegression(
        family="poisson",
        offsetCol="offset",
        predictionCol="factor",
        regParam=L2_PENALTY,
    )
    model = poisson.fit(
        _with_features(train_df.filter(baseline > 0)).withColumn("offset", ln(baseline))
    )
    publish(warehouse.spark, warehouse.path(DAY_FACTORS_TABLE), model.save)

    weight = col("recorded") * F.pow(0.5, col("age") / HALF_LIFE_DAYS)
    level = F.sum(weight * col("label")) / F.sum(weight * col("factor"))
    levels = (
        model.transform(_with_features(train_df))
        .groupBy(MUNICIPALITY)
        .agg(level.alias("level"))
    )
    warehouse.replace(LEVELS_TABLE, levels)


def predict(daily_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``predicted`` from the stored model. It is 0 where training saw no complaints."""
    levels = warehouse.read(LEVELS_TABLE)
    if levels.isEmpty():
        return daily_df.withColumn("predicted", lit(0.0))
    model = GeneralizedLinearRegressionModel.load(warehouse.path(DAY_FACTORS_TABLE))
    predicted = F.round(coalesce("level", lit(0.0)) * col("factor"), DECIMALS)
    scored = model.transform(_with_features(daily_df)).join(
        levels, MUNICIPALITY, "left"
    )
    return scored.select(*daily_df.columns, predicted.alias("predicted"))


def backtest(
    views: SilverViews, warehouse: Warehouse, holdout: Period = HOLDOUT_PERIOD
) -> DataFrame:
    """Train on all days before the holdout period and return its actual and predicted counts."""
    train_period = Period(REPORTING_PERIOD.start, holdout.start)
    series = materialize(
        build_daily_series(views, Period(train_period.start, holdout.end))
    )
    train_forecast(series.filter(train_period.holds(col(DAY))), warehouse)
    forecast = predict(series.filter(holdout.holds(col(DAY))), warehouse)
    return forecast.select(
        MUNICIPALITY, DAY, col("complaints").alias("actual"), "predicted"
    )


def complaint_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's predicted and actual daily complaints for the December holdout."""
    return backtest(SilverViews.over(spark, data_dir), Warehouse.scratch(spark))


def _with_features(daily_df: DataFrame) -> DataFrame:
    features = array_to_vector(array(*build_day_features()))
    return daily_df.withColumns({"features": features, "offset": lit(0.0)})
