"""Effects of weather on complaint volume, based on a daily time series per municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from kerbside.functions.dates import is_weekend
from kerbside.functions.numbers import ratio
from kerbside.functions.statistics import pearson
from kerbside.operators.ranking import assign_run_ids
from kerbside.operators.relational import (
    count_by,
    add_pushdown_barrier,
    sum_by,
    fill_nulls_with_zero,
)
from kerbside.operators.spine import Period, build_date_spine
from kerbside.plans import gold, silver
from kerbside.plans.gold import REPORTING_PERIOD
from kerbside.plans.silver import SilverViews
from kerbside.schemas import DAY, MUNICIPALITY, PARISH
from kerbside.storage.scratch import materialize

TEMPERATURE = "temp_media"
RAIN = "precipitacao_total_mm"

HEAVY_RAIN_MM = 10
HOT_DAY_CELSIUS = 32
MIN_HEAT_WAVE_DAYS = 3
MAX_LAG_DAYS = 3


def build_daily_series(
    views: SilverViews, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Build one row per municipality and day, with zero-filled complaint counts and weather.

    Unlike the fact table, this does not double-count complaints for a parish that is listed twice.
    """
    complaints = (
        gold.aggregate_daily_incidents(views.incidents)
        .filter(period.holds(col("data_ref")))
        .join(silver.get_municipality_parish_pairs(views.geography), PARISH)
        .groupBy(col("data_ref").alias(DAY), MUNICIPALITY)
        .agg(
            F.sum("total_queixas").alias("complaints"),
            F.sum("total_queixas_pragas").alias("pest_complaints"),
        )
    )
    count_columns = ["complaints", "pest_complaints"]
    spine = build_date_spine(silver.get_municipality_keys(views.geography), period, DAY)
    spine = fill_nulls_with_zero(
        spine.join(complaints, [DAY, MUNICIPALITY], "left"), count_columns
    )
    weekend_flag = is_weekend(DAY).alias("is_fim_de_semana")
    return spine.join(
        gold.aggregate_daily_weather(views.weather), [DAY, MUNICIPALITY], "left"
    ).select(
        MUNICIPALITY, DAY, weekend_flag, *count_columns, TEMPERATURE, "temp_max", RAIN
    )


def compute_rain_effects(
    views: SilverViews, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare each complaint type's rate on heavy-rain municipality-days with all other days."""
    is_wet = (F.round(RAIN, 1) >= HEAVY_RAIN_MM).cast("bigint")
    rain_flags = materialize(
        gold.aggregate_daily_weather(views.weather)
        .filter(period.holds(col(DAY)) & isnotnull(RAIN))
        .join(silver.get_municipality_keys(views.geography), MUNICIPALITY)
        .select(MUNICIPALITY, DAY, is_wet.alias("wet"), (1 - is_wet).alias("other"))
    )
    # Weight each (parish key, day) so its complaints count as wet or other once per municipality.
    parish_flags = rain_flags.join(
        silver.get_municipality_parish_pairs(views.geography), MUNICIPALITY
    )
    weights = sum_by(parish_flags, [PARISH, DAY], ["wet", "other"])
    complaints = add_pushdown_barrier(
        views.incidents.select(PARISH, gold.filing_date().alias(DAY), "tipo")
    )

    day_types = ("wet", "other")
    complaint_counts = [
        F.sum(col(day_type) * col("filed")).alias(f"{day_type}_complaints")
        for day_type in day_types
    ]
    day_counts = {
        f"{day_type}_days": rain_flags.select(F.sum(day_type)).scalar()
        for day_type in day_types
    }
    rates = [
        ratio(col(f"{day_type}_complaints"), col(f"{day_type}_days"))
        for day_type in day_types
    ]
    return (
        count_by(complaints, complaints.columns, "filed")
        .join(weights, [PARISH, DAY])
        .groupBy("tipo")
        .agg(*complaint_counts)
        .withColumns(day_counts)
        .withColumn("lift", ratio(*rates))
    )


def find_heat_waves(series: DataFrame) -> DataFrame:
    """Find runs of three or more hot days and compare their complaint rate with all other days."""
    days_with_temp = series.dropna(subset="temp_max")
    runs = assign_run_ids(
        days_with_temp.withColumn("is_hot", col("temp_max") >= HOT_DAY_CELSIUS),
        [MUNICIPALITY],
        DAY,
        lambda previous: (previous("is_hot") == col("is_hot"))
        & (datediff(DAY, previous(DAY)) == 1),
    )
    run_length = col("wave_days")
    complaints = col("complaints")
    is_heat_wave = col("is_hot") & (run_length >= MIN_HEAT_WAVE_DAYS)
    window = Window.partitionBy(MUNICIPALITY)
    baseline_rate = ratio(
        *[
            F.sum(when(~is_heat_wave, total)).over(window)
            for total in (complaints, run_length)
        ]
    )
    return (
        runs.groupBy(MUNICIPALITY, "run_no", "is_hot")
        .agg(
            F.min(DAY).alias("first_day"),
            count("*").cast("int").alias("wave_days"),
            F.max("temp_max").alias("peak_temp"),
            F.sum("complaints").alias("complaints"),
            F.sum("pest_complaints").alias("pest_complaints"),
        )
        .withColumn("usual_per_day", baseline_rate)
        .filter(is_heat_wave)
        .withColumn("lift", ratio(complaints / run_length, col("usual_per_day")))
        .drop("run_no", "is_hot")
    )


def compute_lagged_correlations(series: DataFrame) -> DataFrame:
    """Correlate complaints with lagged weather per municipality, measure and lag."""
    window = Window.partitionBy(MUNICIPALITY).orderBy(DAY)
    lagged = [
        struct(
            lit(measure).alias("measure"),
            lit(lag).alias("lag_days"),
            F.lag(measure, lag).over(window).alias("value"),
        )
        for measure in (TEMPERATURE, RAIN)
        for lag in range(MAX_LAG_DAYS + 1)
    ]
    return (
        series.withColumn("lagged", array(*lagged))
        .select(MUNICIPALITY, "complaints", inline("lagged"))
        .groupBy(MUNICIPALITY, "measure", "lag_days")
        .agg(
            count("value").alias("pairs"),
            pearson(col("value"), col("complaints")).alias("correlation"),
        )
    )


def municipal_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense daily time series used by the weather analyses and the models."""
    return build_daily_series(SilverViews.over(spark, data_dir))


def rain_effect_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift in each complaint type on days of heavy rain."""
    return compute_rain_effects(SilverViews.over(spark, data_dir))


def heat_wave_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's heat waves and the lift in complaints during them."""
    return find_heat_waves(municipal_daily_series(spark, data_dir))


def weather_complaint_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of daily complaints with weather at lags of zero to three days."""
    return compute_lagged_correlations(municipal_daily_series(spark, data_dir))
