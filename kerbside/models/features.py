"""The holdout period and daily features shared by the forecast and pest risk models."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, log1p, when

from kerbside.analytics.weather_effects import RAIN, TEMPERATURE
from kerbside.functions.dates import weekday_no
from kerbside.operators.spine import Period
from kerbside.schemas import DAY

HOLDOUT_PERIOD = Period(date(2025, 12, 1), date(2025, 12, 31))

# Spark's summation order varies. Rounding removes the floating-point noise so that reruns match.
DECIMALS = 6

# Temperature is centred on this baseline and divided by 10. Out-of-range readings are invalid.
MILD_CELSIUS = 18
VALID_CELSIUS_RANGE = (-50, 60)
VALID_RAIN_MM_RANGE = (0, 1_000)


def get_lookback_period(period: Period, days: int) -> Period:
    """Return the period covering the given number of days before ``period``."""
    return Period(period.start - timedelta(days=days), period.start)


def build_day_features() -> list[Column]:
    """Build one-hot weekday, scaled temperature and log rainfall features.

    Missing or invalid readings are imputed as ``MILD_CELSIUS`` and no rain.
    """
    temperature = col(TEMPERATURE)
    rain = col(RAIN)
    scaled_temp = when(
        temperature.between(*VALID_CELSIUS_RANGE), (temperature - MILD_CELSIUS) / 10
    )
    log_rain = when(rain.between(*VALID_RAIN_MM_RANGE), log1p(rain))
    weekday_dummies = [
        (weekday_no(DAY) == weekday).cast("double") for weekday in range(2, 8)
    ]
    return [*weekday_dummies, scaled_temp.otherwise(0.0), log_rain.otherwise(0.0)]
