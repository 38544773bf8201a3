"""Date spines: one row per day, or per entity and day.

:func:`build_date_spine` covers the simple case. When the dense table dominates a job, join at month
grain instead: :func:`build_month_spine` and :func:`pack_by_month` shuffle thirty times fewer rows,
and :func:`explode_months_to_days` generates the daily rows last, in the tasks that write them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    months_between,
    pmod,
    sequence,
    struct,
    unix_date,
    xxhash64,
)

from kerbside.functions.dates import month_start
from kerbside.operators.relational import spread
from kerbside.session import parallelism

MONTH_COLUMN = "month_start"


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def days(self) -> int:
        return max((self.end - self.start).days, 0)

    @property
    def months(self) -> int:
        """The number of calendar months that overlap the period."""
        last_day = self.end - timedelta(days=1)
        return (
            self.days
            and (last_day.year - self.start.year) * 12
            + last_day.month
            - self.start.month
            + 1
        )

    def holds(self, day: Column) -> Column:
        """Return whether a date falls within the period."""
        return (day >= lit(self.start)) & (day < lit(self.end))


def date_range(spark: SparkSession, period: Period, date_col: str) -> DataFrame:
    """Return one row per day of the period."""
    day = date_add(lit(period.start), col("id").cast("int"))
    return spark.range(0, period.days, numPartitions=1).select(day.alias(date_col))


def build_date_spine(entities: DataFrame, period: Period, date_col: str) -> DataFrame:
    """Return one row per entity and day of the period.

    Dates are exploded per entity, which avoids a join. The entities are repartitioned first,
    because even an input that fits in one task is multiplied by the number of days.
    """
    offsets_df = spread(entities).withColumn(date_col, _explode_range(period.days))
    return offsets_df.withColumn(date_col, date_add(lit(period.start), date_col))


def build_month_spine(entities: DataFrame, period: Period) -> DataFrame:
    """Return one row per entity and month of the period, identified by ``month_start``."""
    offsets_df = entities.withColumn(MONTH_COLUMN, _explode_range(period.months))
    return offsets_df.withColumn(
        MONTH_COLUMN, add_months(lit(period.start.replace(day=1)), MONTH_COLUMN)
    )


def pack_by_month(
    daily_df: DataFrame, key: str, date_col: str, map_col: str
) -> DataFrame:
    """Aggregate to one row per key and month, with a map from date to a struct of other columns.

    ``daily_df`` must have at most one row per key and day, so no map exceeds 31 entries.
    """
    entry = struct(date_col, struct(*daily_df.drop(key, date_col).columns))
    grouped = daily_df.dropna(subset=[key, date_col]).groupBy(
        key, month_start(date_col).alias(MONTH_COLUMN)
    )
    return grouped.agg(map_from_entries(collect_list(entry)).alias(map_col))


def explode_months_to_days(
    monthly_df: DataFrame,
    period: Period,
    keys: Sequence[str],
    date_col: str,
    min_partitions: int = 1,
) -> DataFrame:
    """Explode each row of a month spine into one row per day of its month within the period.

    Partitions are evenly sized and span as few months as possible. The result can therefore be
    written partitioned by month without another shuffle and without creating small files.
    """
    num_partitions = max(parallelism(monthly_df.sparkSession), min_partitions)
    month = col(MONTH_COLUMN)
    month_index = months_between(month, lit(period.start.replace(day=1)))
    bucket = month_index * num_partitions + pmod(xxhash64(*keys), num_partitions)
    first_day = greatest(month, lit(period.start))
    last_day = least(F.last_day(month), date_sub(lit(period.end), 1))
    return (
        monthly_df.repartitionById(
            num_partitions, (bucket / max(period.months, 1)).cast("int")
        )
        .withColumn(
            date_col, explode(sequence(unix_date(first_day), unix_date(last_day)))
        )
        .withColumn(date_col, date_from_unix_date(date_col))
    )


def _explode_range(count: int) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``, or no rows if ``count`` is 0."""
    return explode(F.slice(sequence(lit(0), lit(count)), 1, count))
