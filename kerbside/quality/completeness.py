"""Reconcile the fact table with its sources and check the sources for missing data."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    minute,
    second,
    struct,
    timestamp_add,
    transform,
    when,
)

from kerbside.functions.dates import month_start, to_local_date, to_local_timestamp
from kerbside.functions.text import classify, normalize_text
from kerbside.operators.relational import count_by, add_pushdown_barrier, sum_by
from kerbside.operators.spine import Period
from kerbside.plans import silver
from kerbside.plans.gold import REPORTING_PERIOD, compute_point_capacity
from kerbside.plans.silver import SilverViews
from kerbside.schemas import MUNICIPALITY, PARISH
from kerbside.sources.weather import FIRST_YEAR, LAST_YEAR
from kerbside.storage.tables import ParquetTables

WEATHER_PERIOD = Period(date(FIRST_YEAR, 1, 1), date(LAST_YEAR + 1, 1, 1))
DELAY_DAYS = (1, 7, 30)
HOURS_PER_DAY = 24
FULL_DAY_MASK = 2**HOURS_PER_DAY - 1


def measure_fanout(points: DataFrame, containers: DataFrame) -> DataFrame:
    """Compare each parish's point count with its row count after the join with containers."""
    container_count = col("containers")
    return (
        compute_point_capacity(points, containers)
        .groupBy(PARISH)
        .agg(
            count("*").alias("points"),
            count_if(container_count == 0).alias("points_without_containers"),
            F.sum(greatest(container_count, lit(1))).alias("joined_rows"),
            F.max(container_count).alias("most_containers"),
        )
    )


def reconcile_incidents(
    raw_incidents: DataFrame, geography: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count complaints per load month by outcome: included in the fact table, or drop reason."""
    day = col("day")
    drop_reason = col("loss")
    match_count = col("copies")
    drop_rules = [
        (~col("has_type"), "no_type"),
        (day.isNull(), "bad_date"),
        (~period.holds(day), "outside_calendar"),
        (isnull("freguesia"), "no_parish"),
    ]
    parsed = raw_incidents.select(
        month_start("loaded_on").alias("load_month"),
        isnotnull("tipo").alias("has_type"),
        to_local_date(col("dt_registo")).alias("day"),
        "freguesia",
    )
    validated = add_pushdown_barrier(parsed).withColumn("loss", classify(drop_rules))
    outcome = classify(
        [
            (drop_reason.isNotNull(), drop_reason),
            (match_count.isNull(), "unmatched_parish"),
        ],
        "counted",
    )
    fact_count = when(outcome == "counted", col("row_count") * match_count).otherwise(0)
    outcomes = (
        count_by(validated, ["load_month", "loss", "freguesia"], "row_count")
        .withColumn("freguesia_norm", normalize_text("freguesia"))
        .join(
            count_by(geography, ["freguesia_norm"], "copies"), "freguesia_norm", "left"
        )
        .withColumns({"fate": outcome, "fact_complaints": fact_count})
    )
    return sum_by(outcomes, ["load_month", "fate"], ["row_count", "fact_complaints"])


def measure_ingestion_delays(raw_incidents: DataFrame) -> DataFrame:
    """Compute the share of complaints ingested within 1, 7 and 30 days, per filing month."""
    incident_dates = raw_incidents.dropna(subset="tipo").select(
        to_local_date(col("dt_registo")), "loaded_on"
    )
    delay = datediff("loaded_on", "day")
    shares = [
        avg((delay <= days).cast("int")).alias(f"within_{days}") for days in DELAY_DAYS
    ]
    return (
        add_pushdown_barrier(incident_dates.toDF("day", "loaded_on"))
        .dropna()
        .groupBy(month_start("day").alias("month_start"))
        .agg(
            count("*").alias("complaints"),
            *shares,
            F.max(delay).alias("longest_delay_days"),
        )
    )


def find_weather_gaps(
    parishes: DataFrame, readings: DataFrame, period: Period = WEATHER_PERIOD
) -> DataFrame:
    """Find each municipality's gaps in hourly temperature readings within the period."""
    municipalities = silver.get_municipality_keys(parishes)
    # A sentinel interval just past the period closes the final gap, even with no readings at all.
    end_hour = lit(period.days * HOURS_PER_DAY)
    intervals = (
        _find_covered_intervals(readings, period)
        .join(municipalities, MUNICIPALITY)
        .unionByName(municipalities.withColumns({"first": end_hour, "last": end_hour}))
    )
    interval_window = Window.partitionBy(MUNICIPALITY).orderBy("first")
    gap_first = col("gap_first")
    gap_last = col("first") - 1
    period_start = lit(datetime.combine(period.start, time()).isoformat()).cast(
        "timestamp_ntz"
    )
    return (
        intervals.withColumn(
            "gap_first", lag("last", default=-1).over(interval_window) + 1
        )
        .filter(gap_first <= gap_last)
        .select(
            MUNICIPALITY,
            timestamp_add("hour", gap_first, period_start).alias("gap_start"),
            timestamp_add("hour", gap_last, period_start).alias("gap_end"),
            (gap_last - gap_first + 1).cast("bigint").alias("missing_hours"),
        )
    )


def _find_covered_intervals(readings: DataFrame, period: Period) -> DataFrame:
    """Return intervals with data, as ``first`` and ``last`` hour offsets from the period start.

    Each day's hours are aggregated into a bitmask before the shuffle. A complete day becomes one
    interval, and only the few incomplete days are exploded back into individual hours.
    """
    timestamp, mask = col("at"), col("mask")
    parsed = readings.dropna(subset="temperatura_c").select(
        normalize_text("concelho").alias(MUNICIPALITY),
        to_local_timestamp(col("datetime")).alias("at"),
    )
    day = timestamp.cast("date")
    daily_masks = (
        add_pushdown_barrier(parsed)
        .filter(period.holds(day) & (minute(timestamp) == 0) & (second(timestamp) == 0))
        .groupBy(MUNICIPALITY, datediff(day, lit(period.start)).alias("day_no"))
        .agg(bit_or(F.pow(2, F.hour(timestamp)).cast("int")).alias("mask"))
    )

    def make_interval(first_hour: Column | int, last_hour: Column | int) -> Column:
        day_offset = col("day_no") * HOURS_PER_DAY
        return struct(
            (day_offset + first_hour).alias("first"),
            (day_offset + last_hour).alias("last"),
        )

    covered_hours = F.filter(
        lit(list(range(HOURS_PER_DAY))), lambda hour: getbit(mask, hour) == 1
    )
    intervals = when(
        mask == FULL_DAY_MASK, array(make_interval(0, HOURS_PER_DAY - 1))
    ).otherwise(transform(covered_hours, lambda hour: make_interval(hour, hour)))
    return daily_masks.select(MUNICIPALITY, inline(intervals))


def check_census_totals(census: DataFrame) -> DataFrame:
    """Return census cells whose both-sexes total is missing, duplicated or not the sum by sex."""
    is_total = silver.is_both_sexes()
    value = col("valor")
    total = col("total_value")
    detail = col("detail_value")
    validation_rules = [
        (total.isNull(), "no_total"),
        (col("total_rows") > 1, "repeated_total"),
        (detail.isNull(), "no_details"),
        (total != detail, "mismatch"),
    ]
    cell_keys = ["geocod", "ano_referencia", "dim_4", "dim_5"]
    return (
        census.groupBy(cell_keys)
        .agg(
            count_if(is_total).alias("total_rows"),
            F.sum(when(is_total, value)).alias("total_value"),
            F.sum(when(~is_total, value)).alias("detail_value"),
        )
        .select(
            *cell_keys,
            classify(validation_rules).alias("problem"),
            "total_rows",
            total,
            detail,
        )
        .dropna(subset="problem")
    )


def container_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the join with containers inflates each parish's recycling point count."""
    tables = ParquetTables(spark, data_dir)
    return measure_fanout(tables["council_points"], tables["route_containers"])


def incident_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many ingested complaints reach the fact table and why the rest are dropped."""
    tables = ParquetTables(spark, data_dir)
    return reconcile_incidents(tables["incidents"], SilverViews(tables).geography)


def complaint_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report complaint ingestion delays, which show how long a daily count stays provisional."""
    return measure_ingestion_delays(ParquetTables(spark, data_dir)["incidents"])


def weather_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour ranges that need a weather backfill for each municipality."""
    tables = ParquetTables(spark, data_dir)
    return find_weather_gaps(tables["parishes"], tables["weather_hours"])


def census_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested census cells whose totals fail validation."""
    return check_census_totals(ParquetTables(spark, data_dir)["census_cells"])
