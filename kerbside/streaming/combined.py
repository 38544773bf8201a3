"""Combine the independent complaint and weather streams into a daily view per municipality."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.text import normalize_text
from kerbside.operators.relational import add_pushdown_barrier, union_all
from kerbside.plans import silver
from kerbside.plans.gold import filing_date
from kerbside.plans.incremental import split_into_loads
from kerbside.plans.silver import SilverViews
from kerbside.schemas import DAY, MUNICIPALITY, PARISH
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import PartitionLayout, upsert_by
from kerbside.streaming.runner import Runner, backfill

FEED_TOTALS_TABLE = "live_feed_totals"
MUNICIPAL_DAYS_TABLE = "live_municipal_days"
MUNICIPAL_DAYS_SCHEMA = (
    "concelho_norm string, data_referencia date, complaints bigint, weather_rows bigint,"
    " temp_media double, precipitacao_total_mm double"
)
TOTALS_KEY = ["is_weather", "place", DAY]


def aggregate_feed_totals(incidents_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Aggregate both feeds by day and ``place`` (parish for complaints, municipality for weather).

    A union followed by one aggregation keeps one state row per place and day. A stream-stream join
    would have to retain every row indefinitely, since a match can arrive arbitrarily late.
    """
    complaints_df = incidents_df.select(lit(False), PARISH, filing_date())
    readings_df = weather_df.select(
        lit(True), normalize_text("concelho"), DAY, "temperatura_c", "chuva_mm"
    )
    combined_df = union_all(
        [complaints_df.toDF(*TOTALS_KEY), readings_df.toDF(*TOTALS_KEY, "temp", "rain")]
    )
    return (
        add_pushdown_barrier(combined_df)
        .dropna(subset=TOTALS_KEY)
        .groupBy(TOTALS_KEY)
        .agg(
            count("*").alias("rows"),
            avg("temp").alias("temp"),
            F.sum("rain").alias("rain"),
        )
    )


def build_municipal_days(totals_df: DataFrame, geography: DataFrame) -> DataFrame:
    """Combine both feeds' totals into one row per day and municipality in the parish dimension."""
    is_weather = col("is_weather")
    place = col("place")
    row_count = col("rows")
    complaints_df = totals_df.filter(~is_weather).join(
        silver.get_municipality_parish_pairs(geography), place == col(PARISH)
    )
    weather_df = totals_df.filter(is_weather).join(
        silver.get_municipality_keys(geography), place == col(MUNICIPALITY)
    )
    return (
        union_all([complaints_df, weather_df])
        .groupBy(MUNICIPALITY, DAY)
        .agg(
            F.sum(when(is_weather, 0).otherwise(row_count)).alias("complaints"),
            F.sum(when(is_weather, row_count).otherwise(0)).alias("weather_rows"),
            F.max("temp").alias("temp_media"),
            F.max("rain").alias("precipitacao_total_mm"),
        )
    )


def start_municipal_view(
    runner: Runner,
    incident_feed: DataFrame,
    weather_feed: DataFrame,
    geography: DataFrame,
) -> list[StreamingQuery]:
    """Start the view's stream. Each micro-batch recomputes the affected municipalities and days."""
    warehouse = runner.warehouse
    totals_layout = PartitionLayout(col(DAY))
    key_columns = [MUNICIPALITY, DAY]
    view_layout = warehouse.daily(col(DAY), MUNICIPALITY)

    def write_batch(batch_df: DataFrame) -> None:
        with warehouse.staged(batch_df) as changes_df:
            warehouse.merge_staged(
                FEED_TOTALS_TABLE, changes_df, totals_layout, upsert_by(TOTALS_KEY)
            )
            totals_df = warehouse.parts_touched(
                FEED_TOTALS_TABLE, changes_df.schema, changes_df, totals_layout
            )
            changed_keys_df = build_municipal_days(changes_df, geography).select(
                key_columns
            )
            updates_df = build_municipal_days(totals_df, geography).join(
                changed_keys_df, key_columns, "semi"
            )
            warehouse.merge(
                MUNICIPAL_DAYS_TABLE, updates_df, view_layout, upsert_by(key_columns)
            )

    totals_df = aggregate_feed_totals(
        silver.incidents(incident_feed), silver.weather(weather_feed)
    )
    return [runner.update(MUNICIPAL_DAYS_TABLE, totals_df, write_batch)]


def stream_incidents_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed complaints and readings one load at a time and return the stored view."""
    tables = ParquetTables(spark, data_dir)
    start_job = partial(
        start_municipal_view, geography=materialize(SilverViews(tables).geography)
    )
    loads = {
        name: split_into_loads(tables[name]) for name in ("incidents", "weather_hours")
    }
    return backfill(spark, start_job, loads).read(
        MUNICIPAL_DAYS_TABLE, MUNICIPAL_DAYS_SCHEMA
    )
