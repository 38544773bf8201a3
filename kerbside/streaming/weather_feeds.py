"""Streaming jobs for weather: aggregate hourly readings by day and parse raw API replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.dates import to_local_date
from kerbside.functions.text import normalize_text
from kerbside.operators.relational import add_pushdown_barrier, get_latest_per_key
from kerbside.plans.incremental import WEATHER_MEASURES, split_into_loads
from kerbside.schemas import DAY, MUNICIPALITY
from kerbside.sources.replies import filter_rejected, reply_error_reason
from kerbside.sources.weather import flatten_hourly, parse_hourly
from kerbside.storage.tables import ParquetTables
from kerbside.streaming.runner import Runner, backfill

READINGS = "live_distinct_readings"
DAILY_WEATHER = "live_daily_weather"
DAILY_WEATHER_SCHEMA = (
    "data_referencia date, concelho_norm string, readings bigint,"
    " temp_media double, temp_max double, precipitacao_total_mm double"
)

LATEST_READINGS = "live_weather_readings"
LATEST_READINGS_SCHEMA = (
    "concelho string, datetime string, temperatura_c double, chuva_mm double,"
    " vento_kmh double, umidade_relativa bigint, reply_id bigint"
)
REPLY_ERRORS = "weather_reply_errors"


def start_daily_weather(runner: Runner, feed: DataFrame) -> list[StreamingQuery]:
    """Maintain daily weather aggregates per municipality from deduplicated readings.

    The query is stateless. Each micro-batch merges its readings into a table of distinct readings,
    then recomputes the daily aggregates for the affected partitions.
    """
    key_columns = [DAY, MUNICIPALITY]
    warehouse = runner.warehouse
    layout = warehouse.daily(col(DAY), MUNICIPALITY)
    readings_df = feed.select(
        to_local_date(col("datetime")).alias(DAY),
        normalize_text("concelho").alias(MUNICIPALITY),
        *["datetime", *WEATHER_MEASURES],
    )

    def write_batch(batch_df: DataFrame) -> None:
        with warehouse.staged(batch_df) as changes_df:
            warehouse.merge_staged(READINGS, changes_df, layout, _union_distinct)
            affected_df = warehouse.parts_touched(
                READINGS, changes_df.schema, changes_df, layout
            )
        daily_df = affected_df.groupBy(key_columns).agg(
            count("*").alias("readings"),
            avg("temperatura_c").alias("temp_media"),
            F.max("temperatura_c").alias("temp_max"),
            F.sum("chuva_mm").alias("precipitacao_total_mm"),
        )
        warehouse.replace_parts(DAILY_WEATHER, daily_df, layout)

    return [
        runner.update(
            DAILY_WEATHER,
            add_pushdown_barrier(readings_df).dropna(subset=key_columns),
            write_batch,
        )
    ]


def start_weather_feed(runner: Runner, replies: DataFrame) -> list[StreamingQuery]:
    """Upsert the latest reading per municipality and hour, and quarantine invalid replies.

    The target table is the only state. It stores each reading's ``reply_id``, so a late-arriving
    older reply cannot overwrite a newer one.
    """
    key_columns = ["concelho", "datetime"]
    validated_df = replies.filter(col("service") == "weather").withColumn(
        "reason", reply_error_reason()
    )
    parsed_df = parse_hourly(validated_df)

    def merge_latest(stored: DataFrame, changes_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            stored.unionByName(changes_df), key_columns, ["reply_id"]
        )

    def write_batch(batch_df: DataFrame) -> None:
        changes_df = get_latest_per_key(
            batch_df, key_columns, ["reply_id", "position"]
        ).drop("position")
        layout = runner.warehouse.daily(to_local_date(col("datetime")), "concelho")
        runner.warehouse.merge(LATEST_READINGS, changes_df, layout, merge_latest)

    return [
        runner.update(
            LATEST_READINGS,
            flatten_hourly(parsed_df).dropna(subset=key_columns),
            write_batch,
        ),
        runner.append(REPLY_ERRORS, filter_rejected(parsed_df).drop("series")),
    ]


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed readings one load at a time and return the stored daily weather."""
    loads = {
        "weather_hours": split_into_loads(
            ParquetTables(spark, data_dir)["weather_hours"]
        )
    }
    return backfill(spark, start_daily_weather, loads).read(
        DAILY_WEATHER, DAILY_WEATHER_SCHEMA
    )


def stream_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded replies out of order in three loads and return the latest readings."""
    loads = {
        "api_replies": ParquetTables(spark, data_dir)["api_replies"].randomSplit(
            [1.0] * 3, seed=0
        )
    }
    return backfill(spark, start_weather_feed, loads).read(
        LATEST_READINGS, LATEST_READINGS_SCHEMA
    )


def _union_distinct(stored: DataFrame, news: DataFrame) -> DataFrame:
    return stored.union(news).distinct()
