"""Streaming jobs for complaints: daily counts per parish and pest alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_add, date_sub, explode, isnull
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.dates import to_local_date
from kerbside.operators.relational import add_pushdown_barrier, split_valid
from kerbside.plans import gold, silver
from kerbside.plans.incremental import split_into_loads
from kerbside.schemas import PARISH
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse, upsert_by
from kerbside.streaming.runner import Runner, backfill

DAILY_COUNTS_TABLE = "live_daily_incidents"
DAILY_COUNTS_SCHEMA = (
    "data_ref date, freguesia_join_key string, total_queixas bigint,"
    " total_pedidos_recolha bigint, total_queixas_pragas bigint"
)
INCIDENT_QUARANTINE_TABLE = "incident_quarantine"

ALERTS_TABLE = "live_pest_alerts"
ALERTS_SCHEMA = (
    "freguesia_join_key string, window_start date, window_end date,"
    " pest_reports bigint, complaints bigint, is_active boolean"
)
ALERT_KEY = [PARISH, "window_start"]

# Alert when a window has at least MIN_PEST_REPORTS pest reports making up 20% or more of complaints.
WINDOW_DAYS = 7
MIN_PEST_REPORTS = 5
MAX_COMPLAINTS_PER_REPORT = 5


def start_daily_counts(runner: Runner, feed: DataFrame) -> list[StreamingQuery]:
    """Upsert daily counts per parish and quarantine complaints with a bad date or no parish."""
    counts_df = gold.aggregate_daily_incidents(silver.incidents(feed)).dropna()
    checks = [
        (to_local_date(col("dt_registo")).isNull(), "bad_date"),
        (isnull("freguesia"), "no_parish"),
    ]
    _, rejected_df = split_valid(feed.dropna(subset="tipo"), checks)

    def write_batch(batch_df: DataFrame) -> None:
        layout = runner.warehouse.daily(col("data_ref"), PARISH)
        runner.warehouse.merge(
            DAILY_COUNTS_TABLE, batch_df, layout, upsert_by(["data_ref", PARISH])
        )

    return [
        runner.update(DAILY_COUNTS_TABLE, counts_df, write_batch),
        runner.append(INCIDENT_QUARANTINE_TABLE, rejected_df),
    ]


def aggregate_pest_windows(incidents_df: DataFrame) -> DataFrame:
    """Count complaints per parish and sliding 7-day window, flagging alerts with ``is_active``."""
    dated_df = incidents_df.select(gold.filing_date().alias("day"), PARISH, "is_pragas")
    window_starts = array(*[date_sub("day", offset) for offset in range(WINDOW_DAYS)])
    pest_reports = col("pest_reports")
    complaints = col("complaints")
    is_active = (pest_reports >= MIN_PEST_REPORTS) & (
        pest_reports * MAX_COMPLAINTS_PER_REPORT >= complaints
    )
    return (
        add_pushdown_barrier(dated_df)
        .dropna()
        .withColumn("window_start", explode(window_starts))
        .groupBy(ALERT_KEY)
        .agg(F.sum("is_pragas").alias("pest_reports"), count("*").alias("complaints"))
        .withColumn("window_end", date_add("window_start", WINDOW_DAYS - 1))
        .withColumn("is_active", is_active)
    )


def start_pest_alerts(runner: Runner, feed: DataFrame) -> list[StreamingQuery]:
    """Upsert one row per alert, marking it inactive if late data drops it below the threshold."""

    def merge_alerts(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        deactivated_df = changes_df.filter(~col("is_active")).join(
            existing_df, ALERT_KEY, "semi"
        )
        return upsert_by(ALERT_KEY)(
            existing_df, changes_df.filter("is_active").unionByName(deactivated_df)
        )

    def write_batch(batch_df: DataFrame) -> None:
        layout = runner.warehouse.daily(col("window_start"), PARISH)
        runner.warehouse.merge(ALERTS_TABLE, batch_df, layout, merge_alerts)

    return [
        runner.update(
            ALERTS_TABLE, aggregate_pest_windows(silver.incidents(feed)), write_batch
        )
    ]


def read_active_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts that are still active."""
    return (
        warehouse.read(ALERTS_TABLE, ALERTS_SCHEMA)
        .filter("is_active")
        .drop("is_active")
    )


def stream_daily_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed complaints one load at a time and return the stored daily counts."""
    loads = {"incidents": split_into_loads(ParquetTables(spark, data_dir)["incidents"])}
    return backfill(spark, start_daily_counts, loads).read(
        DAILY_COUNTS_TABLE, DAILY_COUNTS_SCHEMA
    )


def stream_pest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed complaints one load at a time and return the alerts that remain active."""
    loads = {"incidents": split_into_loads(ParquetTables(spark, data_dir)["incidents"])}
    return read_active_alerts(backfill(spark, start_pest_alerts, loads))
