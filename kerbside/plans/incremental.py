"""Incremental updates that merge a single load into the hourly weather and fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnull,
    lit,
    map_concat,
    map_contains_key,
    when,
)
from pyspark.sql.types import StructType

from kerbside.functions.dates import to_local_timestamp
from kerbside.functions.text import normalize_text
from kerbside.operators.relational import (
    get_latest_per_key,
    split_valid,
    compute_num_partitions,
    union_all,
)
from kerbside.plans import gold, silver
from kerbside.plans.gold import (
    COMPLAINT_MEASURES,
    FACT_TABLE,
    FACT_COLUMNS,
    FACT_SCHEMA,
)
from kerbside.plans.silver import SilverViews
from kerbside.schemas import DAY, MUNICIPALITY, PARISH
from kerbside.session import run_concurrently
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse

HOURLY_WEATHER_TABLE = "weather_by_hour"
HOURLY_WEATHER_SCHEMA = (
    "concelho_norm string, hour_start timestamp_ntz, temperatura_c double, chuva_mm double,"
    " vento_kmh double, umidade_relativa bigint, loaded_on date"
)
WEATHER_QUARANTINE_TABLE = "weather_quarantine"
HOUR_KEY = (MUNICIPALITY, "hour_start")
WEATHER_MEASURES = ("temperatura_c", "chuva_mm", "vento_kmh", "umidade_relativa")

# Maps the ID of each load that incremented a fact row to the row's total before that load. A
# freshly rebuilt fact table lacks this column, so it is read as null.
MERGED_LOADS_COLUMN = "_merged_loads"
MERGEABLE_FACT_SCHEMA = f"{FACT_SCHEMA}, {MERGED_LOADS_COLUMN} map<string,bigint>"

# Boundary dates used to split a landed table into loads for replay.
LOAD_START_DATES = (date(2025, 10, 1), date(2026, 1, 1))


def split_into_loads(
    landed_df: DataFrame, start_dates: Sequence[date] = LOAD_START_DATES
) -> list[DataFrame]:
    """Split a landed table by ``loaded_on``: one load before the first start date, then one per date."""
    loaded_on, loads = col("loaded_on"), []
    for start_date in start_dates:
        loads.append(landed_df.filter(loaded_on < start_date))
        landed_df = landed_df.filter(loaded_on >= start_date)
    return [*loads, landed_df]


def upsert_weather(warehouse: Warehouse, load_df: DataFrame, load_id: str) -> None:
    """Upsert landed readings into the hourly weather table, keyed by municipality and hour.

    The most recently loaded reading is kept, with ties broken by the highest measure values.
    Because this takes a maximum, the upsert is idempotent and independent of load order. Readings
    without a municipality or a valid timestamp are written to the quarantine table.
    """
    parsed_df = load_df.withColumn("hour_start", to_local_timestamp(col("datetime")))
    checks = [
        (isnull("concelho"), "no_municipality"),
        (isnull("hour_start"), "bad_time"),
    ]
    valid_df, invalid_df = split_valid(parsed_df, checks)
    readings_df = valid_df.withColumn(MUNICIPALITY, normalize_text("concelho")).select(
        *HOUR_KEY, *WEATHER_MEASURES, "loaded_on"
    )

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            existing_df.unionByName(updates_df),
            HOUR_KEY,
            ["loaded_on", *WEATHER_MEASURES],
        )

    layout = warehouse.daily(col("hour_start"), MUNICIPALITY)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.merge(
            HOURLY_WEATHER_TABLE, readings_df, layout, merge_latest
        ),
        lambda: warehouse.replace_load(
            WEATHER_QUARANTINE_TABLE, load_id, invalid_df.drop("hour_start")
        ),
    )


def _attach_incident_counts(fact_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add the counts for each fact row's day and parish key (null if none), partitioned by day.

    A join would shuffle the fact table by day and parish, then again by day for the write. A
    window needs only the shuffle by day. Both the window and the writer sort, so each task gets
    half the usual number of rows.
    """
    parish_day_window = Window.partitionBy(DAY, PARISH)
    return (
        union_all([fact_df.withColumn("is_fact", lit(True)), counts_df])
        .repartition(compute_num_partitions(fact_df, gold.FACT_ROWS_PER_TASK // 2), DAY)
        .withColumn(PARISH, coalesce(PARISH, normalize_text("freguesia")))
        .withColumns(
            {name: F.max(name).over(parish_day_window) for name in COMPLAINT_MEASURES}
        )
        .filter("is_fact")
    )


def merge_incidents(
    warehouse: Warehouse, load_df: DataFrame, load_id: str
) -> DataFrame:
    """Merge a load of landed complaints into the fact table and return the rows it incremented.

    Only the affected partitions are rewritten. Complaints have no ID, so idempotency relies on
    ``load_id``: fact rows that already record the load are left unchanged. A rebuilt fact table
    has no load history, so only merge data that landed after the last rebuild.
    """
    daily_df = gold.aggregate_daily_incidents(
        silver.incidents(load_df)
    ).withColumnRenamed("data_ref", DAY)
    schema = StructType.fromDDL(MERGEABLE_FACT_SCHEMA)
    layout = warehouse.layout_of(FACT_TABLE, col(DAY))

    merged_loads = coalesce(MERGED_LOADS_COLUMN, create_map())
    needs_update = col("total_queixas").isNotNull() & ~map_contains_key(
        merged_loads, load_id
    )
    updates = {
        total: col(total) + col(delta) for delta, total in COMPLAINT_MEASURES.items()
    }
    updates[MERGED_LOADS_COLUMN] = map_concat(
        merged_loads, create_map(lit(load_id), "total_queixas_diarias")
    )
    with warehouse.staged(daily_df.dropna()) as counts_df:
        existing_df = warehouse.parts_touched(FACT_TABLE, schema, counts_df, layout)
        merged_df = (
            _attach_incident_counts(existing_df, counts_df)
            .withColumns(
                {
                    name: when(needs_update, value).otherwise(col(name))
                    for name, value in updates.items()
                }
            )
            .select(*FACT_COLUMNS, MERGED_LOADS_COLUMN)
        )
        warehouse.replace_parts(FACT_TABLE, merged_df, layout, gather=False)
        rewritten_df = warehouse.parts_touched(FACT_TABLE, schema, counts_df, layout)

    previous_total = col(MERGED_LOADS_COLUMN)[load_id]
    return rewritten_df.filter(previous_total.isNotNull()).select(
        DAY,
        "concelho",
        "freguesia",
        previous_total.alias("queixas_before"),
        *COMPLAINT_MEASURES.values(),
    )


def weather_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed weather one load at a time and return the resulting hourly table."""
    warehouse = Warehouse.scratch(spark)
    for load_number, load_df in enumerate(
        split_into_loads(ParquetTables(spark, data_dir)["weather_hours"]), 1
    ):
        upsert_weather(warehouse, load_df, f"load-{load_number}")
    return warehouse.read(HOURLY_WEATHER_TABLE, HOURLY_WEATHER_SCHEMA)


def gold_late_incident_merge(
    spark: SparkSession, data_dir: str, built_on: date = date(2025, 12, 15)
) -> DataFrame:
    """Write the fact table as of ``built_on``, merge late-arriving complaints and return updated rows."""
    tables = ParquetTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    initial_df, late_df = split_into_loads(
        tables["incidents"], [built_on + timedelta(days=1)]
    )
    views = SilverViews(tables)
    capacity_df = gold.aggregate_landed_capacity(tables)
    fact_df = gold.build_daily_analysis(
        views.geography, silver.incidents(initial_df), capacity_df, views.weather
    )
    gold.write_fact(warehouse, fact_df, by_day=True)
    return merge_incidents(warehouse, late_df, f"after-{built_on}")
