"""Gold layer: a date dimension and a fact table with one row per day and parish.

Parishes are joined on normalized name only. Same-named parishes in different municipalities
therefore get the same complaints and recycling points, and abbreviated names are unmatched;
:mod:`kerbside.quality.names` measures both effects.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    desc,
    greatest,
    lit,
    row_number,
)

from kerbside.functions.dates import date_parts
from kerbside.functions.numbers import ratio, safe_ratio, to_int
from kerbside.functions.text import normalize_text
from kerbside.operators.relational import (
    count_by,
    add_pushdown_barrier,
    sum_by,
    compute_num_partitions,
    fill_nulls_with_zero,
)
from kerbside.operators.spine import (
    MONTH_COLUMN,
    Period,
    date_range,
    build_month_spine,
    pack_by_month,
    explode_months_to_days,
)
from kerbside.plans import silver
from kerbside.plans.silver import SilverViews
from kerbside.schemas import DAY, MUNICIPALITY, PARISH
from kerbside.session import run_concurrently
from kerbside.storage.publishing import publish
from kerbside.storage.tables import ParquetTables, TableSource
from kerbside.storage.warehouse import PartitionLayout, Warehouse

CALENDAR_TABLE = "gold_dim_calendario"
FACT_TABLE = "gold_fact_analise_diaria"
EXPORT_DIR = "export"

# Date range covered by reports. The end is exclusive, so the last day is 30 December 2025.
REPORTING_PERIOD = Period(date(2023, 1, 1), date(2025, 12, 31))

# Sorting this many fact rows takes about 300 MB per task, which avoids spilling to disk.
FACT_ROWS_PER_TASK = 1_500_000

FACT_COLUMNS = {
    DAY: "date",
    "dia_semana": "string",
    "is_fim_de_semana": "int",
    "concelho": "string",
    "freguesia": "string",
    "populacao_residente_distrito": "int",
    "num_ecopontos": "bigint",
    "capacidade_instalada_litros": "bigint",
    "ratio_hab_por_ecoponto": "float",
    "total_queixas_diarias": "bigint",
    "queixas_recolha": "bigint",
    "queixas_pragas": "bigint",
    "temp_media": "double",
    "precipitacao_total_mm": "double",
}
FACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FACT_COLUMNS.items()
)

# Maps each daily complaint measure to its column name in the fact table.
COMPLAINT_MEASURES = {
    "total_queixas": "total_queixas_diarias",
    "total_pedidos_recolha": "queixas_recolha",
    "total_queixas_pragas": "queixas_pragas",
}


def build_calendar(spark: SparkSession, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Build the date dimension."""
    return date_range(spark, period, DAY).withColumns(date_parts(DAY))


def filing_date() -> Column:
    """Return the filing date of a silver complaint."""
    return F.col("data_ocorrencia").cast("date")


def aggregate_daily_incidents(incidents: DataFrame) -> DataFrame:
    """Count complaints, collection requests and pest reports per day and parish key.

    Groups with null keys are kept.
    """
    date_col = filing_date().alias("data_ref")
    projected_df = incidents.select(date_col, PARISH, "is_pedido_recolha", "is_pragas")
    return (
        add_pushdown_barrier(projected_df)
        .groupBy("data_ref", PARISH)
        .agg(
            count("*").alias("total_queixas"),
            F.sum("is_pedido_recolha").alias("total_pedidos_recolha"),
            F.sum("is_pragas").alias("total_queixas_pragas"),
        )
    )


def aggregate_daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate hourly readings per day and municipality key, keeping null keys.

    A measure with no values stays null. Readings are pre-aggregated by raw municipality name to
    avoid normalizing the name on every hourly row.
    """
    readings_df = add_pushdown_barrier(
        weather.select(DAY, "concelho", "temperatura_c", "chuva_mm"), DAY
    )
    pre_aggregated_df = readings_df.groupBy(DAY, "concelho").agg(
        F.sum("temperatura_c").alias("degrees"),
        count("temperatura_c").alias("hours"),
        F.max("temperatura_c").alias("peak"),
        F.sum("chuva_mm").alias("rain"),
    )
    keyed_df = pre_aggregated_df.withColumn(MUNICIPALITY, normalize_text("concelho"))
    return (
        add_pushdown_barrier(keyed_df, MUNICIPALITY)
        .groupBy(DAY, MUNICIPALITY)
        .agg(
            ratio(F.sum("degrees"), F.sum("hours")).alias("temp_media"),
            F.max("peak").alias("temp_max"),
            F.sum("rain").alias("precipitacao_total_mm"),
        )
    )


def aggregate_capacity_by_parish(points: DataFrame) -> DataFrame:
    """Count silver points and sum their litres per parish key. A point counts once per container."""
    return points.groupBy(PARISH).agg(
        count("*").alias("num_ecopontos_cml"),
        F.sum(coalesce("capacidade_litros", lit(0))).alias("capacidade_total_litros"),
    )


def compute_point_capacity(points: DataFrame, containers: DataFrame) -> DataFrame:
    """Add the parish key, container row count and total litres to each landed point.

    Containers are aggregated per site before the join to avoid a many-to-many fan-out when a site
    code is shared by many points and many containers.
    """
    site_totals_df = containers.groupBy("cod_sig").agg(
        count("*").alias("containers"),
        F.sum(to_int("contentor_total_litros")).alias("litres"),
    )
    keyed_df = points.withColumn(PARISH, normalize_text("fre_ab"))
    return fill_nulls_with_zero(
        keyed_df.join(site_totals_df, "cod_sig", "left"), ["containers", "litres"]
    )


def aggregate_landed_capacity(landed: TableSource) -> DataFrame:
    """Compute :func:`aggregate_capacity_by_parish` directly from the landed tables.

    This avoids materializing every point-container pair.
    """
    points_df = compute_point_capacity(
        landed["council_points"], landed["route_containers"]
    )
    measures = {
        "num_ecopontos_cml": greatest("containers", lit(1)),
        "capacidade_total_litros": F.col("litres"),
    }
    return sum_by(points_df.withColumns(measures), [PARISH], list(measures))


def attach_capacity(parishes: DataFrame, capacity: DataFrame) -> DataFrame:
    """Add each parish's point count, capacity in litres and residents per point."""
    capacity_df = capacity.select(
        F.col(PARISH).alias("freguesia_norm"),
        F.col("num_ecopontos_cml").alias("num_ecopontos"),
        F.col("capacidade_total_litros").alias("capacidade_instalada_litros"),
    )
    joined_df = fill_nulls_with_zero(
        parishes.join(capacity_df, "freguesia_norm", "left"), capacity_df.columns[1:]
    )
    residents_per_point = safe_ratio(
        F.col("populacao_residente_distrito"), F.col("num_ecopontos")
    )
    return joined_df.withColumn("ratio_hab_por_ecoponto", residents_per_point)


def attach_incidents(parish_months: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``complaints``, a map of date to the parish's counts, for days with complaints."""
    keyed_df = daily.withColumnRenamed(PARISH, "freguesia_norm")
    monthly_df = pack_by_month(keyed_df, "freguesia_norm", "data_ref", "complaints")
    return parish_months.join(monthly_df, ["freguesia_norm", MONTH_COLUMN], "left")


def attach_weather(parish_months: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``weather``, a map of date to the municipality's weather, for days with readings."""
    monthly_df = pack_by_month(daily.drop("temp_max"), MUNICIPALITY, DAY, "weather")
    return parish_months.join(monthly_df, [MUNICIPALITY, MONTH_COLUMN], "left")


def build_daily_analysis(
    geography: DataFrame,
    incidents: DataFrame,
    capacity: DataFrame,
    weather: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Build the fact table of complaints, capacity, population and weather per day and parish.

    Complaints and readings are aggregated per day map-side, so busy parishes do not skew the
    joins. All joins run at parish or parish-month grain, and the dense daily rows, mostly zeros,
    are only generated after the last shuffle. The parishes are counted eagerly to size the
    partitions, so that no task generates more rows than it can sort in memory on write.
    """
    parishes_df = attach_capacity(geography, capacity)
    spine_df = build_month_spine(
        parishes_df.withColumn(MUNICIPALITY, normalize_text("concelho")), period
    )
    complaints_df = aggregate_daily_incidents(incidents).filter(
        period.holds(F.col("data_ref"))
    )
    spine_df = attach_incidents(spine_df, complaints_df)
    spine_df = attach_weather(
        spine_df, aggregate_daily_weather(weather).filter(period.holds(F.col(DAY)))
    )

    day_complaints = F.col("complaints")[F.col(DAY)]
    day_weather = F.col("weather")[F.col(DAY)]
    count_cols = {
        target: coalesce(day_complaints[source], lit(0))
        for source, target in COMPLAINT_MEASURES.items()
    }
    weather_cols = {
        name: day_weather[name] for name in ("temp_media", "precipitacao_total_mm")
    }
    num_partitions = compute_num_partitions(
        geography, max(FACT_ROWS_PER_TASK // max(period.days, 1), 1)
    )
    daily_df = explode_months_to_days(
        spine_df, period, ["codigoine", "freguesia"], DAY, num_partitions
    )
    return daily_df.withColumns(
        {**date_parts(DAY), **count_cols, **weather_cols}
    ).select(*FACT_COLUMNS)


def build_daily_analysis_from_landed(
    landed: TableSource, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Build the fact table in one plan over the landed tables, without writing silver tables."""
    views = SilverViews(landed)
    return build_daily_analysis(
        views.geography,
        views.incidents,
        aggregate_landed_capacity(landed),
        views.weather,
        period,
    )


def build_daily_analysis_from_silver(
    warehouse: Warehouse, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Build the fact table from the stored silver tables, reading only rows in the period."""
    geography_df, incidents_df, points_df, weather_df = warehouse.read_all(
        [
            silver.GEOGRAPHY_TABLE,
            silver.INCIDENTS_TABLE,
            silver.COUNCIL_POINTS_TABLE,
            silver.WEATHER_TABLE,
        ],
        period,
    )
    incidents_df = incidents_df.filter(period.holds(F.col("data_ocorrencia")))
    weather_df = weather_df.filter(period.holds(F.col(DAY)))
    return build_daily_analysis(
        geography_df,
        incidents_df,
        aggregate_capacity_by_parish(points_df),
        weather_df,
        period,
    )


def write_fact(
    warehouse: Warehouse, fact_df: DataFrame, by_day: bool = False
) -> DataFrame:
    """Overwrite the fact table. Monthly partitions are faster to build, daily ones to merge into.

    :func:`build_daily_analysis` leaves each task with few months, so neither layout needs a shuffle.
    """
    return warehouse.replace(
        FACT_TABLE, fact_df, PartitionLayout(F.col(DAY), monthly=not by_day)
    )


def report_sort_order() -> list[Column]:
    """Return the report sort order: date descending, then parish, then municipality as tiebreaker."""
    return [desc(DAY), asc_nulls_last("freguesia"), asc_nulls_last("concelho")]


def export_parquet(fact_df: DataFrame, uri: str) -> None:
    """Overwrite the Parquet export. Reading its files in name order yields rows in report order.

    The weekday columns are derived from the date, so they are dropped before the shuffle and
    recomputed after it. A parish's rows then differ in little but the date, so the shuffle data
    compresses well.
    """
    weekday_cols = {
        name: col for name, col in date_parts(DAY).items() if name in FACT_COLUMNS
    }
    sorted_df = (
        fact_df.drop(*weekday_cols)
        .repartitionByRange(
            compute_num_partitions(fact_df, FACT_ROWS_PER_TASK), *report_sort_order()
        )
        .sortWithinPartitions(*report_sort_order())
        .withColumns(weekday_cols)
        .select(fact_df.columns)
    )
    publish(
        fact_df.sparkSession, uri, sorted_df.write.option("compression", "zstd").parquet
    )


def get_recent_activity(fact_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first parish-days with complaints in report order, numbered from 1."""
    preview_cols = [DAY, "freguesia", "num_ecopontos", "total_queixas_diarias"]
    recent_df = (
        fact_df.filter(F.col("total_queixas_diarias") > 0)
        .orderBy(*report_sort_order())
        .limit(num_rows)
    )
    row_no = row_number().over(Window.orderBy(*report_sort_order()))
    return recent_df.select(row_no.alias("row_no"), *preview_cols)


def write_gold_tables(warehouse: Warehouse, period: Period = REPORTING_PERIOD) -> None:
    """Overwrite the calendar, fact table and export, reading only stored silver tables."""
    spark = warehouse.spark

    def publish_fact() -> None:
        fact_df = write_fact(
            warehouse, build_daily_analysis_from_silver(warehouse, period)
        )
        export_parquet(fact_df, warehouse.path(EXPORT_DIR))

    run_concurrently(
        spark,
        publish_fact,
        lambda: warehouse.replace(CALENDAR_TABLE, build_calendar(spark, period)),
    )


def read_export(warehouse: Warehouse) -> DataFrame:
    """Read the exported fact table."""
    return warehouse.read(EXPORT_DIR, FACT_SCHEMA)


def build_gold(
    spark: SparkSession, warehouse_uri: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Run the gold job, from stored silver tables to the export, and return a preview of it."""
    warehouse = Warehouse(spark, warehouse_uri)
    write_gold_tables(warehouse, period)
    return get_recent_activity(read_export(warehouse))


def gold_daily_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily parish fact table."""
    return write_fact(
        Warehouse.scratch(spark),
        build_daily_analysis_from_landed(ParquetTables(spark, data_dir)),
    )


def gold_publish_and_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, run the gold job on them and preview the latest activity."""
    warehouse = Warehouse.scratch(spark)
    silver.write_silver_tables(ParquetTables(spark, data_dir), warehouse)
    return build_gold(spark, warehouse.root)


def gold_calendar_coverage(
    spark: SparkSession,
    data_dir: str,
    start: date = REPORTING_PERIOD.start,
    end: date = REPORTING_PERIOD.end,
) -> DataFrame:
    """Write the calendar and count source rows per day, to tell inactivity from missing data."""
    views = SilverViews.over(spark, data_dir)
    sources = {
        "incident_rows": views.incidents.select(filing_date().alias(DAY)),
        "weather_rows": views.weather.select(DAY),
    }
    coverage_df = Warehouse.scratch(spark).replace(
        CALENDAR_TABLE, build_calendar(spark, Period(start, end))
    )
    for count_col, source_df in sources.items():
        coverage_df = coverage_df.join(
            count_by(add_pushdown_barrier(source_df), [DAY], count_col), DAY, "left"
        )
    return fill_nulls_with_zero(coverage_df, list(sources))


def parish_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installed capacity per parish key, including keys that match no parish."""
    return aggregate_landed_capacity(ParquetTables(spark, data_dir))


def daily_parish_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint counts per day and parish key."""
    return aggregate_daily_incidents(SilverViews.over(spark, data_dir).incidents)


def daily_municipal_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather aggregates per day and municipality key."""
    return aggregate_daily_weather(SilverViews.over(spark, data_dir).weather)
