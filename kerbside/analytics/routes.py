"""Collection route analytics: coverage, weekday schedules and networks of connected routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    size,
    struct,
)

from kerbside.functions.dates import minute_of_day, weekday_no
from kerbside.functions.schedule import parse_weekdays
from kerbside.functions.text import normalize_text
from kerbside.operators.components import connected_components
from kerbside.operators.relational import (
    count_by,
    add_pushdown_barrier,
    join_null_safe,
    fill_nulls_with_zero,
)
from kerbside.plans import silver
from kerbside.plans.gold import filing_date
from kerbside.plans.silver import SilverViews
from kerbside.schemas import PARISH
from kerbside.storage.scratch import materialize, materialize_to_table
from kerbside.storage.tables import ParquetTables

ROUTE, RULE = "id_circuito", "circuito_regra"


def prepare_containers(containers: DataFrame) -> DataFrame:
    """Add the route id, parish key and litres (0 if null) to landed container rows."""
    return containers.withColumns(
        {
            ROUTE: col("circuito_codigo"),
            PARISH: normalize_text("ponto_recolha_freguesia"),
            "litres": coalesce("contentor_total_litros", lit(0.0)),
        }
    )


def with_weekdays(containers: DataFrame) -> DataFrame:
    """Add a ``weekdays`` array parsed from each row's schedule rule.

    Parsing is expensive and a few rules cover many rows, so each distinct rule is parsed only once.
    """
    rules = (
        containers.select(RULE).distinct().withColumn("weekdays", parse_weekdays(RULE))
    )
    return join_null_safe(containers, materialize_to_table(rules), [RULE], "left")


def summarise_routes(containers: DataFrame) -> DataFrame:
    """Aggregate rows, stops, parishes, litres and the most frequent schedule category per route."""
    route_containers = prepare_containers(containers).dropna(subset=ROUTE)
    totals = route_containers.groupBy(ROUTE).agg(
        count("*").alias("container_rows"),
        count_distinct("cod_sig").alias("stops"),
        count_distinct(PARISH).alias("parishes_served"),
        F.sum("litres").alias("total_litres"),
    )
    category_counts = count_by(
        route_containers, [ROUTE, silver.schedule_category().alias("category")], "rows"
    )
    main_category = min_by("category", struct(-col("rows"), "category")).alias(
        "main_category"
    )
    return totals.join(category_counts.groupBy(ROUTE).agg(main_category), ROUTE)


def explode_collection_days(containers: DataFrame) -> DataFrame:
    """Explode each container row into one row per scheduled ``weekday_no``."""
    scheduled = with_weekdays(prepare_containers(containers))
    return scheduled.withColumn("weekday_no", explode("weekdays"))


def compute_weekly_capacity(containers: DataFrame) -> DataFrame:
    """Compute installed litres and weekly collected litres per parish and waste type."""
    group_cols = [PARISH, "contentor_residuo"]
    litres = col("litres")
    days_per_week = size("weekdays")
    scheduled = with_weekdays(prepare_containers(containers))
    return scheduled.groupBy(group_cols).agg(
        F.sum(litres).alias("installed_litres"),
        F.sum(litres * days_per_week).alias("weekly_litres"),
        count_if(days_per_week == 0).alias("unscheduled_rows"),
    )


def summarise_service_by_weekday(
    geography: DataFrame, incidents: DataFrame, containers: DataFrame
) -> DataFrame:
    """Aggregate scheduled litres, routes and complaints for all seven weekdays of each parish."""
    join_keys = [PARISH, "weekday_no"]
    service = (
        explode_collection_days(containers)
        .groupBy(join_keys)
        .agg(
            F.sum("litres").alias("scheduled_litres"),
            count_distinct(ROUTE).alias("routes"),
        )
    )
    incidents_with_weekday = incidents.withColumn(
        "weekday_no", weekday_no(filing_date())
    )
    complaint_counts = (
        add_pushdown_barrier(
            incidents_with_weekday.select(*join_keys, "is_pedido_recolha")
        )
        .groupBy(join_keys)
        .agg(
            count("*").alias("complaints"),
            F.sum("is_pedido_recolha").alias("collection_requests"),
        )
    )
    all_weekdays = explode(sequence(lit(1), lit(7)))
    parish_weekdays = silver.get_parish_keys(geography).withColumn(
        "weekday_no", all_weekdays
    )
    joined = parish_weekdays.join(service, join_keys, "left").join(
        complaint_counts, join_keys, "left"
    )
    return fill_nulls_with_zero(
        joined, joined.drop(*join_keys).columns
    ).withColumnRenamed(PARISH, "freguesia_norm")


def find_route_networks(containers: DataFrame) -> DataFrame:
    """Assign each route to a network: a connected component of routes that share stops.

    A network is identified by its lowest route id. Each route at a stop is linked only to that
    stop's lowest route id, which gives the same components as linking every pair, with at most one
    edge per route-stop row.
    """
    route_stops = containers.select(col("circuito_codigo").alias(ROUTE), "cod_sig")
    route_stops = route_stops.dropna(subset=ROUTE)
    stops = materialize(
        route_stops.dropna().groupBy("cod_sig").agg(F.min(ROUTE).alias("target"))
    )
    edges = route_stops.join(stops, "cod_sig").select(
        col(ROUTE).alias("source"), "target"
    )
    assigned_stop_counts = count_by(stops, [col("target").alias(ROUTE)], "stops")
    routes = materialize(
        route_stops.select(ROUTE)
        .distinct()
        .join(connected_components(edges).toDF(ROUTE, "component"), ROUTE, "left")
        .join(assigned_stop_counts, ROUTE, "left")
        .withColumn("component", coalesce("component", ROUTE))
    )
    networks = routes.groupBy("component").agg(
        F.min(ROUTE).alias("network_id"),
        count("*").alias("network_routes"),
        coalesce(F.sum("stops"), lit(0)).alias("network_stops"),
    )
    return routes.join(networks, "component").drop("component", "stops")


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each collection route."""
    return summarise_routes(ParquetTables(spark, data_dir)["route_containers"])


def route_weekday_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection weekdays and route start time for each container row."""
    collection_days = explode_collection_days(
        ParquetTables(spark, data_dir)["route_containers"]
    )
    start_minute = minute_of_day("circuito_hora_inicio").alias("start_minute")
    return collection_days.select("objectid", "weekday_no", ROUTE, start_minute)


def weekly_collection_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly collection capacity in litres by parish and waste type."""
    return compute_weekly_capacity(ParquetTables(spark, data_dir)["route_containers"])


def weekday_service_vs_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled collection with complaints by parish and weekday."""
    views = SilverViews.over(spark, data_dir)
    return summarise_service_by_weekday(
        views.geography, views.incidents, views.landed["route_containers"]
    )


def route_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of routes that share stops and must therefore be replanned together."""
    return find_route_networks(ParquetTables(spark, data_dir)["route_containers"])
