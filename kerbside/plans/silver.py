"""Silver layer: six tables of landed data with typed columns, join keys and derived flags.

Column names are in Portuguese because reports depend on them: *distrito* is the district,
*concelho* the municipality and *freguesia* the parish.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from kerbside.functions.dates import to_local_date, to_local_timestamp
from kerbside.functions.numbers import to_int
from kerbside.functions.text import (
    classify,
    contains_any,
    keyword_flag,
    normalize_text,
    register_functions,
    to_join_key,
    trim_spaces,
    truthy,
)
from kerbside.operators.joins import salted_join
from kerbside.schemas import DAY, MUNICIPALITY, PARISH
from kerbside.session import run_concurrently
from kerbside.storage.bronze import BronzeStore
from kerbside.storage.tables import ParquetTables, TableSource
from kerbside.storage.warehouse import PartitionLayout, Warehouse

GEOGRAPHY_TABLE = "silver_dim_geografia"
INCIDENTS_TABLE = "silver_fact_ocorrencias"
COUNCIL_POINTS_TABLE = "silver_dim_ecopontos_cml"
WEATHER_TABLE = "silver_fact_meteo"
COLLECTION_ROUTES_TABLE = "silver_dim_circuitos_recolha"
COMMUNITY_POINTS_TABLE = "silver_dim_ecopontos_osm"

# Keywords in the complaint type that flag it as a collection request or a pest report.
COLLECTION_KEYWORDS = ("recolha",)
PEST_KEYWORDS = ("pragas", "doenças")

# Schedule classification rules in order of precedence, as (category, column, keywords).
SCHEDULE_CATEGORIES = (
    ("Diario", "circuito_periodicidade", ("Diário",)),
    ("Dias Uteis", "circuito_regra", ("2ª",)),
    ("Fim de Semana", "circuito_regra", ("domingo", "sábado")),
)
DEFAULT_SCHEDULE_CATEGORY = "Outros"

# Source tags for each material flag, in order of precedence.
MATERIAL_FLAGS = {
    "recicla_vidro": ("recycling_glass", "recycling_glass_bottles"),
    "recicla_papel": ("recycling_paper", "recycling_cardboard"),
    "recicla_plastico": (
        "recycling_plastic",
        "recycling_plastic_bottles",
        "recycling_plastic_packaging",
    ),
}

# The census cube's code for "all" in any dimension, and its label for both sexes.
CENSUS_ALL = "T"
CENSUS_BOTH_SEXES = "HM"


def is_both_sexes() -> Column:
    """Return whether a census cell covers both sexes, by code or by label. Never null."""
    return col("dim_3").eqNullSafe(CENSUS_ALL) | col("dim_3_t").eqNullSafe(
        CENSUS_BOTH_SEXES
    )


def filter_census_totals(census: DataFrame) -> DataFrame:
    """Filter to the grand-total cells: both sexes, all ages and all education levels."""
    is_all_ages = col("dim_4") == CENSUS_ALL
    is_all_education_levels = col("dim_5") == CENSUS_ALL
    return census.filter(is_both_sexes() & is_all_ages & is_all_education_levels)


def aggregate_population_by_area(census: DataFrame) -> DataFrame:
    """Sum the grand totals per ``geocod`` across all years and duplicates; null on int overflow."""
    total = F.sum(col("valor").cast("decimal(28,0)")).try_cast("int")
    return (
        filter_census_totals(census)
        .groupBy("geocod")
        .agg(total.alias("populacao_total"))
    )


def attach_population(parishes: DataFrame, population: DataFrame) -> DataFrame:
    """Inner join parishes to census areas on municipality code to add ``populacao_total``."""
    return parishes.join(population, to_join_key("codigoine") == to_join_key("geocod"))


def geography(parishes: DataFrame, census: DataFrame) -> DataFrame:
    """Return the parishes whose municipality has a census total, with a normalized name key.

    Despite its name, ``populacao_residente_distrito`` is the population of the municipality.
    """
    return attach_population(parishes, aggregate_population_by_area(census)).select(
        "codigoine",
        "distrito",
        "concelho",
        "freguesia",
        normalize_text("freguesia").alias("freguesia_norm"),
        col("populacao_total").alias("populacao_residente_distrito"),
    )


def get_parish_keys(parishes: DataFrame) -> DataFrame:
    """Return the parish dimension's distinct non-null name keys as ``freguesia_join_key``."""
    return parishes.select(col("freguesia_norm").alias(PARISH)).dropna().distinct()


def get_municipality_keys(parishes: DataFrame) -> DataFrame:
    """Return the parish dimension's distinct non-null municipality keys as ``concelho_norm``."""
    return (
        parishes.select(normalize_text("concelho").alias(MUNICIPALITY))
        .dropna()
        .distinct()
    )


def get_municipality_parish_pairs(parishes: DataFrame) -> DataFrame:
    """Return the parish dimension's distinct ``(concelho_norm, freguesia_join_key)`` pairs."""
    keys_df = parishes.select(normalize_text("concelho"), "freguesia_norm")
    return keys_df.toDF(MUNICIPALITY, PARISH).dropna().distinct()


def incidents(landed: DataFrame) -> DataFrame:
    """Return complaints with a non-null type, adding a timestamp, parish key and two topic flags."""
    return landed.filter(col("tipo").isNotNull()).select(
        to_local_timestamp(col("dt_registo")).alias("data_ocorrencia"),
        "tipo",
        "freguesia",
        col("latitude_subseccao").alias("latitude"),
        col("longitude_subseccao").alias("longitude"),
        normalize_text("freguesia").alias(PARISH),
        keyword_flag("tipo", COLLECTION_KEYWORDS).alias("is_pedido_recolha"),
        keyword_flag("tipo", PEST_KEYWORDS).alias("is_pragas"),
    )


def attach_containers(points: DataFrame, containers: DataFrame) -> DataFrame:
    """Left join points to container rows on site code. Unmatched points appear once, with nulls."""
    site_containers_df = containers.select(
        to_join_key("cod_sig").alias("cod_sig"),
        col("objectid").alias("container_id"),
        "contentor_total_litros",
        "contentor_residuo",
    )
    points = points.withColumn("cod_sig", to_join_key("cod_sig"))
    return salted_join(points, site_containers_df, ["cod_sig"], keep_unmatched=True)


def official_points(points: DataFrame, containers: DataFrame) -> DataFrame:
    """Return the council's recycling points, one row per container. Coordinates stay in metres."""
    return attach_containers(points, containers).select(
        col("objectid").alias("id_cml"),
        col("tprs_desc").alias("tipo_ecoponto"),
        col("top_mod_1").alias("morada"),
        col("fre_ab").alias("nome_freguesia_original"),
        normalize_text("fre_ab").alias(PARISH),
        col("y").alias("latitude"),
        col("x").alias("longitude"),
        to_int("contentor_total_litros").alias("capacidade_litros"),
        col("contentor_residuo").alias("tipo_residuo_contentor"),
    )


def weather(landed: DataFrame) -> DataFrame:
    """Return all hourly readings, including duplicates and revisions, with times cut to dates."""
    return landed.select(
        to_local_date(col("datetime")).alias("data_referencia"),
        "concelho",
        "temperatura_c",
        "chuva_mm",
        "vento_kmh",
        "umidade_relativa",
    )


def schedule_category() -> Column:
    """Classify a landed route row's free-text schedule into a broad category."""
    rules = [
        (contains_any(column, keywords), category)
        for category, column, keywords in SCHEDULE_CATEGORIES
    ]
    return classify(rules, DEFAULT_SCHEDULE_CATEGORY)


def collection_routes(containers: DataFrame) -> DataFrame:
    """Return the route and schedule of each container row. Routes are not deduplicated."""
    return containers.select(
        col("circuito_codigo").alias("id_circuito"),
        col("circuito_residuo").alias("tipo_residuo"),
        col("circuito_regra").alias("frequencia_texto"),
        col("circuito_periodicidade").alias("periodicidade_desc"),
        col("circuito_hora_inicio").alias("horario_coleta"),
        lower(trim_spaces("circuito_regra")).alias("frequencia_norm"),
        schedule_category().alias("periodicidade_categoria"),
    )


def community_points(nodes: DataFrame) -> DataFrame:
    """Return the OpenStreetMap recycling points with flags for the materials each accepts."""
    return nodes.select(
        "osm_id",
        col("lat").alias("latitude"),
        col("lon").alias("longitude"),
        "amenity",
        "recycling_type",
        *[truthy(*tags).alias(flag) for flag, tags in MATERIAL_FLAGS.items()],
    )


# Maps each silver table to its builder function and the landed tables it takes as input.
TABLE_BUILDERS = {
    GEOGRAPHY_TABLE: (geography, ("parishes", "census_cells")),
    INCIDENTS_TABLE: (incidents, ("incidents",)),
    COUNCIL_POINTS_TABLE: (official_points, ("council_points", "route_containers")),
    WEATHER_TABLE: (weather, ("weather_hours",)),
    COLLECTION_ROUTES_TABLE: (collection_routes, ("route_containers",)),
    COMMUNITY_POINTS_TABLE: (community_points, ("map_nodes",)),
}


@dataclass(frozen=True)
class SilverViews:
    """Lazy silver views over the landed tables, for jobs that do not need to materialize them."""

    landed: TableSource

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str) -> SilverViews:
        """Create views over a folder of landed Parquet tables."""
        return cls(ParquetTables(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        builder, input_tables = TABLE_BUILDERS[name]
        return builder(*[self.landed[table] for table in input_tables])

    @cached_property
    def geography(self) -> DataFrame:
        return self[GEOGRAPHY_TABLE]

    @cached_property
    def incidents(self) -> DataFrame:
        return self[INCIDENTS_TABLE]

    @cached_property
    def weather(self) -> DataFrame:
        return self[WEATHER_TABLE]


def write_silver_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one silver table. The two fact tables are partitioned by month to allow pruning.

    Each task writes its input rows to one file per month. Repartitioning by month first would
    produce fewer files, but shuffle several times the stored data size.
    """
    date_col = {INCIDENTS_TABLE: "data_ocorrencia", WEATHER_TABLE: DAY}.get(name)
    if date_col is None:
        return warehouse.replace(name, df)
    return warehouse.replace(name, df, PartitionLayout(col(date_col), monthly=True))


def write_silver_tables(landed: TableSource, warehouse: Warehouse) -> None:
    """Overwrite the six silver tables. They are independent, so they are written concurrently."""

    def write_table(name: str) -> None:
        write_silver_table(warehouse, name, SilverViews(landed)[name])

    register_functions(warehouse.spark)
    run_concurrently(
        warehouse.spark, *[partial(write_table, name) for name in TABLE_BUILDERS]
    )


def build_silver(spark: SparkSession, bronze_uri: str, warehouse_uri: str) -> DataFrame:
    """Run the silver job, from bronze CSV to six stored tables, and return their row counts."""
    warehouse = Warehouse(spark, warehouse_uri)
    write_silver_tables(BronzeStore(spark, bronze_uri), warehouse)
    return warehouse.row_counts(list(TABLE_BUILDERS))


def _build_and_write_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return write_silver_table(
        Warehouse.scratch(spark), name, SilverViews.over(spark, data_dir)[name]
    )


def silver_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the parish dimension."""
    return _build_and_write_table(spark, data_dir, GEOGRAPHY_TABLE)


def silver_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the complaints fact table."""
    return _build_and_write_table(spark, data_dir, INCIDENTS_TABLE)


def silver_council_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the official recycling points with their containers."""
    return _build_and_write_table(spark, data_dir, COUNCIL_POINTS_TABLE)


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the weather fact table."""
    return _build_and_write_table(spark, data_dir, WEATHER_TABLE)


def silver_collection_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the collection route dimension."""
    return _build_and_write_table(spark, data_dir, COLLECTION_ROUTES_TABLE)


def silver_community_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the community-mapped recycling points."""
    return _build_and_write_table(spark, data_dir, COMMUNITY_POINTS_TABLE)


def silver_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tables as bronze CSV, run the silver job on them and return the row counts."""
    bronze = BronzeStore.scratch(spark)
    bronze.land_tables(ParquetTables(spark, data_dir))
    return build_silver(spark, bronze.root, Warehouse.scratch(spark).root)
