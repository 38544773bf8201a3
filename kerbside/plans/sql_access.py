"""Register the silver and gold tables in the catalog for SQL access from other sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.text import NORMALIZE_FUNCTION_NAME, register_functions
from kerbside.plans import gold, silver
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse

# Maps each published table to the column whose distinct normalized values serve as a sanity check.
NAME_COLUMNS = {
    silver.GEOGRAPHY_TABLE: "freguesia",
    silver.INCIDENTS_TABLE: "freguesia",
    silver.COUNCIL_POINTS_TABLE: "nome_freguesia_original",
    silver.WEATHER_TABLE: "concelho",
    silver.COLLECTION_ROUTES_TABLE: "tipo_residuo",
    silver.COMMUNITY_POINTS_TABLE: "amenity",
    gold.CALENDAR_TABLE: "dia_semana",
    gold.FACT_TABLE: "freguesia",
}


def register_catalog_objects(warehouse: Warehouse) -> None:
    """Register the eight tables and the normalization function for the lifetime of the catalog."""
    warehouse.register(list(NAME_COLUMNS))
    register_functions(warehouse.spark, lasting=True)


def summarize_catalog_tables(spark: SparkSession) -> DataFrame:
    """Count each table's rows and distinct name keys, querying it by name from a new session."""
    count_queries = [
        f"SELECT '{table}' AS table_name, count(*) AS row_count,"
        f" count(DISTINCT {NORMALIZE_FUNCTION_NAME}({column})) AS name_keys FROM {table}"
        for table, column in NAME_COLUMNS.items()
    ]
    new_session = spark.newSession()
    new_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return new_session.sql(" UNION ALL ".join(count_queries))


def warehouse_sql_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the silver and gold tables, then summarize them from another session."""
    warehouse = Warehouse.scratch(spark)
    silver.write_silver_tables(ParquetTables(spark, data_dir), warehouse)
    gold.write_gold_tables(warehouse)
    register_catalog_objects(warehouse)
    return summarize_catalog_tables(spark)
