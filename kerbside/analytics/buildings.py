"""Building counts by height and residents per building, derived from census data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from kerbside.functions.numbers import ratio
from kerbside.operators.relational import join_null_safe
from kerbside.sources.census import extract_census, to_typed_cells
from kerbside.sources.geography import extract_geography
from kerbside.storage.scratch import materialize_to_table
from kerbside.storage.tables import ParquetTables

# Census indicator codes for buildings by height and for residents by sex and age.
BUILDINGS, RESIDENTS = "0012582", "0011638"
TOTAL = "T"
CODE = "codigoine"
YEAR = "ano_referencia"


def summarise_building_stock(cells: DataFrame) -> DataFrame:
    """Aggregate buildings by municipality and height class, including the total class.

    Uses each indicator's latest year for the municipality.
    """
    latest_years = cells.groupBy(CODE, "varcd").agg(F.max(YEAR).alias(YEAR))
    latest_cells = materialize_to_table(
        join_null_safe(cells.distinct(), latest_years, latest_years.columns, "semi")
    )
    both_sexes = (col("dim_3") == TOTAL) | (col("dim_3_t") == "HM")
    residents = (
        latest_cells.filter(
            (col("varcd") == RESIDENTS) & both_sexes & (col("dim_4") == TOTAL)
        )
        .groupBy(CODE)
        .agg(F.sum("valor").alias("residents"))
    )
    height_counts = (
        latest_cells.filter((col("varcd") == BUILDINGS) & isnotnull("dim_3"))
        .groupBy(CODE, col("dim_3").alias("height_class"), YEAR)
        .agg(F.sum("valor").alias("buildings"))
    )
    totals = height_counts.filter(col("height_class") == TOTAL).select(
        CODE, "buildings"
    )
    joined = height_counts.join(totals.toDF(CODE, "total"), CODE, "left").join(
        residents, CODE, "left"
    )
    return joined.select(
        *height_counts.columns,
        ratio(col("buildings"), col("total")).alias("share"),
        "residents",
        ratio(col("residents"), col("total")).alias("residents_per_building"),
    )


def municipal_building_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return building counts by municipality and height from the recorded census API responses."""
    responses = ParquetTables(spark, data_dir)["api_replies"]
    cells = extract_census(responses, extract_geography(responses).rows).rows
    return summarise_building_stock(to_typed_cells(cells))
