"""Service levels and demographics per municipality, the grain at which population is available."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from kerbside.functions.numbers import ratio
from kerbside.functions.statistics import pearson
from kerbside.operators.ranking import add_rank_counts
from kerbside.operators.relational import (
    count_by,
    add_pushdown_barrier,
    join_null_safe,
    sum_by,
    fill_nulls_with_zero,
)
from kerbside.plans.gold import compute_point_capacity
from kerbside.plans.silver import CENSUS_ALL, SilverViews, is_both_sexes
from kerbside.schemas import PARISH
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import ParquetTables, TableSource

# Census (age, education) dimension codes that select the numerator of each population share.
SHARES = {
    "share_children": ("1", CENSUS_ALL),
    "share_elderly": ("5", CENSUS_ALL),
    "share_university": (CENSUS_ALL, "4"),
}
FACTORS = (*SHARES, "litres_per_inhabitant")


def compute_service_ratios(landed: TableSource) -> DataFrame:
    """Compute point, litre and complaint totals and population ratios per municipality code."""
    views = SilverViews(landed)
    capacity = (
        compute_point_capacity(landed["council_points"], landed["route_containers"])
        .groupBy(PARISH)
        .agg(count("*").alias("points"), F.sum("litres").alias("litres"))
    )
    parishes = (
        views.geography.select(
            "codigoine", "populacao_residente_distrito", "freguesia_norm"
        )
        .toDF("codigoine", "population", PARISH)
        .distinct()
        .join(capacity, PARISH, "left")
        .join(count_complaints_by_parish(views.incidents), PARISH, "left")
    )
    measures = ["points", "litres", "complaints"]
    population, points, litres, complaints = map(col, ["population", *measures])
    return sum_by(
        fill_nulls_with_zero(parishes, measures), ["codigoine", population], measures
    ).withColumns(
        {
            "inhabitants_per_point": ratio(population, points),
            "litres_per_inhabitant": ratio(litres, population),
            "complaints_per_1000": ratio(1000 * complaints, population),
        }
    )


def count_complaints_by_parish(incidents: DataFrame) -> DataFrame:
    """Count silver complaints per parish key across all dates, including null dates."""
    parish_keys = add_pushdown_barrier(incidents.select(PARISH))
    return count_by(parish_keys, parish_keys.columns, "complaints")


def compute_demographics(census: DataFrame) -> DataFrame:
    """Compute the resident count and population shares for each census area's latest year."""
    area_year_keys = ["geocod", "ano_referencia"]
    by_area = census.dropna(subset="geocod").groupBy("geocod")
    latest_years = by_area.agg(F.max("ano_referencia").alias("ano_referencia"))

    def sum_residents(age: str, education: str) -> Column:
        in_group = (col("dim_4") == age) & (col("dim_5") == education)
        return F.sum(when(in_group, col("valor")))

    total_residents = sum_residents(CENSUS_ALL, CENSUS_ALL)
    shares = [
        ratio(sum_residents(*codes), total_residents).alias(name)
        for name, codes in SHARES.items()
    ]
    cells = census.filter(is_both_sexes()).distinct()
    profiles = cells.groupBy(area_year_keys).agg(
        total_residents.alias("residents"), *shares
    )
    return join_null_safe(latest_years, profiles, area_year_keys, "left")


def correlate_factors(
    df: DataFrame, factor_cols: Sequence[str], outcome_col: str
) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each factor column with the outcome."""
    pairs = df.unpivot(
        col(outcome_col).alias("y"), list(factor_cols), "factor", "x"
    ).dropna()
    pairs = materialize(pairs)
    for col_name in ("x", "y"):
        mean_rank = col("ahead") + (col("tied") + 1) / 2
        ranked = add_rank_counts(pairs, ["factor"], [col_name]).withColumn(
            f"{col_name}_rank", mean_rank
        )
        pairs = ranked.drop("ahead", "tied")
    correlations = pairs.groupBy("factor").agg(
        count("*").alias("municipalities"),
        pearson(col("x"), col("y")).alias("pearson"),
        pearson(col("x_rank"), col("y_rank")).alias("spearman"),
    )
    all_factors = df.sparkSession.tvf.explode(lit(list(factor_cols))).toDF("factor")
    return fill_nulls_with_zero(
        all_factors.join(correlations, "factor", "left"), ["municipalities"]
    )


def municipal_service_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inhabitants per point, litres per inhabitant and complaints per 1,000 inhabitants."""
    return compute_service_ratios(ParquetTables(spark, data_dir))


def municipal_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age and education profile of each census area."""
    return compute_demographics(ParquetTables(spark, data_dir)["census_cells"])


def demographic_complaint_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the complaint rate with age, education and capacity across municipalities."""
    tables = ParquetTables(spark, data_dir)
    profiles = compute_demographics(tables["census_cells"]).withColumnRenamed(
        "geocod", "codigoine"
    )
    municipalities = compute_service_ratios(tables).join(profiles, "codigoine")
    return correlate_factors(municipalities, FACTORS, "complaints_per_1000")
