"""Column profiling for bronze tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from kerbside.operators.relational import quoted_col, count_by, union_all
from kerbside.storage.bronze import TABLE_TO_DATASET
from kerbside.storage.tables import ParquetTables


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per table and column."""
    value_counts = union_all(
        counts.withColumn("table_name", lit(name))
        for name, df in tables.items()
        for counts in _count_column_values(df)
    )
    is_null = col("is_null")
    frequency = col("times")
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(is_null, frequency)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max("length").alias("max_length"),
    )


def _count_column_values(df: DataFrame) -> Iterator[DataFrame]:
    """Yield DataFrames with one row per column and distinct value, and its count in ``times``.

    Columns of the same type are counted in one pass. Partial aggregation runs before the shuffle,
    so even a heavily skewed value is shuffled only once per task.
    """
    null_length = lit(None).cast("int")
    for data_type in dict.fromkeys(dict(df.dtypes).values()):
        columns = [
            quoted_col(name)
            for name, column_type in df.dtypes
            if column_type == data_type
        ]
        unpivoted = df.unpivot([], columns, "column_name", "value")
        length = F.length("value") if data_type == "string" else null_length
        value_stats = {"is_null": isnull("value"), "length": length}
        yield count_by(unpivoted, unpivoted.columns, "times").withColumns(
            value_stats
        ).drop("value")
    # Add a zero-count null row per column so that empty tables still appear in the profile.
    column_names = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    yield column_names.withColumns(
        {"times": lit(0), "is_null": lit(True), "length": null_length}
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven bronze tables that the silver layer reads."""
    tables = ParquetTables(spark, data_dir)
    return profile_columns({name: tables[name] for name in TABLE_TO_DATASET})
