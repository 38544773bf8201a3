"""Read and write the bronze CSV format: header row, UTF-8 with a BOM, and doubled quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.operators.relational import conform_to_schema
from kerbside.storage.publishing import publish

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Multiline CSV files are not splittable, so file size determines the size of a read task.
MAX_RECORDS_PER_FILE = 200_000
# Spark packs read tasks by bytes (up to 32 small files by default), so gzip files get a lower cap.
MAX_RECORDS_PER_GZIP_FILE = 50_000

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default, the reader treats NUL as an escape character and drops it from quoted values.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": "true",
    "charToEscapeQuoteEscaping": '"',
}
# Otherwise Spark applies one file's header to all files and silently misaligns their columns.
CSV_READ_OPTIONS["enforceSchema"] = "false"


def write_csv(df: DataFrame, uri: str, bom: bool = True, gzip: bool = False) -> None:
    """Overwrite a CSV dataset. Strings round-trip, except that empty strings are written as null.

    Spark cannot write a byte-order mark, so it is prepended to the first column name.
    With ``gzip``, the same content is written to ``.csv.gz`` files, which are read the same way.
    """
    if bom:
        first_column, *other_columns = df.columns
        df = df.toDF(BYTE_ORDER_MARK + first_column, *other_columns)
    max_records = MAX_RECORDS_PER_GZIP_FILE if gzip else MAX_RECORDS_PER_FILE
    writer = df.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=max_records
    )
    publish(
        df.sparkSession,
        uri,
        writer.option("compression", "gzip" if gzip else "none").csv,
    )


def read_csv_text(spark: SparkSession, uri: str) -> DataFrame:
    """Read a CSV file or directory with every column as a string.

    The read fails if headers differ between files or contain an empty or duplicate column name.
    """
    return spark.read.options(**CSV_READ_OPTIONS).csv(uri)


def read_csv(
    spark: SparkSession, uri: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory, applying ``schema`` by column name or else inferring types.

    Spark applies a schema by position. Matching by name tolerates reordered and missing columns,
    and preserves leading zeros in codes that schema inference would parse as numbers.
    """
    if schema is None:
        return spark.read.options(**CSV_READ_OPTIONS, inferSchema=True).csv(uri)
    return conform_to_schema(read_csv_text(spark, uri), schema)
