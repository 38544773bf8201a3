"""Read folders of CSV files with differing headers, and infer column types to show schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, posexplode, when
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.functions.dates import to_local_timestamp
from kerbside.functions.text import classify
from kerbside.operators.relational import conform_to_schema, spread
from kerbside.sources.catalog import INCIDENT_FILE
from kerbside.sources.replies import HTTP_OK, ExtractResult
from kerbside.sources.tabular import decode_files, read_tabular_files
from kerbside.storage.bronze import BronzeStore
from kerbside.storage.csv_files import read_csv, write_csv
from kerbside.storage.tables import ParquetTables

# Numeric patterns for type inference. Zero-padded values such as 007 are codes, not numbers.
INTEGER_PATTERN = r"^(?!0\d)-?\d{1,18}\z"
DECIMAL_PATTERN = r"^(?!0\d)-?\d{1,18}(?:\.\d+)?\z"


def filter_csv_downloads(downloads: DataFrame) -> DataFrame:
    """Return ``(download_id, payload)`` for every successful CSV download."""
    is_successful = (col("status") == HTTP_OK) & col("payload").isNotNull()
    files = downloads.filter(is_successful & (col("media_type") == "text/csv"))
    return files.select("download_id", "payload")


def write_payloads(files: DataFrame, id_column: str, uri: str) -> None:
    """Write each ``payload``, plus a newline, to a new folder partitioned by ``id_column``."""
    text_payloads = files.select(id_column, col("payload").cast("string"))
    text_payloads.write.partitionBy(id_column).text(uri)


def read_csv_folder(spark: SparkSession, uri: str, schema: StructType) -> ExtractResult:
    """Read all files under a folder, mapping each file to the schema by its own header.

    Rows include their file's ``path`` and any ``name=value`` partition columns in that path.
    """
    files = spark.read.format("binaryFile").load(uri).drop("modificationTime", "length")
    files = files.withColumnRenamed("content", "payload").withColumn(
        "is_workbook", lit(False)
    )
    return read_tabular_files(files, schema)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the non-null count and narrowest matching type for each column of each CSV file."""
    file_key_columns = files.drop("payload").columns
    records = decode_files(spread(files).withColumn("is_workbook", lit(False)))
    cells = records.select(
        *file_key_columns, "row_no", posexplode("cells").alias("position", "cell")
    )
    is_header = col("row_no") == 0
    non_null_count = col("filled")
    value = when(~is_header, col("cell"))
    type_checks = {
        "bigint": value.rlike(INTEGER_PATTERN),
        "double": value.rlike(DECIMAL_PATTERN),
        "timestamp": to_local_timestamp(value).isNotNull(),
    }
    column_stats = cells.groupBy(
        *file_key_columns, (col("position") + 1).alias("column_no")
    ).agg(
        F.max(when(is_header, coalesce("cell", lit("")))).alias("column_name"),
        count(value).alias("filled"),
        *[count_if(check).alias(name) for name, check in type_checks.items()],
    )
    candidates = [
        (non_null_count == 0, "empty"),
        *[(col(name) == non_null_count, name) for name in type_checks],
    ]
    return column_stats.withColumn(
        "inferred_type", classify(candidates, "string")
    ).drop(*type_checks)


def csv_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downloaded CSV files to a folder and read it as a single incidents table.

    Unreadable files are recorded in the error table next to that folder.
    """
    bronze = BronzeStore.scratch(spark)
    folder = bronze.path("downloads")
    write_payloads(
        filter_csv_downloads(ParquetTables(spark, data_dir)["downloads"]),
        "download_id",
        folder,
    )
    rows, errors = read_csv_folder(spark, folder, INCIDENT_FILE)
    bronze.record_errors("downloads", errors.withColumnRenamed("path", "request_key"))
    return conform_to_schema(
        rows, StructType([schemas.DOWNLOADS["download_id"], *INCIDENT_FILE])
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each downloaded CSV file from all of its values."""
    return infer_column_types(
        filter_csv_downloads(ParquetTables(spark, data_dir)["downloads"])
    )


def bronze_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the council points, which contain messy free text, to CSV and read them back."""
    uri = BronzeStore.scratch(spark).path("ecopontos")
    write_csv(ParquetTables(spark, data_dir)["council_points"], uri)
    return read_csv(spark, uri, schemas.COUNCIL_POINTS)
