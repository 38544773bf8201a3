"""The bronze layer: one CSV dataset per source, and an error table of failed requests."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.operators.relational import conform_to_schema
from kerbside.schemas import STATUS, TEXT
from kerbside.session import run_concurrently
from kerbside.storage import files
from kerbside.storage.csv_files import read_csv_text, write_csv
from kerbside.storage.publishing import commit_pending, publish
from kerbside.storage.scratch import new_scratch_folder
from kerbside.storage.tables import TableSource

# Maps each silver input table to its bronze dataset.
TABLE_TO_DATASET = {
    "parishes": "geografia",
    "census_cells": "populacao_escolaridade",
    "incidents": "ocorrencias",
    "council_points": "ecopontos",
    "route_containers": "circuitos",
    "weather_hours": "meteo",
    "map_nodes": "osm",
}

ERROR_COLUMNS = dict(
    service=TEXT, request_key=TEXT, varcd=TEXT, reason=TEXT, status=STATUS, failure=TEXT
)


@dataclass(frozen=True)
class BronzeStore:
    """Reads and writes the bronze datasets under a file-system URI."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> BronzeStore:
        """Create an empty bronze store in shared scratch space."""
        return cls(spark, new_scratch_folder(spark, "bronze"))

    def path(self, dataset: str) -> str:
        return files.join_uri(self.root, dataset)

    def land(self, dataset: str, df: DataFrame) -> None:
        """Overwrite a dataset, unless it already exists and the new data is empty.

        A source that has never returned rows gets a header-only dataset, so silver can still run.
        """
        commit_pending(self.spark, self.path(dataset))
        if not (files.exists(self.spark, self.path(dataset)) and df.isEmpty()):
            write_csv(df, self.path(dataset))

    def land_table(self, table: str, df: DataFrame) -> None:
        """Overwrite the dataset behind a silver input table with data ingested elsewhere.

        The copy is gzipped, since plain text is over ten times the size of a Parquet table.
        """
        renamed_df = df.withColumnsRenamed(schemas.MATERIAL_TAGS)
        write_csv(renamed_df, self.path(TABLE_TO_DATASET[table]), gzip=True)

    def land_tables(self, tables: TableSource) -> None:
        """Run :meth:`land_table` for all seven tables concurrently."""
        write_jobs = [
            partial(self.land_table, table, tables[table]) for table in TABLE_TO_DATASET
        ]
        run_concurrently(self.spark, *write_jobs)

    def read(self, dataset: str) -> DataFrame:
        """Read a raw dataset with every column as a string."""
        commit_pending(self.spark, self.path(dataset))
        return read_csv_text(self.spark, self.path(dataset))

    def __getitem__(self, table: str) -> DataFrame:
        """Read a table's dataset and conform it to the table's declared schema."""
        tag_to_column = {tag: column for column, tag in schemas.MATERIAL_TAGS.items()}
        # Drop free-form tags named like a material column, so only the mapped tag populates it.
        raw_df = self.read(TABLE_TO_DATASET[table]).drop(*schemas.MATERIAL_TAGS)
        return conform_to_schema(
            raw_df.withColumnsRenamed(tag_to_column), schemas.TABLES[table]
        )

    def record_errors(self, source: str, errors: DataFrame) -> None:
        """Overwrite one source's partition of the error table."""
        errors_df = conform_to_schema(errors, schemas.schema(**ERROR_COLUMNS))
        partition_path = files.join_uri(self.path("errors"), f"source={source}")
        publish(self.spark, partition_path, errors_df.write.parquet)

    def errors(self) -> DataFrame:
        """Return the failed requests from each source's latest ingestion run."""
        error_schema = schemas.schema(**ERROR_COLUMNS, source=TEXT)
        errors_df = self.spark.read.schema(error_schema).parquet(self.path("errors"))
        return errors_df.select("source", *ERROR_COLUMNS)
