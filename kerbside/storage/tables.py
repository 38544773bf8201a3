"""Look up input tables by name."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.storage.files import join_uri


class TableSource(Protocol):
    """A lookup from table name to DataFrame, such as Parquet tables, bronze CSV or a dict."""

    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTables:
    """A table source that reads each table from a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return join_uri(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))
