"""Shared fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbside.session import build_session
from kerbside.storage.bronze import BronzeStore
from kerbside.storage.warehouse import Warehouse
from tests import awkward_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, so favour fast JIT compilation over peak speed.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST transitions exposes timestamps not handled as timezone-naive.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(test_data: Path) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Write the smallest dataset with synthetic edge cases appended and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        awkward_tables.load_with_edge_cases(small_dir),
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def bronze(spark: SparkSession, tmp_path: Path) -> BronzeStore:
    return BronzeStore(spark, str(tmp_path / "bronze"))
