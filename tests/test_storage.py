"""Tests for bronze CSV storage, warehouse tables and scratch space."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import assert_true, col

from kerbside import schemas
from kerbside.session import object_store_settings
from kerbside.storage import files
from kerbside.storage.csv_files import read_csv, write_csv
from kerbside.storage.scratch import new_scratch_folder, get_shared_folder
from kerbside.storage.warehouse import PartitionLayout, upsert_by
from tests.builders import to_multiset, rows, table

MIXED_TYPES_SCHEMA = schemas.schema(
    first=schemas.TEXT, number=schemas.REAL, id=schemas.WHOLE, last=schemas.TEXT
)


def assert_csv_round_trip(spark, values: list[tuple[str | None, float | None]]) -> None:
    uri = new_scratch_folder(spark, "csv")
    input_rows = [(text, number, n, text) for n, (text, number) in enumerate(values)]
    write_csv(spark.createDataFrame(input_rows, MIXED_TYPES_SCHEMA), uri)
    expected = Counter(
        (text or None, number, n, text or None) for text, number, n, _ in input_rows
    )
    assert rows(read_csv(spark, uri, MIXED_TYPES_SCHEMA)) == expected


def test_csv_round_trips_special_character_combinations(spark):
    special_chars = ["", "a", ",", '"', "\\", "\n", "\r", " ", "#", "\ufeff", "\0"]
    assert_csv_round_trip(
        spark, [("".join(chars), 0.1) for chars in product(special_chars, repeat=3)]
    )


FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
TOO_SLOW = HealthCheck.too_slow


@settings(
    max_examples=5, deadline=None, derandomize=True, suppress_health_check=[TOO_SLOW]
)
@given(
    st.lists(st.tuples(st.none() | st.text(), st.none() | FINITE_FLOATS), min_size=30)
)
def test_csv_round_trips_arbitrary_text_and_numbers(spark, values):
    assert_csv_round_trip(spark, values)


def test_csv_output_has_bom_header_and_doubled_quotes(spark, tmp_path):
    df = spark.createDataFrame([('say "é"', "007")], "a string, b string").coalesce(1)
    for _ in range(2):
        write_csv(df, str(tmp_path / "out"))
    [csv_file] = (tmp_path / "out").glob("*.csv")
    assert csv_file.read_bytes() == 'a,b\n"say ""é""",007\n'.encode("utf-8-sig")


def test_landed_table_round_trips_as_gzipped_csv(spark, bronze):
    # Synthetic text with characters that need CSV quoting.
    complaint = {
        "dt_registo": "2025-07-01",
        "tipo": 'lixo, "é"\nna rua',
        "subseccao": "007",
    }
    incidents_df = table(spark, "incidents", *[complaint] * 1000).coalesce(1)
    bronze.land_table("incidents", incidents_df)
    [part_file] = Path(bronze.path("ocorrencias")).glob("part-*")
    csv_bytes = gzip.decompress(part_file.read_bytes())
    assert csv_bytes.startswith("dt_registo,".encode("utf-8-sig"))
    assert part_file.stat().st_size < len(csv_bytes) / 10
    assert rows(bronze["incidents"]) == rows(incidents_df)


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        'n,x,name\r\n1,2.5,"a, b"\r\n'.encode("utf-8-sig")
    )
    [row] = read_csv(spark, str(tmp_path / "in.csv")).collect()
    assert row.asDict() == {"n": 1, "x": 2.5, "name": "a, b"}


def test_empty_load_does_not_overwrite_existing_dataset(spark, bronze):
    bronze.land("numbers", spark.range(0))
    assert bronze.read("numbers").count() == 0
    bronze.land("numbers", spark.range(3))
    bronze.land("numbers", spark.range(0))
    assert bronze.read("numbers").count() == 3


def test_replaced_table_can_be_queried_by_name(spark, warehouse):
    for count in (5, 2):
        warehouse.replace("numbers", spark.range(count))
    assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 2


def test_row_counts_isolates_failures_per_table(spark, warehouse):
    warehouse.replace("good", spark.range(3))
    Path(warehouse.path("damaged")).mkdir()
    Path(warehouse.path("damaged"), "part.parquet").write_text(
        "made up for the test, not Parquet"
    )
    ok_row, *failed_rows = warehouse.row_counts(["good", "absent", "damaged"]).collect()
    assert tuple(ok_row) == ("good", 3, None)
    assert [row.row_count for row in failed_rows] == [None, None]
    assert all(row.failure for row in failed_rows)


def merge_days(warehouse, *changes: tuple[int, int]) -> None:
    dated_rows = [(date(2025, 1, day), n) for day, n in changes]
    changes_df = warehouse.spark.createDataFrame(dated_rows, "day date, n int")
    warehouse.merge("days", changes_df, PartitionLayout(col("day")), upsert_by(["day"]))


def test_late_row_rewrites_only_its_partition_once(warehouse):
    def list_data_files() -> set[tuple[str, str]]:
        return {
            path.parts[-2:]
            for path in Path(warehouse.root).rglob("stored_part=*/*.parquet")
        }

    merge_days(warehouse, (1, 10), (2, 20), (3, 30))
    files_before = list_data_files()
    merge_days(warehouse, (2, 21))
    merge_days(warehouse)
    assert [partition_dir for partition_dir, _ in list_data_files() - files_before] == [
        "stored_part=20250102000"
    ]
    assert rows(warehouse.read("days"), "n") == to_multiset((10,), (21,), (30,))


def test_staged_changes_are_isolated_and_cleaned_up(spark, warehouse):
    with pytest.raises(OSError), warehouse.staged(spark.range(2)) as outer_df:
        with warehouse.staged(spark.range(5)) as inner_df:
            assert inner_df.count() == 5
        assert outer_df.count() == 2
        raise OSError("a failure made up for the test")
    assert not list(Path(warehouse.root).rglob("*.parquet"))


@pytest.mark.parametrize("whole", [False, True])
def test_commit_interrupted_between_renames_is_recovered_on_next_access(
    warehouse, monkeypatch, whole
):
    def fail_on_rename_into_table(spark, uri, new_uri, original_rename=files.rename):
        if new_uri.startswith(warehouse.path("days")):
            raise OSError("a stop made up for the test")
        original_rename(spark, uri, new_uri)

    merge_days(warehouse, (1, 10), (2, 20))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "rename", fail_on_rename_into_table)
        if whole:
            warehouse.replace(
                "days", warehouse.read("days").withColumn("n", col("n") + 1)
            )
        merge_days(warehouse, (1, 11), (2, 21))
    assert rows(warehouse.read("days"), "n") == to_multiset((11,), (21,))


def test_failed_write_preserves_previous_version(spark, warehouse, bronze):
    failing_df = spark.range(8).withColumn(
        "check", assert_true(col("id") < 7).cast("string")
    )
    for store, overwrite in ((warehouse, warehouse.replace), (bronze, bronze.land)):
        overwrite("numbers", spark.range(3))
        with pytest.raises(Exception, match="is not true"):
            overwrite("numbers", failing_df)
        assert store.read("numbers").count() == 3
        overwrite("numbers", spark.range(5))
        assert store.read("numbers").count() == 5
        assert not any(Path(store.root, "_staging", "numbers").iterdir())


def test_files_with_reordered_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("tipo,freguesia\npragas,Belem\n")
    (tmp_path / "b.csv").write_text("freguesia,tipo\nBelem,pragas\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), schemas.INCIDENTS).collect()


def test_new_session_sees_updates_to_registered_table(spark, warehouse):
    warehouse.replace("lasting", spark.range(2))
    warehouse.register(["lasting"])
    new_session = spark.newSession()
    assert new_session.table("lasting").count() == 2
    warehouse.replace("lasting", spark.range(5))
    assert new_session.table("lasting").count() == 5


def test_object_store_settings():
    settings = object_store_settings("http://store.example", "eu-south-2")
    assert settings["spark.hadoop.fs.s3a.endpoint.region"] == "eu-south-2"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert object_store_settings() == {}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
