"""Downloaded CSV files and workbooks. The damaged files in here are made up for the tests."""

from __future__ import annotations

from collections import Counter

from kerbside import schemas
from kerbside.sources import csv_folder
from tests.brute_force import parse_csv, incident_rows
from tests.builders import read_records, rows

SCHEMA = schemas.schema(name=schemas.TEXT, lat=schemas.REAL)


def test_types_are_inferred_from_all_values(spark):
    columns = {
        "Whole": (["-1", "0", ""], 2, "bigint"),
        "real": (["1", "0.5", "-2.25"], 3, "double"),
        "code": (["1", "007", "2"], 3, "string"),
        "long": (["1", "2", "9" * 19], 3, "string"),
        "padded": (["1", " 2", "3"], 3, "string"),
        "time": (["2025-01-31", "31-01-2025", "2025-01-31T10:00"], 3, "timestamp"),
        "no day": (["2025-01-31", "2025-02-31", ""], 2, "string"),
        "": (["", "", ""], 0, "empty"),
    }
    lines = [columns, *zip(*[values for values, _, _ in columns.values()])]
    payload = "\n".join(map(",".join, lines)).encode("utf-8-sig")
    files_df = spark.createDataFrame([(7, payload)], "id int, payload binary")
    assert rows(csv_folder.infer_column_types(files_df)) == Counter(
        (7, position, name, *column[1:])
        for position, (name, column) in enumerate(columns.items(), 1)
    )


def parse_downloaded_tables(tables_dir: str) -> dict[int, list[list[str]]]:
    return {
        download["download_id"]: parse_csv(download["payload"])
        for download in read_records(tables_dir, "downloads")
        if (download["status"], download["media_type"]) == (200, "text/csv")
    }


def test_folder_scan_returns_every_record(spark, medium_dir):
    tables = parse_downloaded_tables(medium_dir)
    expected = Counter(
        (download_id, *row)
        for download_id, table in tables.items()
        for row in incident_rows(table)
    )
    assert expected and rows(csv_folder.csv_folder_scan(spark, medium_dir)) == expected


def test_schema_inference_counts_all_non_empty_values(spark, medium_dir):
    expected = Counter(
        (
            download_id,
            index + 1,
            name,
            sum(any(record[index : index + 1]) for record in table[1:]),
        )
        for download_id, table in parse_downloaded_tables(medium_dir).items()
        for index, name in enumerate(table[0] if table else [])
    )
    actual_df = csv_folder.csv_schema_inference(spark, medium_dir)
    assert rows(actual_df.drop("inferred_type")) == expected
