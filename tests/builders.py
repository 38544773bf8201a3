"""Test data builders for input tables, recorded API responses, layer pages and workbooks."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import count
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside import schemas

# Non-nullable columns and the defaults used when a test omits them. IDs auto-increment.
ID_COLUMNS = ("line_no", "objectid", "osm_id", "reply_id", "page_id", "download_id")
COLUMN_DEFAULTS = {
    "distrito": "DISTRITO",
    "loaded_on": date(2025, 1, 1),
    "globalid": "id",
    "url": "https://files.example/",
    "fetched_at": datetime(2026, 1, 1),
}
_id_counter = count(10**6)


def build_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build the named input table, filling omitted columns with defaults or nulls."""
    filled = [
        {**dict.fromkeys(ID_COLUMNS, next(_id_counter)), **COLUMN_DEFAULTS, **record}
        for record in records
    ]
    return pa.Table.from_pylist(filled, to_arrow_schema(schemas.TABLES[name]))


def table(spark: SparkSession, name: str, *records: Mapping) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, records), schemas.TABLES[name])


def write_tables(
    output_dir: Path, records_by_table: Mapping[str, Iterable[Mapping]]
) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            build_arrow_table(name, records_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_records(input_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(input_dir, f"{name}.parquet")).to_pylist()


def records(columns: str, *values: tuple) -> list[dict]:
    """Build dicts from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def to_multiset(*values: tuple) -> Counter:
    return Counter(values)


def make_reply(
    service: str,
    request_key: str,
    body: object,
    status: int | None = 200,
    **extra_fields,
) -> dict:
    """Build a recorded API response. The body is serialised as JSON unless it is a str or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "service": service,
        "request_key": request_key,
        "body": text,
        "status": status,
        **extra_fields,
    }


def hourly(times: list, temperatures: list | None = None, **overrides: list) -> dict:
    """Build the body of an hourly weather response."""
    ones = [1] * len(times)
    series = {"rain": ones, "wind_speed_10m": ones, "relative_humidity_2m": ones}
    return {
        "hourly": {
            "time": times,
            "temperature_2m": temperatures or ones,
            **series,
            **overrides,
        }
    }


def page(
    layer_url: str, offset: int, body: object, status: int | None = 200, kind="points"
) -> dict:
    """Build a recorded layer page. An integer body generates that many features."""
    if isinstance(body, int):
        body = {
            "features": [{"attributes": {"OBJECTID": offset + n}} for n in range(body)]
        }
    return make_reply(
        "", "", body, status, layer_url=layer_url, kind=kind, result_offset=offset
    )


def workbook(rows_xml: str, shared_strings: str = "", properties: str = "") -> bytes:
    """Build an XLSX file with the given rows in its first sheet.

    The first sheet is stored as sheet2.xml. Styles 1 and 2 are date formats.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    targets = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "c": ("styles", "styles.xml"),
        "d": ("sharedStrings", "sharedStrings.xml"),
    }
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{rels_ns}/{kind}" Target="{target}"/>'
        for rel_id, (kind, target) in targets.items()
    )
    parts = {
        "workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}'
        '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "styles.xml": f"<styleSheet {main_xmlns}><numFmts>"
        '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;dias&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        "</cellXfs></styleSheet>",
        "sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()
