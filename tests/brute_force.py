"""Brute-force reference implementations of the library's distributed operations."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from datetime import datetime, timedelta
from html import unescape
from zipfile import ZipFile


def great_circle_distance_m(a: tuple, b: tuple) -> float:
    """Return the haversine distance in metres between two (latitude, longitude) points."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(min(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term, 1)))
    )


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a graph given as an edge list."""
    component_by_node: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    members_by_label = defaultdict(set)
    for member, label in pairs:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def parse_csv(payload: bytes) -> list[list[str]]:
    """Return the non-blank records of a CSV file, or an empty list if it is not valid UTF-8."""
    try:
        return list(
            filter(
                None, csv.reader(io.StringIO(payload.decode("utf-8-sig"), newline=""))
            )
        )
    except UnicodeDecodeError:
        return []


def parse_first_sheet(payload: bytes) -> list[list[str]]:
    """Parse the first sheet of an XLSX file with regexes. Only simple workbooks are supported."""
    if b"PK\x05\x06" not in payload:
        return []
    archive = ZipFile(io.BytesIO(payload))

    def find_all(pattern: str, part: str) -> list:
        return re.findall(pattern, archive.read(f"xl/{part}").decode(), re.DOTALL)

    first_sheet_id = find_all(r'r:id="(\w+)"', "workbook.xml")[0]
    sheet_path = find_all(
        rf'Id="{first_sheet_id}"[^>]*Target="([^"]+)"', "_rels/workbook.xml.rels"
    )[0]
    shared_strings = find_all(r"<t[^>]*>(.*?)</t>", "sharedStrings.xml")
    table = []
    for row in find_all(r"<row[^>]*>(.*?)</row>", sheet_path):
        table.append([""] * 26)
        for letter, attrs, cell_xml in re.findall(
            r'<c r="([A-Z])\d+"([^>]*)>(.*?)</c>', row, re.S
        ):
            value = re.sub(r"<[^>]+>", "", cell_xml)
            if 't="s"' in attrs:
                value = shared_strings[int(value)]
            elif ' s="' in attrs:
                value = str(
                    datetime(1899, 12, 30)
                    + timedelta(seconds=round(float(value) * 86400))
                )
            table[-1][ord(letter) - ord("A")] = unescape(value)
    return table


def incident_rows(table: list[list[str]]) -> list[tuple]:
    """Project the data rows of a parsed file onto the seven incident columns."""

    def parse_field(record: dict, name: str) -> str | float | None:
        text = record.get(name) or None
        if name.endswith("itude_subseccao"):
            return float(text) if re.fullmatch(r"-?[\d.]+", text or "") else None
        return text

    columns = "dt_registo area tipo subseccao latitude_subseccao longitude_subseccao freguesia"
    records = [dict(zip(map(str.lower, table[0]), record)) for record in table[1:]]
    return [
        tuple(parse_field(record, name) for name in columns.split())
        for record in records
    ]
