"""Read ZIP-packaged web archives (WACZ) in place using range reads.

The ZIP central directory locates the WARC members and their CDXJ indexes. The indexes give each
record's offset within its member. WARC members are stored uncompressed, so each record maps to a
byte range of the package and no extraction is needed. The index is a DataFrame, so filtering it
first reads only the matching records, and the splits of a large package are read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    format_string,
    from_json,
    lit,
    raise_error,
    regexp_extract,
    sequence,
    when,
)

from kerbside.llm.task_io import resolve_filesystem, map_rows
from kerbside.llm.warc_records import decode_record
from kerbside.llm.zip_directory import STORED, ZipMember, read_member_lines, members
from kerbside.operators.relational import add_pushdown_barrier, spread
from kerbside.session import parallelism
from kerbside.storage.scratch import materialize_to_table

SPLIT_BYTES = 4 << 20
# Records separated by at most this many bytes are fetched in a single request.
MAX_GAP_BYTES = 64 << 10

INDEX_NAME_PATTERN = r"^indexes/.*\.cdxj?(\.gz)?$"
MEMBER_SCHEMA = "archive string, name string, method int, start bigint, size bigint"
ENTRY_SCHEMA = "url string, mime string, digest string, filename string, offset string, length string"
RECORD_SCHEMA = (
    "archive string, start bigint, fields map<string,string>, http_head binary, payload binary,"
    " failure string"
)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the URI of every package under a folder as ``(archive)``, without opening any file."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder, pathGlobFilter="*.{wacz,zip}").select(
        col("path").alias("archive")
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Return ``(archive, name, method, start, size)`` for the members of each distinct archive."""
    return map_rows(
        spread(archives.select("archive").dropna().distinct()),
        _iter_members,
        MEMBER_SCHEMA,
    )


def read_index(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return ``(archive, url, mime, digest, start, length)`` for each indexed record.

    To avoid silent data loss, this fails if a package is corrupt, has WARC members but no index, or
    has index entries that do not point into an uncompressed member.
    """
    zip_members = materialize_to_table(list_members(archives))
    indexes = zip_members.filter(col("name").rlike(INDEX_NAME_PATTERN))
    warcs = zip_members.filter(col("name").rlike("^archive/."))
    if unindexed := warcs.join(indexes, "archive", "anti").first():
        raise ValueError(f"{unindexed.archive} has no index")

    is_splittable = (col("method") == STORED) & ~col("name").endswith(".gz")
    split_starts = sequence(
        lit(0), when(is_splittable, col("size")).otherwise(0), lit(split_bytes)
    )
    splits = indexes.withColumn("begin", explode(split_starts))
    splits = splits.withColumn("end", when(is_splittable, col("begin") + split_bytes))
    lines = map_rows(spread(splits), _iter_index_lines, "archive string, line binary")

    entry_json = regexp_extract(col("line").cast("string"), r"(?s)^\S+ \S+ (\{.*)", 1)
    entries = add_pushdown_barrier(
        lines.withColumn("entry", from_json(entry_json, ENTRY_SCHEMA)), "entry"
    )
    joined = entries.withColumn("name", concat(lit("archive/"), "entry.filename")).join(
        warcs, ["archive", "name"], "left"
    )
    offset, length = (
        col("entry")[name].try_cast("bigint") for name in ("offset", "length")
    )
    is_in_bounds = (offset >= 0) & length.between(1, col("size") - offset)
    is_readable = (col("method") == STORED) & is_in_bounds
    error_message = format_string(
        "%s: the index leads to no stored bytes of %s", "archive", "name"
    )
    start = when(is_readable, col("start") + offset).otherwise(
        raise_error(error_message)
    )
    return joined.select(
        *["archive", "entry.url", "entry.mime", "entry.digest"],
        start.alias("start"),
        length.alias("length"),
    )


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return ``(archive, start, fields, http_head, payload, failure)`` for each index row.

    ``fields`` holds the WARC headers keyed by lower-case name. Revisit records have an empty
    payload. A corrupt record has ``failure`` set instead of its content and does not affect others.
    """
    ranges = index.select(
        "archive", "start", "length", floor(col("start") / split_bytes).alias("split")
    )
    partitioned = ranges.repartition(
        parallelism(index.sparkSession), "archive", "split"
    )
    return map_rows(
        partitioned.sortWithinPartitions("archive", "start"), _records, RECORD_SCHEMA
    )


def _iter_members(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        file_system, path = resolve_filesystem(row["archive"])
        with file_system.open_input_file(path) as file:
            try:
                yield from (row | member._asdict() for member in members(file))
            except ValueError as error:
                raise ValueError(f"{row['archive']}: {error}") from error


def _iter_index_lines(splits: Iterator[dict]) -> Iterator[dict]:
    for split in splits:
        file_system, path = resolve_filesystem(split["archive"])
        member = ZipMember(*itemgetter(*ZipMember._fields)(split))
        with file_system.open_input_file(path) as file:
            for line in read_member_lines(file, member, split["begin"], split["end"]):
                if line.strip() and not line.startswith(b"!"):
                    yield {"archive": split["archive"], "line": line}


def _records(ranges: Iterator[dict]) -> Iterator[dict]:
    for archive, archive_ranges in groupby(ranges, itemgetter("archive")):
        file_system, path = resolve_filesystem(archive)
        with file_system.open_input_file(path) as file:
            for group in _coalesce_ranges(archive_ranges):
                base_offset = group[0][0]
                data = file.read_at(
                    max(end for _, end in group) - base_offset, base_offset
                )
                for start, end in group:
                    record = _parse_record(
                        data[start - base_offset : end - base_offset]
                    )
                    yield {"archive": archive, "start": start, **record}


def _coalesce_ranges(ranges: Iterator[dict]) -> Iterator[list[tuple[int, int]]]:
    """Group each split's sorted byte ranges, starting a new group at gaps over ``MAX_GAP_BYTES``."""
    for _, split_ranges in groupby(ranges, itemgetter("split")):
        group = []
        for row in split_ranges:
            if group and row["start"] - group[-1][1] > MAX_GAP_BYTES:
                yield group
                group = []
            group.append((row["start"], row["start"] + row["length"]))
        yield group


def _parse_record(data: bytes) -> dict:
    try:
        return dict(zip(("fields", "http_head", "payload"), decode_record(data)))
    except (ValueError, zlib.error) as error:
        return {"failure": str(error)}
