"""Archive web pages as ZIP-packaged WARC files (WACZ) and read them back."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    regexp_extract,
    reverse,
    sha1,
    split,
    struct,
    when,
)

from kerbside.functions.text import empty_as_null
from kerbside.llm.corpus import read_table, sanitize_text
from kerbside.llm.task_io import resolve_filesystem, map_rows
from kerbside.llm.wacz_reader import read_index, read_records
from kerbside.llm.warc_records import encode_record
from kerbside.operators.joins import salted_join
from kerbside.storage.files import join_uri, make_folder
from kerbside.storage.scratch import new_scratch_folder, materialize_to_table

MIN_REVISIT_BYTES = 1000
MANIFEST_SCHEMA = "archive string, records bigint"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class PackageWriter:
    """Writes a partition as WACZ packages. The limits cap package size and in-memory index size."""

    folder: str
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    most_bytes: int = 1 << 30
    most_records: int = 100_000
    gzip_level: int = 3

    def __call__(self, pages: Iterator[dict]) -> Iterator[dict]:
        for first_page in pages:
            yield self._write_package(chain([first_page], pages))

    def _write_package(self, pages: Iterator[dict]) -> dict:
        archive = f"{self.folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
        index_lines = []
        page_lines = []
        file_system, path = resolve_filesystem(archive)
        with file_system.open_output_stream(path, buffer_size=1 << 20) as stream:
            with zipfile.ZipFile(stream, "w") as package:
                resources = [
                    _write_member(
                        package,
                        "archive/data.warc.gz",
                        self._records(pages, index_lines, page_lines),
                    ),
                    _write_member(package, "indexes/index.cdxj", sorted(index_lines)),
                    _write_member(package, "pages/pages.jsonl", page_lines),
                ]
                metadata = {
                    "profile": "data-package",
                    "wacz_version": "1.1.1",
                    "resources": resources,
                }
                package.writestr("datapackage.json", json.dumps(metadata))
        return {"archive": archive, "records": len(index_lines)}

    def _records(
        self, pages: Iterator[dict], index_lines: list, page_lines: list
    ) -> Iterator[bytes]:
        """Yield encoded records up to the limits, appending to ``index_lines`` and ``page_lines``."""
        captured_utc = self.captured_at.astimezone(UTC)
        date = f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}"
        timestamp = f"{captured_utc:%Y%m%d%H%M%S}"
        offset = 0
        page_lines.append(
            _to_json_line(
                {"format": "json-pages-1.0", "id": "pages", "title": "All pages"}
            )
        )
        for page in pages:
            fields, block = _build_record(page, date)
            record = encode_record(fields, block, self.gzip_level)
            url = fields["WARC-Target-URI"]
            entry = {
                "url": url,
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": "200",
                "digest": fields["WARC-Payload-Digest"],
                "filename": "data.warc.gz",
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_escape_url(page['sort_key'])} {timestamp} ".encode()
                + _to_json_line(entry)
            )
            page_lines.append(_to_json_line({"url": url, "ts": date}))
            yield record
            offset += len(record)
            if offset >= self.most_bytes or len(index_lines) >= self.most_records:
                return


def archive_pages(
    pages: DataFrame, writer: PackageWriter, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return the folder's manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id (then URL) is stored, and the others become revisit records. Null html becomes an empty
    payload, a null or empty URL becomes ``urn:page:<id>``, and a null id ranks lowest. Duplicate
    rows produce duplicate records, and empty input produces no packages.

    A package is only visible once it is listed in the manifest, which Spark commits with the task.
    Orphan files left by failed or retried tasks are therefore never read.
    """
    spark = pages.sparkSession
    payload = sanitize_text("html").cast("binary")
    page_id = col("page_id").cast("bigint")
    urn = concat_ws(":", lit("urn:page"), page_id)
    url = coalesce(empty_as_null(sanitize_text("url")), urn)
    page = struct(page_id.alias("id"), url.alias("url"), sha1(payload).alias("digest"))
    captures = pages.select(page.alias("page"), payload.alias("payload"))

    large_pages = captures.filter(length("payload") >= min_revisit_bytes)
    large_pages = materialize_to_table(
        large_pages.select("page", "page.digest").distinct()
    )
    digest_groups = large_pages.groupBy("digest").agg(
        F.max("page").alias("original"), count("*").alias("n")
    )
    duplicates = salted_join(
        large_pages, digest_groups.filter(col("n") > 1), ["digest"]
    )
    revisits = materialize_to_table(
        duplicates.filter(col("page") != col("original")).drop("digest", "n")
    )

    records = captures.join(revisits, "page", "left").withColumn(
        "sort_key", _surt_key("page.url")
    )
    make_folder(spark, writer.folder)
    manifest = map_rows(records, writer, MANIFEST_SCHEMA)
    manifest.write.mode("append").parquet(join_uri(writer.folder, "manifest"))
    return read_manifest(spark, writer.folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(archive, records)`` for each package :func:`archive_pages` committed to a folder."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(join_uri(folder, "manifest"))


def describe_payloads(records: DataFrame) -> DataFrame:
    """Compute each record's payload size and SHA-1, resolving revisits to the original response."""
    fields = col("fields")
    summaries = materialize_to_table(
        records.select(
            fields["warc-page-id"].try_cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            fields["warc-target-uri"].alias("url"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = summaries.filter(~is_revisit)
    originals = responses.select(
        "response", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    ).distinct()
    revisits = summaries.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = salted_join(revisits, originals, ["response"], keep_unmatched=True)
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the packages back, and summarise each record's payload."""
    writer = PackageWriter(new_scratch_folder(spark, "archives"))
    archives = archive_pages(read_table(spark, data_dir, "pages"), writer)
    return describe_payloads(read_records(read_index(archives))).drop("url")


def _surt_key(url_col: str) -> Column:
    """Build the SURT index sort key: ``http://www.Example.org/a`` becomes ``org,example)/a``."""
    url_pattern = r"(?s)^https?://(?:www\.)?([^/?#]*)/?([^#]*)"
    host, path_and_query = (
        regexp_extract(lower(url_col), url_pattern, group) for group in (1, 2)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    return when(host == "", lower(url_col)).otherwise(
        concat(reversed_host, lit(")/"), path_and_query)
    )


def _escape_url(url: str) -> str:
    """Percent-encode a URL, including spaces and line breaks, to prevent header injection."""
    return quote(url, safe=punctuation)


def _record_id(page: dict) -> str:
    name = f"{page['id']} {page['digest']} {page['url']}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _build_record(row: dict, date: str) -> tuple[dict, bytes]:
    page = row["page"]
    original = row["original"]
    http_header = HTTP_HEADER_TEMPLATE % len(row["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return fields, http_header + row["payload"]
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original),
        "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return fields | revisit_fields, http_header


def _to_json_line(value: dict) -> bytes:
    return json.dumps(value).encode() + b"\n"


def _write_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Stream an uncompressed member into a package and return its ``datapackage.json`` entry."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }
