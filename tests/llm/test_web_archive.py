"""Tests for writing and range-reading WACZ archives. The pages and corrupt data are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import subprocess
import sys
import tracemalloc
import zipfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException

from kerbside.llm.wacz_reader import find_archives, read_index, read_records
from kerbside.llm.web_archive import PackageWriter, archive_pages, archive_round_trip
from kerbside.llm.zip_directory import read_member_lines, members
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, generate_text, write_corpus


class ByteCountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size: int = -1) -> bytes:
        data = super().read(size)
        self.bytes_read += len(data)
        return data


def build_zip(
    contents: dict[str, bytes], deflated: tuple = (), comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.comment = comment
        for name, data in contents.items():
            zip_file.writestr(
                name, data, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return buffer.getvalue()


def response(body: bytes, headers: bytes = b"") -> bytes:
    block = b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n" + body
    folded_field = b"Content-Type: application/http;\r\n msgtype=response"
    warc_header = b"WARC/1.0\r\nWARC-Type: response\r\n" + folded_field
    return warc_header + b"\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(block),
        block,
    )


def build_index(records: list[bytes], filename: str) -> bytes:
    lines, offset = [b"!meta 0 {}"], 0
    for n, record in enumerate(records):
        entry = {
            "url": f"u{n}",
            "filename": filename,
            "offset": str(offset),
            "length": len(record),
        }
        lines.append(b"org,example)/ 20260101000000 " + json.dumps(entry).encode())
        offset += len(record)
    return b"\n".join(lines)


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_zip_members_without_reading_contents(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "big": b"PK\x05\x06" * 500_000,
        "empty": b"",
        "pasta/ação": b"some more bytes",
    }
    data = build_zip(contents, comment=b"PK\x05\x06" + b"not the real end" * 3)
    assert (b"PK\x06\x06" in data) == zip64
    source = ByteCountingFile(data)
    zip_members = list(members(pa.PythonFile(source, "r")))
    assert {
        member.name: data[member.start : member.start + member.size]
        for member in zip_members
    } == contents
    assert source.bytes_read < 70_000


@pytest.mark.parametrize("kept", [slice(0), slice(-5), slice(40, None)])
def test_rejects_truncated_zip(kept):
    with pytest.raises(ValueError):
        list(members(pa.BufferReader(build_zip({"a": b"x" * 100})[kept])))


@pytest.mark.parametrize("step", [1, 3, 4, 50])
def test_each_index_line_belongs_to_one_split(step):
    text = b"one\ntwo\n\na longer line\nlast"
    file = pa.BufferReader(build_zip({"index": text, "next": b"other"}))
    member = next(members(file))
    splits = [
        read_member_lines(file, member, start, start + step)
        for start in range(0, len(text) + 1, step)
    ]
    assert [line for split in splits for line in split] == text.split(b"\n")


def count_gzip_lines(data: bytes) -> Counter:
    file = pa.BufferReader(build_zip({"index.gz": data}, deflated=("index.gz",)))
    return Counter(read_member_lines(file, next(members(file)), 0, None))


@pytest.mark.parametrize("kept", [1, 10, -1])
def test_rejects_truncated_index_even_at_line_boundary(kept):
    with pytest.raises(ValueError, match="cut off"):
        count_gzip_lines(gzip.compress(b"first\n") + gzip.compress(b"second\n")[:kept])


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7, 400])
def test_decompression_preserves_data_across_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr("kerbside.llm.zip_directory.CHUNK_BYTES", chunk_bytes)
    blocks = b"one\n" * 100, b"", b"two\n" * 100
    assert count_gzip_lines(b"".join(map(gzip.compress, blocks))) == {
        b"one": 100,
        b"two": 100,
    }


def test_reads_highly_compressed_index_in_bounded_memory():
    line = b"x" * 9_999
    data = gzip.compress((line + b"\n") * 5_000)
    tracemalloc.start()
    line_counts, (_, peak_bytes) = (
        count_gzip_lines(data),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert line_counts == {line: 5_000}
    assert peak_bytes < 4_000_000


def test_payloads_round_trip_across_packages_and_splits(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", generate_text(0, 300_000)]
    texts += [generate_text(n, n) for n in range(40)]
    header_injection_url = "http://www.example.org/a é\r\nWARC-Type: x"
    pages = [(n, header_injection_url, text) for n, text in enumerate(texts)]
    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    writer = PackageWriter(str(tmp_path), most_records=5)
    archives_df = archive_pages(create_df(spark, pages, "pages"), writer)
    records = read_records(
        read_index(archives_df, split_bytes=300), split_bytes=1000
    ).collect()
    assert sorted(
        (int(r.fields["warc-page-id"]), r.payload.decode()) for r in records
    ) == [(n, text or "") for n, text in enumerate(texts)]
    assert {record.fields["warc-type"] for record in records} == {"response"}

    for row in archives_df.collect():
        with zipfile.ZipFile(row.archive) as package:
            assert package.testzip() is None
            assert (
                package.read("indexes/index.cdxj").count(b"org,example)/")
                == row.records
                <= 5
            )
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"


def test_writer_unpickles_without_kerbside_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['kerbside'] = None; pickle.load(sys.stdin.buffer)"
    pickled_writer = cloudpickle.dumps(PackageWriter(str(tmp_path)))
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled_writer, check=True
    )


def test_large_duplicates_become_revisit_records_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(n, None, large_html) for n in (None, 2499, *range(2500))]
    pages += [
        (3000, "", small_html),
        (3001, "u", small_html),
        (3002, "u", None),
        (3003, "u", ""),
    ]

    def build_expected_row(
        page_id: int | None, _: str | None, html: str | None
    ) -> tuple:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 2499
        type_and_reference = ("revisit", 2499) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    actual = archive_round_trip(spark, write_corpus(tmp_path, pages=pages)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*page) for page in pages
    )


def test_reads_third_party_packages(spark, tmp_path: Path):
    chunked_record = response(
        b"3\r\nchu\r\n4\r\nnked\r\n0\r\n\r\n", b"Transfer-Encoding: chunked\r\n"
    )
    plain_records = [response(b"plain"), chunked_record]
    gzipped_records = [
        gzip.compress(response(b"lost"))[:-9],
        gzip.compress(response(b"gzipped")),
    ]
    index_blocks = build_index(gzipped_records, "b.warc.gz").partition(b"u1")
    contents = {
        "archive/a.warc": b"".join(plain_records),
        "archive/b.warc.gz": b"".join(gzipped_records),
        "indexes/a.cdxj": build_index(plain_records, "a.warc"),
        "indexes/b.cdx.gz": b"".join(map(gzip.compress, index_blocks)),
    }
    (tmp_path / "a crawl.wacz").write_bytes(
        build_zip(contents, deflated=("indexes/a.cdxj",))
    )
    index_df = read_index(find_archives(spark, str(tmp_path)))
    actual = [
        (record.payload, bool(record.failure))
        for record in read_records(index_df).collect()
    ]
    assert actual == [
        (b"plain", False),
        (b"chunked", False),
        (None, True),
        (b"gzipped", False),
    ]
    assert read_records(index_df.filter("url = 'u1'")).count() == 2


@pytest.mark.parametrize(
    "index_name, complaint",
    [("notes", "no index"), ("indexes/a.cdx", "no stored bytes")],
)
def test_raises_when_records_cannot_be_range_read(
    spark, tmp_path, index_name, complaint
):
    contents = {
        "archive/a.warc": response(b"x"),
        index_name: build_index([response(b"x")], "a.warc"),
    }
    (tmp_path / "a.zip").write_bytes(build_zip(contents, deflated=("archive/a.warc",)))
    with pytest.raises((ValueError, PySparkException), match=complaint):
        read_index(find_archives(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("offset, length", [(0, -1), (-1, 5), (1, 10_000), (0, None)])
def test_rejects_index_entry_outside_member_bounds(spark, tmp_path, offset, length):
    entry = json.dumps({"filename": "a.warc", "offset": offset, "length": length})
    contents = {
        "archive/a.warc": response(b"x"),
        "indexes/a.cdxj": f"key 0 {entry}".encode(),
    }
    (tmp_path / "a.wacz").write_bytes(build_zip(contents))
    with pytest.raises(PySparkException, match="no stored bytes"):
        read_index(find_archives(spark, str(tmp_path))).collect()
