"""Encode and decode individual WARC records."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping

GZIP_WBITS = zlib.MAX_WBITS | 16
BLANK_LINE = b"\r\n\r\n"
HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
CHUNKED_ENCODING_PATTERN = re.compile(rb"(?im)^transfer-encoding:[ \t]*chunked")
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")


def encode_record(fields: Mapping[str, object], block: bytes, gzip_level: int) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, BLANK_LINE, block, BLANK_LINE]), gzip_level, GZIP_WBITS
    )


def decode_record(data: bytes) -> tuple[dict[str, str], bytes | None, bytes]:
    """Return a record's fields keyed by lower-case name, its HTTP header if any, and its payload.

    The record may be gzipped. Raises ``ValueError`` or ``zlib.error`` if it is corrupt.
    """
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, GZIP_WBITS)
    header, _, rest = data.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError("not a complete WARC record")
    block = rest[:length]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_header, body, *_ = [*HTTP_HEADER_END_PATTERN.split(block, maxsplit=1), b""]
    return (
        fields,
        http_header,
        (
            _decode_chunked_body(body)
            if CHUNKED_ENCODING_PATTERN.search(http_header)
            else body
        ),
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, returning it unchanged if it cannot be parsed.

    Some crawlers decode the chunks but keep the ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    while size_line := CHUNK_SIZE_PATTERN.match(body, position):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[size_line.end() : size_line.end() + size])
        position = min(size_line.end() + size + len(b"\r\n"), len(body))
    return body
