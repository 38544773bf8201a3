"""Locate the members of a ZIP or ZIP64 file using a few range reads."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 1 << 18

MAX_COMMENT_BYTES = 0xFFFF
SEE_ZIP64, ZIP64_FIELD = 0xFFFFFFFF, 1
IS_ENCRYPTED, NAME_IS_UTF8 = 1, 1 << 11


class ZipStructure(NamedTuple):
    """A fixed-size ZIP structure: its signature and the ``struct`` format of the required fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, position: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, position)
            or len(data) < position + self.size
        ):
            raise ValueError(
                f"no ZIP structure {self.signature!r} where one is expected"
            )
        return struct.unpack_from(self.layout, data, position)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.fields(file.read_at(self.size, offset))


END_OF_CENTRAL_DIR = ZipStructure(b"PK\x05\x06", "<10xHIIH")
ZIP64_LOCATOR = ZipStructure(b"PK\x06\x07", "<8xQ4x")
ZIP64_END_OF_CENTRAL_DIR = ZipStructure(b"PK\x06\x06", "<32xQQQ")
DIRECTORY_ENTRY = ZipStructure(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_HEADER = ZipStructure(b"PK\x03\x04", "<26xHH")


class ZipMember(NamedTuple):
    """A member's name, compression method and byte range within the ZIP file."""

    name: str
    method: int
    start: int
    size: int


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory. Raises ``ValueError`` on a corrupt file."""
    count, size, offset = _find_central_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    for _ in range(count):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            DIRECTORY_ENTRY.fields(directory, position)
        )
        name_start = position + DIRECTORY_ENTRY.size
        name_end = name_start + lengths[0]
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & NAME_IS_UTF8 else "cp437"
        )
        if flags & IS_ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _parse_zip64_extra(directory[name_end : name_end + lengths[1]])
        _, compressed_size, header_offset = [
            next(zip64_values, n) if n == SEE_ZIP64 else n
            for n in (file_size, compressed_size, header_offset)
        ]
        # The local header's name and extra field lengths may differ from the central directory's.
        start = (
            header_offset
            + LOCAL_HEADER.size
            + sum(LOCAL_HEADER.read(file, header_offset))
        )
        yield ZipMember(name, method, start, compressed_size)
        position = name_start + sum(lengths)


def read_member_lines(
    file: pa.NativeFile, member: ZipMember, begin: int, end: int | None
) -> Iterator[bytes]:
    """Yield the lines of a text member that start within its byte range ``[begin, end)``.

    Deflated and gzipped members are not splittable, so they must be read with ``begin=0`` and
    ``end=None``. Raises ``ValueError`` if the compressed data is truncated.
    """
    position = max(begin - 1, 0)
    member_end = member.start + member.size
    offsets = range(member.start + position, member_end, CHUNK_BYTES)
    chunks = (
        file.read_at(min(CHUNK_BYTES, member_end - offset), offset)
        for offset in offsets
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS, member.name)
    elif member.method != STORED:
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, zlib.MAX_WBITS | 16, member.name)
    for line in _split_lines(chunks):
        if end is not None and position >= end:
            return
        if position >= begin:
            yield line
        position += len(line) + 1


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset.

    The archive comment may contain the end-of-central-directory signature, so a match is only
    accepted if its declared comment ends exactly at the end of the file.
    """
    tail_size = min(
        file.size(), ZIP64_LOCATOR.size + END_OF_CENTRAL_DIR.size + MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    position = tail.rfind(
        END_OF_CENTRAL_DIR.signature,
        0,
        max(len(tail) - END_OF_CENTRAL_DIR.size + len(END_OF_CENTRAL_DIR.signature), 0),
    )
    while (
        position >= 0
        and position
        + END_OF_CENTRAL_DIR.size
        + END_OF_CENTRAL_DIR.fields(tail, position)[3]
        != len(tail)
    ):
        position = tail.rfind(END_OF_CENTRAL_DIR.signature, 0, position)
    if position < 0:
        raise ValueError("no end of a ZIP directory")
    locator_offset = position - ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(ZIP64_LOCATOR.signature, locator_offset):
        return ZIP64_END_OF_CENTRAL_DIR.read(
            file, *ZIP64_LOCATOR.fields(tail, locator_offset)
        )
    return END_OF_CENTRAL_DIR.fields(tail, position)[:3]


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_FIELD:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, 4)
        extra = extra[4 + size :]


def _inflate(chunks: Iterator[bytes], window_bits: int, name: str) -> Iterator[bytes]:
    """Decompress concatenated streams in bounded chunks, regardless of the compression ratio."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = None
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError(f"{name} is cut off")


def _split_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line
