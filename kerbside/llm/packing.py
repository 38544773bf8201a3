"""Online, bounded-space bin packing of tokenised documents into training sequences.

Each task keeps a bounded number of open sequence buffers. A document goes into the fullest buffer
it fits in. If it fits in none, the fullest buffer is emitted and a new one is opened (Csirik and
Johnson, "Bounded space on-line bin packing: best is better than first", 2001). Buffers still open
when a task ends are merged with those of other tasks, level by level. Only the tokens in these
buffers are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    inline,
    isnotnull,
    isnull,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.corpus import read_table, iter_text_slices, sanitize_text
from kerbside.llm.task_io import (
    broadcast_with_code,
    batch_rows_by_size,
    configure_arrow_batch_size,
)
from kerbside.llm.tokenizing import ID_TYPE, Encoder
from kerbside.operators.relational import union_all
from kerbside.storage.scratch import materialize_to_table

END_OF_DOCUMENT_ID = 1
# A sequence id bit-packs the merge level, the task id within that level, and a counter.
LEVEL_SHIFT, TASK_SHIFT = 56, 28

get_free_space = attrgetter("room")


class DocumentChunk(NamedTuple):
    """A contiguous range of token ids from one document."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class SequenceBuffer:
    """Accumulates the chunks of one training sequence and tracks its free space."""

    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    def take(self, chunk: DocumentChunk) -> DocumentChunk:
        """Append as much of a chunk as fits and return the remainder."""
        head, remainder = chunk.cut(self.room)
        # Copy, because a view would keep the whole batch's ids in memory while this buffer is open.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


@dataclass(frozen=True)
class SequencePacker:
    """Best-fit packer for sequences of ``length`` tokens, with bounded memory and padding.

    A document is split if it is longer than a sequence, or to fill a buffer that would otherwise be
    emitted with more than ``most_padding`` free tokens. Set ``most_padding`` to ``length`` to
    disable the latter. Each merge task holds the open buffers of ``fan_in`` tasks.
    """

    length: int = 2048
    open_windows: int = 128
    most_padding: int = 16
    fan_in: int = 32

    def __post_init__(self) -> None:
        if min(self.length, self.open_windows, self.fan_in - 1) < 1:
            raise ValueError(
                "length and open_windows must be at least 1, and fan_in at least 2"
            )

    def pack(
        self, chunks: Iterable[DocumentChunk], is_last: bool
    ) -> Iterator[tuple[SequenceBuffer, bool]]:
        """Pack chunks and yield ``(buffer, is_open)`` pairs. The final merge closes all buffers."""
        buffers: list[SequenceBuffer] = []
        for chunk in chunks:
            yield from ((buffer, False) for buffer in self._place(chunk, buffers))
        while buffers:
            yield (
                self._close_fullest(buffers) if is_last else buffers.pop(0)
            ), not is_last

    def _place(
        self, chunk: DocumentChunk, buffers: list[SequenceBuffer]
    ) -> Iterator[SequenceBuffer]:
        """Add a chunk to the open buffers, kept sorted by free space, and yield any that close."""
        while size := len(chunk.ids):
            best_fit_idx = bisect_left(buffers, size, key=get_free_space)
            if best_fit_idx < len(buffers):
                buffer = buffers.pop(best_fit_idx)
            elif size >= self.length or len(buffers) < self.open_windows:
                buffer = SequenceBuffer(self.length)
            elif buffers[0].room > self.most_padding:
                buffer = buffers.pop(0)
            else:
                yield buffers.pop(0)
                buffer = SequenceBuffer(self.length)
            chunk = buffer.take(chunk)
            if buffer.room:
                insort(buffers, buffer, key=get_free_space)
            else:
                yield buffer

    def _close_fullest(self, buffers: list[SequenceBuffer]) -> SequenceBuffer:
        """Close the fullest buffer, filling it from the emptiest since the input is exhausted."""
        fullest = buffers.pop(0)
        while buffers and fullest.room > self.most_padding:
            remainder = fullest.take(buffers[-1].pieces.pop())
            if len(remainder.ids):
                buffers[-1].pieces.append(remainder)
            buffers[-1].room = self.length - sum(
                len(chunk.ids) for chunk in buffers[-1].pieces
            )
            if not buffers[-1].pieces:
                buffers.pop()
        return fullest


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    packer: SequencePacker = SequencePacker(),
    end_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenise ``(doc_id, text)`` rows and pack them into ``(sequence_id, token_ids, pieces)``.

    Every token appears exactly once. ``token_ids`` holds little-endian unsigned 32-bit integers,
    without padding. ``pieces`` lists the chunks as ``(doc_id, start, length, doc_tokens, offset)``.
    Each document ends with ``end_token_id``, so null or empty text yields only that token. Rows
    with null or duplicate ids are each packed in full. Empty input gives empty output. The
    sequences are materialised, so their ids stay stable if an executor is lost.
    """
    spark = docs.sparkSession
    doc_id_type = docs.select("doc_id").dtypes[0][1]
    chunk_ddl = f"doc_id {doc_id_type}, start bigint, length bigint, doc_tokens bigint, offset bigint"
    schema = StructType.fromDDL(
        f"sequence_id bigint, token_ids binary, pieces array<struct<{chunk_ddl}>>, open_in bigint"
    )
    arrow_schema = to_arrow_schema(schema)
    configure_arrow_batch_size(spark)
    # Workers keep broadcast values between tasks, so the encoder's word cache is reused too.
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = packer.pack(
            _encode_documents(batches, broadcast_encoder.value, end_token_id),
            is_last=False,
        )
        return batch_rows_by_size(
            _serialize_sequences(buffers, 0, TaskContext.get().partitionId()),
            arrow_schema,
        )

    def merge_level(open_sequences: DataFrame, level: int, is_last: bool) -> DataFrame:
        def merge_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            sorted_chunks = sorted(
                _deserialize_chunks(group), key=lambda chunk: -len(chunk.ids)
            )
            rows = _serialize_sequences(
                packer.pack(sorted_chunks, is_last), level, key[0].as_py()
            )
            return pa.Table.from_batches(
                batch_rows_by_size(rows, arrow_schema), arrow_schema
            )

        grouped = open_sequences.withColumn(
            "open_in", floor(col("open_in") / packer.fan_in)
        )
        return grouped.groupBy("open_in").applyInArrow(merge_group, schema)

    texts = docs.select(
        col("doc_id").alias("doc_id"), sanitize_text().cast("binary").alias("text")
    )
    levels = [materialize_to_table(texts.mapInArrow(pack_partition, schema))]
    while (max_task_id := levels[-1].agg(F.max("open_in")).first()[0]) is not None:
        open_sequences = levels[-1].filter(isnotnull("open_in"))
        levels.append(
            materialize_to_table(
                merge_level(open_sequences, len(levels), max_task_id < packer.fan_in)
            )
        )
    broadcast_encoder.destroy()
    return union_all(levels).filter(isnull("open_in")).drop("open_in")


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk with its document and sequence offsets, token ids and their CRC-32."""
    bytes_per_token = ID_TYPE.itemsize
    chunk_token_ids = substring(
        "token_ids",
        col("offset") * bytes_per_token + 1,
        col("length") * bytes_per_token,
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        *["doc_id", "start", "length"],
        crc32(chunk_token_ids).alias("ids_crc32"),
        *["doc_tokens", "sequence_id", "offset"],
        chunk_token_ids.alias("token_ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each chunk."""
    sequences = pack_documents(read_table(spark, data_dir, "documents"), Encoder())
    return unpack_sequences(sequences).drop("token_ids")


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_token_id: int
) -> Iterator[DocumentChunk]:
    end_token = np.array([end_token_id], ID_TYPE)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][row_slice].to_pylist())
            for doc_id, token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                yield DocumentChunk(
                    doc_id,
                    0,
                    len(token_ids) + 1,
                    np.concatenate([token_ids, end_token]),
                )


def _serialize_sequences(
    buffers: Iterator[tuple[SequenceBuffer, bool]], level: int, task_id: int
) -> Iterator[dict]:
    for index, (buffer, is_open) in enumerate(buffers):
        chunk_metadata, offset = [], 0
        for chunk in buffer.pieces:
            chunk_metadata.append(
                (chunk.doc_id, chunk.start, len(chunk.ids), chunk.doc_tokens, offset)
            )
            offset += len(chunk.ids)
        yield {
            "sequence_id": level << LEVEL_SHIFT | task_id << TASK_SHIFT | index,
            "token_ids": b"".join(chunk.ids.tobytes() for chunk in buffer.pieces),
            "pieces": chunk_metadata,
            "open_in": task_id if is_open else None,
        }


def _deserialize_chunks(sequences: pa.Table) -> Iterator[DocumentChunk]:
    for sequence in sequences.sort_by("sequence_id").to_pylist():
        token_ids = np.frombuffer(sequence["token_ids"], ID_TYPE)
        for chunk in sequence["pieces"]:
            chunk_token_ids = token_ids[
                chunk["offset"] : chunk["offset"] + chunk["length"]
            ]
            yield DocumentChunk(
                chunk["doc_id"], chunk["start"], chunk["doc_tokens"], chunk_token_ids
            )
