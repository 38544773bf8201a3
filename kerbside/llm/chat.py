"""Deduplicate chat logs and render them as training text using only built-in Spark functions.

A chat service logs the full history with every request, so a dialogue of n exchanges appears as n
cumulative snapshots, each a prefix of the next. Every turn gets a rolling hash of the conversation
up to that turn. A conversation whose final hash matches a proper prefix of another is a snapshot
and is dropped with an anti-join. There are no pairwise comparisons, so a first turn shared by
millions of conversations adds only one row to the join.

Turns are range-partitioned evenly, and only per-partition totals are carried between partitions.
This avoids skew: a very long conversation is spread over many tasks regardless of how its turns are
numbered, and is rendered as multiple rows of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    greatest,
    isnull,
    length,
    lit,
    max_by,
    octet_length,
    replace,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    try_add,
    unhex,
    when,
    xxhash64,
)

from kerbside.llm.corpus import read_table, sanitize_text
from kerbside.storage.scratch import materialize_to_table

TURNS_PER_PART = 1024
BYTES_PER_PART = 4 << 20
TURN_KEYS = ["conversation", "order"]
RANGE_KEYS = ["conversation", "range_no"]
PART_KEYS = ["conversation", "part"]
# The two halves of the 128-bit rolling hash.
HASH_COLUMNS = ["low", "high"]
DIGEST_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters that wrap each turn's role and content. Defaults to ChatML.

    Any of the ``markers`` found in a logged role or text is escaped by inserting a zero-width space
    after its first character, which prevents injection of fake turn boundaries.
    """

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    markers: Sequence[str] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        return concat(lit(self.before_role), self._defused(role), lit(self.before_text))

    def body(self, text: Column) -> Column:
        return concat(self._defused(text), lit(self.after_text))

    def _defused(self, text: Column) -> Column:
        for marker in self.markers:
            escaped = marker[0] + "\N{ZERO WIDTH SPACE}" + marker[1:]
            text = replace(text, lit(marker), lit(escaped))
        return text


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Render conversations from ``(conv_id, turn, role, text)``, dropping prefixes of longer ones.

    Returns ``(conv_id, part, n_turns, copies, text, loss_spans)``. Each row contains at most
    ``turns_per_part`` turns and at most ``bytes_per_part`` bytes, excluding its last turn. Longer
    conversations are split into rows with increasing ``part``. ``loss_spans`` contains the
    ``(start, end)`` offsets of the trained role's turns in ``text``, in code points.

    Comparisons use only the relative order of turn numbers. Identical conversations are
    deduplicated to the lowest id and counted in ``copies``. Duplicate rows count once. Null turn
    numbers sort first, and ties are broken by role, then by the SHA-256 of the text. A null role
    becomes ``unknown``, null text becomes an empty string, and rows with a null id form a single
    conversation. Empty input produces empty output.
    """
    messages = _prepare_messages(turns)
    prefixes = _compute_prefix_hashes(messages, turns_per_part, bytes_per_part)
    maximal_parts = materialize_to_table(
        prefixes.select(*PART_KEYS)
        .distinct()
        .join(_find_maximal_conversations(prefixes), "conversation")
    )
    overflow_turns = materialize_to_table(
        prefixes.filter(col("part") > 0).select(*TURN_KEYS, "part")
    )
    # Match the materialized key's type so the join needs no cast, which would reshuffle the text.
    join_key = col("conversation").cast(maximal_parts.schema["conversation"].dataType)
    messages_with_part = messages.join(overflow_turns, TURN_KEYS, "left").fillna(
        {"part": 0}
    )
    messages_with_part = messages_with_part.withColumn("conversation", join_key)
    parts = messages_with_part.groupBy(*PART_KEYS).agg(
        collect_set("message").alias("messages")
    )
    rendered = parts.join(maximal_parts, PART_KEYS).withColumn(
        "segments", _render_segments("messages", template)
    )
    text = array_join(
        transform("segments", lambda turn: concat(turn.header, turn.body)), ""
    )
    return rendered.select(
        *["conversation.conv_id", "part", "n_turns", "copies"],
        text.alias("text"),
        _compute_loss_spans("segments", template.trained_role).alias("loss_spans"),
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations as ChatML, excluding prefixes of longer conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def _prepare_messages(turns: DataFrame) -> DataFrame:
    """Normalize turns into messages, wrapping the id in a struct to make joins null-safe."""
    turn = col("turn").cast("bigint").alias("turn")
    role = coalesce(col("role").cast("string"), lit("unknown")).alias("role")
    return turns.select(
        struct(isnull("conv_id").alias("lacks_id"), "conv_id").alias("conversation"),
        struct(turn, role, sanitize_text().alias("text")).alias("message"),
    ).withColumn("order", _turn_sort_key(col("message")))


def _turn_sort_key(message: Column) -> Column:
    """Build a turn's sort and dedup key. Digests don't compress, so aren't shuffled with text."""
    digest = substring(unhex(sha2(message.text, 256)), 1, DIGEST_BYTES)
    return struct(
        message.turn.alias("turn"), message.role.alias("role"), digest.alias("digest")
    )


def _compute_prefix_hashes(
    messages: DataFrame, turns_per_part: int, bytes_per_part: int
) -> DataFrame:
    """Compute each distinct turn's ``part``, running ``n_turns`` and prefix hashes.

    ``hash`` includes the current turn and ``before`` excludes it. A prefix hash is the XOR of its
    turns' hashes, each of which includes the turn's position. Turn size has a minimum of
    ``bytes_per_part / turns_per_part``, so one running total enforces both part limits. Only turns
    beyond the first part are joined back later, so ``order`` is null for the rest.
    """
    byte_length = octet_length("message.text").cast("bigint") + octet_length(
        "message.role"
    )
    size = greatest(byte_length, lit(ceil(bytes_per_part / turns_per_part))).alias(
        "size"
    )
    partitioned = (
        messages.select(*TURN_KEYS, size).distinct().repartitionByRange(*TURN_KEYS)
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    turn_metadata = materialize_to_table(
        partitioned.withColumn("range_no", spark_partition_id())
    )

    increments = turn_metadata.withColumns({"n_turns": lit(1), "end": col("size")})
    numbered = _compute_running_totals(increments, ["n_turns", "end"], F.sum, try_add)
    turn_hashes = {
        name: xxhash64(lit(name), "n_turns", "order.role", "order.digest")
        for name in HASH_COLUMNS
    }
    hashed = _compute_running_totals(
        numbered.withColumns(turn_hashes),
        HASH_COLUMNS,
        bit_xor,
        lambda a, b: a.bitwiseXOR(b),
    )
    previous_hash = struct(
        *[col(name).bitwiseXOR(turn_hashes[name]).alias(name) for name in HASH_COLUMNS]
    )
    hashes = struct(*HASH_COLUMNS).alias("hash"), previous_hash.alias("before")
    part = floor((col("end") - col("size")) / bytes_per_part)
    order = when(part > 0, col("order")).alias("order")
    return materialize_to_table(
        hashed.select("conversation", order, part.alias("part"), "n_turns", *hashes)
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``(conversation, n_turns, copies)`` after dropping duplicates and prefixes."""
    final_hashes = prefixes.groupBy("conversation").agg(
        max_by("hash", "n_turns").alias("hash"), F.max("n_turns").alias("n_turns")
    )
    deduplicated = final_hashes.groupBy("hash").agg(
        F.min("conversation").alias("conversation"),
        F.max("n_turns").alias("n_turns"),
        count("*").alias("copies"),
    )
    proper_prefixes = prefixes.select(col("before").alias("hash")).distinct()
    return (
        materialize_to_table(deduplicated)
        .join(proper_prefixes, "hash", "anti")
        .drop("hash")
    )


def _compute_running_totals(
    turns: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace columns with running totals per conversation, computed by range partition."""
    running_window = (
        Window.partitionBy(*RANGE_KEYS)
        .orderBy("order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_window = Window.partitionBy("conversation").orderBy("range_no")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    range_totals = turns.groupBy(*RANGE_KEYS).agg(
        *[agg_func(name).alias(name) for name in columns]
    )
    offsets = [
        coalesce(agg_func(name).over(preceding_window), lit(0)).alias(name)
        for name in columns
    ]
    joined = turns.join(
        range_totals.select(*RANGE_KEYS, struct(*offsets).alias("carried")), RANGE_KEYS
    )
    running_totals = {
        name: combine(agg_func(name).over(running_window), col("carried")[name])
        for name in columns
    }
    return joined.withColumns(running_totals).drop("carried")


def _render_segments(messages_col: str, template: ChatTemplate) -> Column:
    """Render a part's turns as a sorted array of ``(order, header, body)`` structs."""

    def render_segment(message: Column) -> Column:
        header = template.header(message.role)
        body = template.body(message.text)
        return struct(
            _turn_sort_key(message).alias("order"),
            header.alias("header"),
            body.alias("body"),
        )

    return sort_array(transform(messages_col, render_segment))


def _compute_loss_spans(segments_col: str, trained_role: str) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.position + length(segment.header)
        end = start + length(segment.body)
        appended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(segment.order.role == trained_role, appended_spans).otherwise(
            acc.spans
        )
        return struct(end.alias("position"), spans.alias("spans"))

    acc_type = "struct<position bigint, spans array<struct<start bigint, end bigint>>>"
    return aggregate(
        segments_col, struct(lit(0), array()).cast(acc_type), accumulate_spans
    ).spans
