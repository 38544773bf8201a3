"""Source mixing to target weights, using pivotal dependent rounding in built-in Spark functions.

A source whose target is 1.4 times its size needs 1.4 copies of each document. Rounding each
fraction independently at random would miss the target by many documents. The pivotal method
(Deville and Tillé, "Unequal probability sampling without replacement through a splitting method",
1998) instead pairs two fractions and randomly transfers mass, measured in words, between them until
one is 0 or 1. This preserves each document's expected copies and the source's total word count.

Each source's documents are hash-partitioned into small nodes. A node rounds all but one of its
documents and passes that one up a reduction tree, so no task has to hold an entire source. The
document left at the root is rounded to the nearest integer, so the source misses its target by at
most half of that document's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kerbside.llm.corpus import (
    document_key,
    read_table,
    uniform,
    row_struct,
    sanitize_text,
)
from kerbside.operators.joins import salted_join
from kerbside.operators.ranking import add_rank_counts
from kerbside.operators.relational import (
    add_pushdown_barrier,
    join_null_safe,
    union_all,
)
from kerbside.storage.scratch import materialize_to_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
FAN_IN = 64
MOST_BROADCAST_BYTES = 16 << 20
BYTES_PER_TARGET = 64


def compute_source_targets(
    source_sizes: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float,
    max_copies: int,
) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, allocating ``share`` of all words by weight.

    Each target is capped at ``max_copies`` times the source size. The excess is redistributed to
    the other sources by weight until none exceeds its cap.
    """
    weighted = materialize_to_table(_with_weights(source_sizes, weights))
    weight = col("weight")
    cap = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_ratio = weighted.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_ratio is None or next_ratio <= words_per_weight:
            return weighted.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_ratio


def pivotal_round(
    items: DataFrame, max_nodes: int, seed: int, fan_in: int = FAN_IN
) -> DataFrame:
    """Return the ``key`` of each ``(source, node, key, words, mass)`` item that is rounded up.

    An item is rounded up with probability ``mass / words``. Each source's nodes are numbered in
    ``[0, max_nodes)`` and should hold about ``fan_in`` items each.
    """
    rounded_up = []
    while max_nodes:
        level = lit(len(rounded_up))
        item = struct(
            xxhash64(lit(seed), level, "key").alias("turn"),
            *["key", "words", "mass"],
            uniform("key", lit(seed), level).alias("draw"),
        )
        sorted_items = sort_array(collect_list(item)).alias("items")
        nodes = items.groupBy("source", "node").agg(sorted_items)
        reduced = add_pushdown_barrier(
            nodes.select("source", "node", _reduce_node("items").alias("outcome"))
        )
        reduced = materialize_to_table(reduced.select("source", "node", "outcome.*"))
        rounded_up.append(reduced.select(explode("raised").alias("key")))
        parent_node = floor(col("node") / fan_in).alias("node")
        items = reduced.select(
            "source", parent_node, "open.key", "open.words", "open.mass"
        )
        max_nodes = ceil(max_nodes / fan_in) if max_nodes > 1 else 0
    return union_all(
        [*rounded_up, items.filter(2 * col("mass") >= col("words")).select("key")]
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame | Sequence[float] = DEFAULT_WEIGHTS,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each ``(doc_id, text, source)`` row the mixture includes.

    Returns ``(key, source, size, source_size, target, copies)`` per input row, with sizes in words.
    ``weights`` is either a ``(source, weight)`` table, where missing sources get weight 0, or a
    sequence cycled over the sources in code point order, nulls last. The plan is deterministic for
    a given seed, regardless of partitioning.

    A null source is its own group. Null or blank text has size 0 and no copies. Duplicate rows with
    the same id (including null), text and source are rounded together, and all count towards the
    totals. Empty input gives empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = (
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes = materialize_to_table(
        docs.select(document_key("source"), col("source").cast("string"), word_count)
    )
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(count("*") / fan_in).alias("nodes")
    )
    targets = compute_source_targets(source_sizes, weights, share, max_copies)
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    doc_rates = _with_targets(doc_sizes, targets).withColumn("rate", sampling_rate)

    node = pmod(xxhash64("key", lit(seed)), col("nodes")).alias("node")
    fraction = col("rate") - floor("rate")
    items = (
        doc_rates.filter(fraction > 0)
        .groupBy("source", node, "key", fraction.alias("fraction"))
        .agg(F.sum("size").alias("words"))
        .withColumn("mass", col("fraction") * col("words"))
    )
    rounded_up = pivotal_round(
        items, targets.agg(F.max("nodes")).first()[0] or 1, seed, fan_in
    )
    copies = (floor("rate") + coalesce("extra", lit(0))).cast("int").alias("copies")
    joined = doc_rates.join(rounded_up.withColumn("extra", lit(1)), "key", "left")
    return joined.select("key", "source", "size", "source_size", "target", copies)


def apply_mixture_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row ``copies`` times with all its columns, using a plan built from ``docs``."""
    copy_counts = materialize_to_table(
        plan.filter(col("copies") > 0).select("key", "copies").distinct()
    )
    selected = docs.select(document_key("source"), row_struct()).join(
        copy_counts, "key"
    )
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _with_weights(
    source_sizes: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return join_null_safe(source_sizes, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    ranked = add_rank_counts(
        source_sizes.withColumn("is_null", isnull("source")), [], ["is_null", "source"]
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.select(
        *source_sizes.columns, weight_array[col("ahead") % len(weights)].alias("weight")
    )


def _with_targets(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each document to its source's target without shuffling a whole source to one task.

    The targets are broadcast if their measured size is within the threshold. Otherwise a salted
    join splits large sources, with the join key wrapped in a struct so that null sources match.
    """
    row_bytes = coalesce(octet_length("source"), lit(0)) + BYTES_PER_TARGET
    if (targets.agg(F.sum(row_bytes)).first()[0] or 0) <= MOST_BROADCAST_BYTES:
        return join_null_safe(doc_sizes, broadcast(targets), ["source"], "inner")
    join_key = struct("source")
    join_inputs = doc_sizes.withColumn("group", join_key), targets.withColumn(
        "group", join_key
    ).drop("source")
    return materialize_to_table(salted_join(*join_inputs, ["group"]).drop("group"))


def _reduce_node(items_col: str) -> Column:
    """Reduce a node's items to the rounded-up keys (``raised``) and one pending item (``open``)."""
    first_item = col(items_col)[0]
    initial_state = struct(
        first_item.alias("open"), F.slice(array(first_item.key), 1, 0).alias("raised")
    )
    return aggregate(
        F.slice(items_col, 2, size(items_col)), initial_state, _pivotal_step
    )


def _pivotal_step(state: Column, item: Column) -> Column:
    """Transfer as much mass as possible between the pending item and the next item.

    The receiver is chosen at random, with probabilities that preserve each item's expected mass.
    """
    pending = state.open
    total_mass = pending.mass + item.mass
    max_mass = least(total_mass, item.words)
    min_mass = greatest(total_mass - pending.words, lit(0.0))
    item_is_receiver = item.draw * (max_mass - min_mass) < item.mass - min_mass

    def make_state(next_pending: Column, mass: Column, rounded_up: Column) -> Column:
        return struct(
            next_pending.withField("mass", mass).alias("open"),
            rounded_up.alias("raised"),
        )

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        keys_with_receiver = array_append(state.raised, receiver.key)
        receiver_rounded_up = make_state(
            donor, total_mass - receiver.words, keys_with_receiver
        )
        donor_rounded_down = make_state(receiver, total_mass, state.raised)
        return when(total_mass >= receiver.words, receiver_rounded_up).otherwise(
            donor_rounded_down
        )

    return when(item_is_receiver, transfer_mass(item, pending)).otherwise(
        transfer_mass(pending, item)
    )
