"""Incremental secret scanning over every version of every file.

Each distinct text is a blob, content-addressed by its SHA-256. The ledger records which rule
versions each blob has been scanned with, and the resulting matches. A run scans only the
(blob, rule version) pairs missing from the ledger, then joins all findings back to the paths and
versions that contain each blob. Copies, renames and reverted edits therefore need no rescan, and
adding a rule runs only that rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.corpus import document_key, read_table, row_struct, sanitize_text
from kerbside.llm.secret_rules import BASE_RULES, RULES, SecretRule
from kerbside.llm.task_io import configure_arrow_batch_size
from kerbside.operators.joins import salted_join
from kerbside.storage import files
from kerbside.storage.scratch import new_scratch_folder, materialize_to_table

PLACEHOLDER = "[REDACTED]"

HITS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
LEDGER_SCHEMA = pa.schema(
    {"blob": pa.binary(), "rules": pa.list_(pa.string()), "hits": HITS_TYPE}
)


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet table of scan results. It stores offsets, never secret values.

    Each entry stores the applied rule versions together with their hits. An interrupted run
    therefore cannot mark a blob as scanned without its findings, and concurrent runs at worst
    duplicate some work.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = RULES

    @classmethod
    def scratch(cls, spark: SparkSession) -> BlobLedger:
        """Create an empty ledger in shared scratch storage."""
        return cls(spark, new_scratch_folder(spark, "ledger"))

    def entries(self) -> DataFrame:
        """Return ``(blob, rules, hits)``, with one row per scan of a blob."""
        files.make_folder(self.spark, self.folder)
        return self.spark.read.schema(from_arrow_schema(LEDGER_SCHEMA)).parquet(
            self.folder
        )

    def scan(
        self, df: DataFrame, location: Column, text_col: str = "text"
    ) -> DataFrame:
        """Update the ledger and return ``(place, blob, findings)`` for every input row.

        ``location`` identifies the source of a text, e.g. ``struct(repository, commit, path)``, and
        is returned as ``place``. Findings are ``(kind, start, end)`` with offsets in code points,
        sorted by start and then by rule order. Null text is treated as the empty blob. Null
        locations and duplicate rows are preserved, and empty input gives empty output.
        """
        configure_arrow_batch_size(self.spark)
        blob_hash = unhex(sha2(sanitize_text(text_col), 256)).alias("blob")
        hashed_df = df.select(
            location.alias("place"), blob_hash, sanitize_text(text_col).alias("text")
        )
        locations_df = materialize_to_table(hashed_df.drop("text"))

        # Read each unscanned blob from a single location, so that its copies don't skew one task.
        representatives_df = locations_df.groupBy("blob").agg(
            F.min(xxhash64("place")).alias("carrier")
        )
        unscanned_df = materialize_to_table(self._with_unseen_rules(representatives_df))
        keyed_df = hashed_df.withColumn("carrier", xxhash64("place"))
        to_scan_df = keyed_df.join(unscanned_df, ["carrier", "blob"]).select(
            "blob", "rules", "text"
        )
        scanned_df = to_scan_df.mapInArrow(
            partial(_scan_blobs, self.rules), from_arrow_schema(LEDGER_SCHEMA)
        )
        scanned_df.distinct().write.mode("append").parquet(self.folder)

        findings_df = salted_join(
            locations_df,
            materialize_to_table(self._findings()),
            ["blob"],
            keep_unmatched=True,
        )
        return findings_df.select(
            "place", "blob", coalesce("findings", array()).alias("findings")
        )

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules]).cast("array<string>")

    def _with_unseen_rules(self, blobs_df: DataFrame) -> DataFrame:
        applied_rules_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rules")).alias("seen"))
        )
        pending_rules = array_except(self._versions(), coalesce("seen", array()))
        joined_df = blobs_df.join(applied_rules_df, "blob", "left").select(
            *blobs_df.columns, pending_rules.alias("rules")
        )
        return joined_df.filter(size("rules") > 0)

    def _findings(self) -> DataFrame:
        """Return the deduplicated findings of the current rules, for blobs with recorded hits."""
        kinds = lit([rule.kind for rule in self.rules]).cast("array<string>")

        def to_sort_key(hit: Column) -> Column:
            rule_position = (
                array_position(self._versions(), hit.rule).cast("int").alias("rule_no")
            )
            return struct(hit.start.alias("start"), rule_position, hit.end.alias("end"))

        def to_finding(hit: Column) -> Column:
            kind = element_at(kinds, hit.rule_no)
            return struct(
                kind.alias("kind"), hit.start.alias("start"), hit.end.alias("end")
            )

        hits = transform(flatten(collect_set("hits")), to_sort_key)
        current_hits = sort_array(F.filter(hits, lambda hit: hit.rule_no > 0)).alias(
            "hits"
        )
        blob_hits_df = (
            self.entries().filter(size("hits") > 0).groupBy("blob").agg(current_hits)
        )
        distinct_hits = F.filter(
            "hits", lambda hit, i: ~hit.eqNullSafe(get("hits", i - 1))
        )
        return blob_hits_df.select(
            "blob", transform(distinct_hits, to_finding).alias("findings")
        )


def redact_secrets(
    docs_df: DataFrame, ledger: BlobLedger, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact secrets in ``(doc_id, text, ...)``, merging overlapping findings into one placeholder.

    If an ``n_chars`` column exists, it is recomputed for redacted rows. Everything else is
    preserved, including null texts and duplicate rows.
    """

    def redact_batch(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        redacted_texts = [
            text and _redact(text, text_findings, placeholder)
            for text, text_findings in pairs
        ]
        return pa.array(redacted_texts, pa.string())

    findings_df = ledger.scan(docs_df, document_key()).filter(size("findings") > 0)
    flagged_df = materialize_to_table(
        findings_df.select(col("place").alias("key"), "findings").distinct()
    )
    joined_df = docs_df.select(document_key(), row_struct()).join(
        flagged_df, "key", "left"
    )
    flagged_text = when(isnotnull("findings"), sanitize_text("row.text"))
    joined_df = joined_df.withColumn(
        "new", arrow_udf(redact_batch, "string")(flagged_text, "findings")
    )
    row = col("row").withField("text", coalesce("new", "row.text"))
    if "n_chars" in docs_df.columns:
        row = row.withField("n_chars", coalesce(length("new"), "row.n_chars"))
    return joined_df.select(row.alias("row")).select("row.*")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule finding counts and digest, and the spans of all findings."""
    docs_df = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned_df = BlobLedger.scratch(spark).scan(docs_df, col("doc_id"))
    return scanned_df.select(
        col("place").alias("doc_id"),
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def _scan_blobs(
    rules: Sequence[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Prefilter blobs with a linear-time RE2 pass per rule, then extract spans from the matches."""
    for batch in batches:
        hits = [[] for _ in range(batch.num_rows)]
        pending_versions = pc.list_flatten(batch["rules"])
        parent_indices = pc.list_parent_indices(batch["rules"])
        for rule in rules:
            version = rule.version
            row_indices = parent_indices.filter(pc.equal(pending_versions, version))
            texts = (
                batch["text"]
                if len(row_indices) == batch.num_rows
                else batch["text"].take(row_indices)
            )
            for i in row_indices.filter(
                pc.match_substring_regex(texts, rule.pattern)
            ).to_pylist():
                hits[i] += [
                    (version, *span) for span in rule.spans(batch["text"][i].as_py())
                ]
        yield batch.select(["blob", "rules"]).append_column(
            "hits", pa.array(hits, HITS_TYPE)
        )


def _redact(text: str, findings: list[dict], placeholder: str) -> str:
    segments, position = [], 0
    for finding in findings:
        if finding["start"] >= position:
            segments.append(text[position : finding["start"]])
        position = max(position, finding["end"])
    return placeholder.join([*segments, text[position:]])
