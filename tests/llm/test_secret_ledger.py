"""Tests for incremental secret scanning and redaction. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import struct

from kerbside.llm.secret_ledger import BlobLedger, redact_secrets, secret_findings
from kerbside.llm.secret_rules import BASE_RULES, FORMAT_RULES, SecretRule
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

ACCESS_KEY = "AKIA" + "X" * 16
HISTORY_SCHEMA = "path string, version int, text string"


@pytest.fixture
def ledger(spark, tmp_path) -> BlobLedger:
    return BlobLedger(spark, str(tmp_path / "ledger"))


def find_secrets_reference(text: str) -> list[tuple[str, int, int]]:
    name_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = name_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def get_finding_kinds_by_location(
    ledger: BlobLedger, history: list[tuple]
) -> dict[tuple, list[str]]:
    scanned_df = ledger.scan(
        create_df(ledger.spark, history, HISTORY_SCHEMA), struct("path", "version")
    )
    return {
        tuple(row.place): [finding.kind for finding in row.findings]
        for row in scanned_df.collect()
    }


def count_entries_by_rule_count(ledger: BlobLedger) -> Counter:
    """Count ledger entries, grouped by the number of rules in each entry."""
    return Counter(len(entry.rules) for entry in ledger.entries().collect())


def test_findings_match_brute_force(spark, tmp_path):
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "apikey",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        "'",
        " ",
    ]
    fragments += [
        "abcde",
        "f",
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        "0" * 23,
        "\N{GRINNING FACE}",
        "\n",
        "=",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(0, 200_000)} secret=at-the-very-end"]
    docs = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        findings = find_secrets_reference(text or "")
        spans = ",".join("%s:%d:%d" % f for f in findings)
        kind_counts = Counter(f[0] for f in findings)
        digest = hashlib.sha256(spans.encode()).hexdigest()
        return (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            spans,
        )

    actual = secret_findings(spark, write_corpus(tmp_path, documents=docs)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*doc) for doc in docs
    )


def test_only_new_blob_rule_pairs_are_scanned(ledger):
    ledger = replace(ledger, rules=BASE_RULES)
    history = [
        ("a", 1, f"{ACCESS_KEY} pin 1234"),
        ("a", 2, "pin 123456"),
        ("b", 1, "pin 123456"),
    ]
    assert get_finding_kinds_by_location(ledger, history) == {
        ("a", 1): ["access"],
        ("a", 2): [],
        ("b", 1): [],
    }
    assert count_entries_by_rule_count(ledger) == {3: 2}

    history += [("renamed", 3, history[0][2]), ("b", 3, "token=made-up")]
    actual = get_finding_kinds_by_location(ledger, history)
    assert (actual["renamed", 3], actual["b", 3]) == (["access"], ["assign"])
    assert count_entries_by_rule_count(ledger) == {3: 3}

    added_rule_ledger = replace(
        ledger, rules=(*BASE_RULES, SecretRule("pin", r"pin \d{4}"))
    )
    assert get_finding_kinds_by_location(added_rule_ledger, history)["a", 1] == [
        "access",
        "pin",
    ]
    assert count_entries_by_rule_count(ledger) == {3: 3, 1: 3}

    edited_rule_ledger = replace(
        ledger, rules=(*BASE_RULES, SecretRule("pin", r"pin \d{6}"))
    )
    actual = get_finding_kinds_by_location(edited_rule_ledger, history)
    assert (actual["a", 1], actual["a", 2]) == (["access"], ["pin"])
    assert count_entries_by_rule_count(ledger) == {3: 3, 1: 6}


def test_findings_from_concurrent_scans_are_deduplicated(ledger, tmp_path):
    history = [("a", 1, f"{ACCESS_KEY} token=made-up")]
    concurrent_ledger = BlobLedger(
        ledger.spark, str(tmp_path / "rival"), BASE_RULES[:1]
    )
    get_finding_kinds_by_location(ledger, history), get_finding_kinds_by_location(
        concurrent_ledger, history
    )
    concurrent_ledger.entries().write.mode("append").parquet(ledger.folder)
    assert get_finding_kinds_by_location(ledger, history) == {
        ("a", 1): ["access", "assign"]
    }


def test_blob_duplicated_across_many_paths_is_scanned_once(ledger):
    actual = get_finding_kinds_by_location(
        ledger, [(f"copy{n}", 1, ACCESS_KEY) for n in range(5000)]
    )
    assert list(actual.values()) == [["access"]] * 5000
    assert ledger.entries().count() == 1


def test_detects_each_known_credential_format(ledger):
    examples = {
        "private_key": "-----BEGIN PRIVATE KEY-----\nmade+up==\n-----END PRIVATE KEY-----",
        "web_token": ".".join(["eyJ" + "x" * 12, "eyJ" + "y" * 12, "z" * 20]),
        "url_login": "postgres://nobody:made-up@db.example/",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-" + "x" * 24,
        "google_key": "AIza" + "x" * 35,
        "clean": "https://example.org:8080/a@b and a token of thanks",
    }
    actual = get_finding_kinds_by_location(
        ledger, [(kind, 1, text) for kind, text in examples.items()]
    )
    assert actual == {("clean", 1): []} | {
        (rule.kind, 1): [rule.kind] for rule in FORMAT_RULES
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, ledger):
    secret_text = f"\N{GRINNING FACE} token = {'0a' * 16} and {ACCESS_KEY}."
    redacted_text = "\N{GRINNING FACE} [REDACTED] and [REDACTED]."
    clean_rows = [
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
        (1, "harmless", "en", "a", 99),
    ]
    secret_rows = [(doc_id, secret_text, "en", "a", None) for doc_id in (1, 1, None)]
    redacted_rows = [
        (doc_id, redacted_text, "en", "a", len(redacted_text))
        for doc_id in (1, 1, None)
    ]
    actual_df = redact_secrets(
        with_conflicting_columns(create_df(spark, clean_rows + secret_rows)), ledger
    )
    expected_df = with_conflicting_columns(create_df(spark, clean_rows + redacted_rows))
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())
