"""Tests for the licence classifier, including held-out wordings. All notices are synthetic."""

from __future__ import annotations

import random

import pytest

from kerbside.llm.licence_templates import FAMILIES
from kerbside.llm.licences import (
    BLANK_LINE,
    LicenceModel,
    classify_paragraphs,
    scan_licences,
    train_licence_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

HELD_OUT_LICENCE_TEXTS = {
    "This project is released under the MIT licence; see the file COPYING.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "Our code is distributed under the terms of the BSD 2-Clause License.": "BSD",
    "# SPDX-License-Identifier: MPL-2.0": "MPL",
    "The tool is available under the GNU General Public License v2.": "GPL",
    "The library is licensed under the GNU Lesser General Public License.": "LGPL",
    "This server is released under the GNU Affero General Public License v3.": "AGPL",
    "Photo by Nobody, licensed under CC BY 2.0": "CC-BY",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "The essay is licensed under CC BY-ND 4.0.": "CC-BY-ND",
    "Slides released under CC BY-NC-SA 3.0": "CC-BY-NC",
    "The data set is released under CC0 1.0 Universal.": "public-domain",
    "© 2026 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "Licensed under the Example Corporation License.": "unknown",
    "He lost his license and was released on bail.": "unknown",
    "MIT researchers presented an Apache helicopter to the public.": "unknown",
    "All human beings are born free and equal in dignity and rights.": "unknown",
}


def generate_non_licence_text(seed: int, num_words: int = 40) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split() + rng.choices(
        "the of and is by a this to".split(), k=15
    )
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> LicenceModel:
    """Train on a corpus full of licence notices, which must not be learnt as background text."""
    texts = [
        f"{generate_non_licence_text(n)}\n{generate_text(n, 1)} All rights reserved."
        for n in range(600)
    ]
    return train_licence_model(create_df(spark, enumerate(texts)), most_background=400)


def test_classifies_held_out_wordings(spark, model):
    predictions = classify_paragraphs(
        create_df(spark, enumerate(HELD_OUT_LICENCE_TEXTS)), model
    ).collect()
    assert {row.paragraph: row.family for row in predictions} == HELD_OUT_LICENCE_TEXTS
    assert sum(row.confirmed for row in predictions) >= 11


def test_detects_templates_embedded_in_other_text(spark, model):
    cases = [(family.name, text) for family in FAMILIES for text in family.templates()]
    cases += [("unknown", "")] * 200
    docs = [
        (
            n,
            f"{generate_non_licence_text(900 + n)} {case[1]}. {generate_non_licence_text(n, 5)}",
        )
        for n, case in enumerate(cases)
    ]
    predictions = classify_paragraphs(create_df(spark, docs), model).collect()
    is_correct = [row.family == cases[row.doc_id][0] for row in predictions]
    assert sum(is_correct) >= 0.99 * len(cases)
    assert sum(row.probability for row in predictions) == pytest.approx(
        sum(is_correct), rel=0.03
    )
    assert all(row.confirmed == (row.family != "unknown") for row in predictions)


def test_scan_handles_multiple_unconfirmed_and_missing_notices(spark, model):
    docs = [
        (-1, f"{generate_text(0, 200_000)}\n\nReleased under the MIT License."),
        *[(-2, "All rights reserved.\nLicensed under CC BY-NC 4.0.")] * 2,
        (None, "Whether to pick the MIT License is up to you"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    scanned_df = scan_licences(with_conflicting_columns(create_df(spark, docs)), model)
    assert "Python" not in get_executed_plan(scanned_df)
    results = {row.doc_id: row for row in scanned_df.collect()}
    assert (results[-1].licence, results[-1].terms, results[-1].paragraph_no) == (
        "MIT",
        "permissive",
        2,
    )
    assert (results[-2].licences, results[-2].terms) == (
        ["CC-BY-NC", "proprietary"],
        "restricted",
    )
    assert (results[None].licence, results[None].unconfirmed) == ("unknown", ["MIT"])
    for n in range(len(EDGE_CASE_TEXTS)):
        assert results[n] == (n, "unknown", "unknown", None, None, None, [], [])


def test_detects_licence_in_hard_wrapped_header(spark, model):
    header = (
        "// This Source Code Form is\n// subject to the terms of the Mozilla\n"
        "// Public License, v. 2.0.\n//\nint main() {}"
    )
    assert (
        scan_licences(create_df(spark, [(1, header)]), model, BLANK_LINE)
        .first()
        .licence
        == "MPL"
    )
