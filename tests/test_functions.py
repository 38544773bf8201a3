"""Tests for column expression builders, using literal inputs."""

from __future__ import annotations

import sys
import unicodedata
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, call_function

from kerbside.functions import dates, json_text, numbers, text, urls
from kerbside.functions.schedule import parse_weekdays


@pytest.fixture
def check(spark):
    """Return a helper that asserts a builder maps each string or string tuple to its expected value."""

    def assert_cases(builder, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        schema = ", ".join(f"c{n} string" for n in range(len(inputs[0])))
        df = spark.createDataFrame(inputs, schema)
        results = df.select(builder(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


NAME_KEY_CASES = {
    " Belém ": "belem",
    "\u00a0LOURINHÃ\u2003": "lourinha",
    "P.Nações": "p.nacoes",
    "e\u0301": "e",
    "2ª  Nº\u00a01": "2ª  nº\u00a01",
    "\tŁódź": "\tłodz",
    " PLAIN ": "plain",
    "": "",
    None: None,
}


def test_normalize_text(check):
    check(text.normalize_text, NAME_KEY_CASES)


def test_normalize_text_as_sql_function(spark, check):
    text.register_functions(spark)
    check(lambda name: call_function("normalizar_texto", name), NAME_KEY_CASES)


def test_normalize_text_strips_combining_marks_from_all_decomposable_characters(spark):
    def reference_normalize(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        base_chars = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return unicodedata.normalize("NFC", base_chars).lower()

    characters = filter(str.isprintable, map(chr, range(sys.maxunicode + 1)))
    names = [f"x{c}x" for c in characters if not unicodedata.is_normalized("NFD", c)]
    normalized_df = spark.createDataFrame(pd.DataFrame({"name": names})).select(
        text.normalize_text("name")
    )
    assert [row[0] for row in normalized_df.collect()] == [
        reference_normalize(name) for name in names
    ]


def test_keyword_flag_ignores_case_but_not_accents(check):
    cases = {
        "RISCO DE DOENÇAS": 1,
        "doencas": 0,
        "doenc\u0327as": 0,
        "Pragas": 1,
        "": 0,
        None: 0,
    }
    check(lambda col: text.keyword_flag(col, ["pragas", "doenças"]), cases)


def test_truthy_uses_first_non_null_value(check):
    cases = {
        ("no", "yes"): False,
        (None, "YES"): True,
        ("1", None): True,
        ("True", "no"): True,
    }
    check(
        text.truthy,
        {**cases, (" yes", None): False, ("", "yes"): False, (None, None): False},
    )


def test_to_local_timestamp(check):
    valid_cases = {
        "09-04-2025": datetime(2025, 4, 9),
        "2024-02-29": datetime(2024, 2, 29),
        "2025-04-09 23:59:58": datetime(2025, 4, 9, 23, 59, 58),
        "2018-11-04T00:30": datetime(2018, 11, 4, 0, 30),
    }
    invalid_inputs = [
        "2025-02-29",
        "2025-4-9",
        "2025-04-09T24:00",
        "2025-04-09 ",
        "0000-01-01",
        "",
        None,
    ]
    check(dates.to_local_timestamp, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_minute_of_day(check):
    check(
        dates.minute_of_day,
        {"6:15": 375, "06:15": 375, "23:59": 1439, "24:00": None, "6": None},
    )


def test_history_date_range_is_capped_at_yesterday():
    start_date = date(2023, 1, 1)
    assert dates.get_history_date_range(2023, 2025, date(2025, 12, 16)) == (
        start_date,
        date(2025, 12, 15),
    )
    assert dates.get_history_date_range(2023, 2025, date(2026, 3, 1)) == (
        start_date,
        date(2025, 12, 31),
    )


def test_parses_numeric_strings(check):
    invalid_cases = dict.fromkeys(
        ["n/d", "NaN", "Infinity", "1d", "0x1p3", "1e999", "1,5", "", None]
    )
    check(
        numbers.to_double, {"-9.25": -9.25, " 1e2 ": 100.0, ".5": 0.5, **invalid_cases}
    )
    check(
        numbers.to_whole,
        {"007": 7, "-140.0": -140, "140.5": None, "9" * 19: None, **invalid_cases},
    )


def test_to_int_rounds_half_to_even(check):
    cases = {"0.5": 0, "1.5": 2, "2.5": 2, "-2.6": -3, "3e9": None, None: None}
    check(lambda litres: numbers.to_int(litres.cast("double")), cases)


def test_safe_ratio_has_single_precision(check):
    cases = {("545796", "7"): 77970.859375, ("5", "0"): None, (None, "2"): None}
    check(lambda a, b: numbers.safe_ratio(a.cast("int"), b.cast("bigint")), cases)


def test_is_document_accepts_only_valid_json_objects_and_arrays(check):
    valid_cases = dict.fromkeys(["{}", " [1, {}]\n", '{"a":"}"}'], True)
    # Synthetic inputs that are deliberately not valid JSON documents.
    invalid_inputs = [
        '{"a":1',
        '{"a":1}}',
        "{'a':1}",
        "[NaN]",
        "[1,]",
        '["\n"]',
        "7",
        "<html>",
        "",
        None,
    ]
    check(
        json_text.is_document, {**valid_cases, **dict.fromkeys(invalid_inputs, False)}
    )


def test_explicit_null_does_not_fall_back_to_next_key(check):
    cases = {
        '{"a":1,"b":2}': "1",
        '{"b":"x"}': "x",
        '{"a":null,"b":2}': None,
        "{}": "?",
        "[]": "?",
    }
    check(
        lambda body: json_text.get_first_present_value(
            json_text.members(body), ["a", "b"], "?"
        ),
        cases,
    )


def test_urls_are_encoded(check):
    check(
        lambda q: urls.build_request_url("u", {"q": q, "n": 1}),
        {"N/A é": "u?q=N%2FA+%C3%A9&n=1"},
    )
    check(lambda name: urls.build_url_path("u", "m", name), {"a b+c": "u/m/a%20b%2Bc"})


def test_parse_weekdays(check):
    cases = {
        "de 2ª a 6ª feira, saída às 6:15": [1, 2, 3, 4, 5],
        "6ªfeira a 2ª": [1, 5, 6, 7],
        "3ª, 5ª e SABADO": [2, 4, 6],
        "2ª a 3ª a 5ª": [1, 2, 3, 4],
        "Todos os dias a 2ª": [1, 2, 3, 4, 5, 6, 7],
        "mediante marcação": [],
        None: [],
    }
    check(lambda rule: array_sort(parse_weekdays(rule)), cases)
