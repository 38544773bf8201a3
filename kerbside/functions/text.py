"""Text normalization, keyword matching and rule-based classification."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    translate,
    trim,
    when,
)

# Unicode space separators, including the no-break space. All are in the Basic Multilingual Plane.
SPACE_SEPARATORS = "".join(
    c for c in map(chr, range(0x10000)) if unicodedata.category(c) == "Zs"
)

# Map tag values that are treated as true.
AFFIRMATIVE_ANSWERS = ("yes", "true", "1")

NORMALIZE_FUNCTION_NAME = "normalizar_texto"


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character)[0] == "M"


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the matching and replacement strings that ``translate`` needs to strip accents.

    Spark has no Unicode decomposition, so the table is derived from ``unicodedata``. Composed
    letters map to their base letter. Combining marks come last with no replacement, so they are
    deleted.
    """
    composed, replacements, marks = [], [], []
    for character in filter(str.isprintable, map(chr, range(sys.maxunicode + 1))):
        if _is_combining_mark(character):
            marks.append(character)
        elif not unicodedata.is_normalized("NFD", character):
            base = [
                c
                for c in unicodedata.normalize("NFD", character)
                if not _is_combining_mark(c)
            ]
            if len(base) == 1:
                composed.append(character)
                replacements.append(base[0])
    return "".join(composed + marks), "".join(replacements)


def trim_spaces(text: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators."""
    text = _to_column(text)
    spaces = lit(SPACE_SEPARATORS)
    # Checking the first and last characters is several times cheaper than a no-op trim.
    is_padded = spaces.contains(text.substr(1, 1)) | spaces.contains(text.substr(-1, 1))
    return when(is_padded, btrim(text, spaces)).otherwise(text)


def normalize_text(text: Column | str) -> Column:
    """Normalize a name for use as a join key: trim, strip accents and lowercase.

    Inner spaces, punctuation, the ordinal indicators ``ª`` and ``º``, and nulls are preserved.
    """
    is_ascii = octet_length(text) == length(text)
    accent_free = translate(trim_spaces(text), *_build_accent_table())
    return lower(when(is_ascii, trim(text)).otherwise(accent_free))


def register_functions(spark: SparkSession, lasting: bool = False) -> None:
    """Register :func:`normalize_text` as the SQL function ``normalizar_texto``.

    Spark inlines SQL functions in projections, groupings and join conditions. If ``lasting`` is
    true, the function is persisted in the current database for all sessions that share the catalog.
    """
    accented, replacements = _build_accent_table()
    function_type = "FUNCTION" if lasting else "TEMPORARY FUNCTION"
    spark.sql(
        f"CREATE OR REPLACE {function_type} {NORMALIZE_FUNCTION_NAME}(name STRING) RETURNS STRING "
        f"RETURN lower(translate(btrim(name, '{SPACE_SEPARATORS}'), '{accented}', '{replacements}'))"
    )


def contains_any(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword. Case-insensitive but accent-sensitive."""
    lowered = lower(text)
    return reduce(or_, (lowered.contains(keyword.lower()) for keyword in keywords))


def keyword_flag(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return 1 if the text contains any keyword, otherwise 0 (including for null)."""
    return when(contains_any(text, keywords), 1).otherwise(0)


def classify(
    rules: Sequence[tuple[Column, Column | str]], default: Column | str | None = None
) -> Column:
    """Return the label of the first matching rule. A null condition is treated as false."""
    (condition, label), *remaining_rules = rules
    case_expr = when(condition, label)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def truthy(*answers: Column | str) -> Column:
    """Check whether the first non-null value is truthy, ignoring the rest. Never returns null."""
    return lower(coalesce(*answers, lit(""))).isin(*AFFIRMATIVE_ANSWERS)


def to_join_key(code: Column | str) -> Column:
    """Cast a code to a string join key for exact matching, even if it was read as a number."""
    return _to_column(code).cast("string")


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
