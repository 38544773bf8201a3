"""Reading weekdays out of Portuguese collection rules, such as "de 2ª a 6ª feira"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    flatten,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    when,
    zip_with,
)

from kerbside.functions.text import normalize_text

# Normalized tokens for Monday to Sunday, and for "every day".
WEEKDAY_TOKENS = ("2ª", "3ª", "4ª", "5ª", "6ª", "sabado", "domingo")
EVERY_DAY = "todos os dias"

# Matches a weekday token and an optional range end. The end is captured in a lookahead rather
# than consumed, so it can also start the next range.
_DAY_PATTERN = "(" + "|".join(WEEKDAY_TOKENS) + ")"
DAY_OR_RANGE_PATTERN = (
    rf"{_DAY_PATTERN}(?:(?=\p{{Zs}}*(?:feira)?\p{{Zs}}*a\p{{Zs}}*{_DAY_PATTERN})|)"
)


def parse_weekdays(rule: Column | str) -> Column:
    """Parse a schedule rule into distinct weekdays (1 is Monday). Ranges may wrap past Sunday."""
    text = replace(
        coalesce(normalize_text(rule), lit("")),
        lit(EVERY_DAY),
        lit(f"({WEEKDAY_TOKENS[0]} a {WEEKDAY_TOKENS[-1]})"),
    )
    tokens = lit(list(WEEKDAY_TOKENS))

    def expand_range(start_token: Column, end_token: Column) -> Column:
        start_day = array_position(tokens, start_token)
        end_offset = when(end_token == "", 0).otherwise(
            pmod(array_position(tokens, end_token) - start_day, 7)
        )
        two_weeks = lit([*range(1, 8), *range(1, 8)])
        return F.slice(two_weeks, start_day.cast("int"), (end_offset + 1).cast("int"))

    start_tokens, end_tokens = (
        regexp_extract_all(text, lit(DAY_OR_RANGE_PATTERN), group) for group in (1, 2)
    )
    return array_distinct(flatten(zip_with(start_tokens, end_tokens, expand_range)))
