"""Strict parsing of JSON strings whose schema varies between responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, map_contains_key, when

from kerbside.functions.text import classify

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: str) -> Column:
    """Parse JSON with a DDL schema. Objects and arrays typed as ``string`` remain raw JSON."""
    return from_json(text, schema, STRICT_JSON_OPTIONS)


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value. Never returns null.

    ``from_json`` tolerates truncated input and ignores trailing content, so the text is wrapped in
    an object with a final sentinel field that the parser only reaches if everything before it is
    valid. The text must parse as both a field value and an array element, which rules out trailing
    content.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit('{"value":' + prefix), text, lit(suffix + ',"reached_end":true}')
        )
        return parse_json(wrapped, "reached_end boolean")["reached_end"].eqNullSafe(
            True
        )

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def is_object_start(text: Column) -> Column:
    """Check whether the text starts like a JSON object."""
    return text.rlike(r"^\s*\{")


def is_array_start(text: Column) -> Column:
    """Check whether the text starts like a JSON array."""
    return text.rlike(r"^\s*\[")


def is_document(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object or array. Never returns null."""
    return is_valid_json(text) & (is_object_start(text) | is_array_start(text))


def has_items(text: Column) -> Column:
    """Check whether JSON text is a non-empty array or object. Never returns null."""
    return text.rlike(r"^\s*[\[{]\s*[^\s\]}]").eqNullSafe(True)


def members(text: Column) -> Column:
    """Parse a JSON object as ``map<string,string>``. Any other value returns null."""
    return parse_json(text, "map<string,string>")


def items(text: Column, item_schema: str = "string") -> Column:
    """Parse a JSON array. Any other value, including a single object, returns null."""
    return when(is_array_start(text), parse_json(text, f"array<{item_schema}>"))


def get_first_present_value(
    mapping: Column, keys: Sequence[str], default: str | None = None
) -> Column:
    """Return the value of the first key present in the map, even if that value is null."""
    return classify(
        [(map_contains_key(mapping, key), mapping[key]) for key in keys], default
    )
