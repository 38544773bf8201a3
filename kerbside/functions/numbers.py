"""Safe numeric casts and division. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, regexp_extract, rint, when
from pyspark.sql.types import DataType, DoubleType, LongType

DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
INTEGRAL_DECIMAL_PATTERN = r"^\s*([+-]?\d+)\.0*\s*\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def to_double(text: Column) -> Column:
    """Parse a string as a finite double. ``NaN``, ``Infinity`` and ``1d`` return null."""
    number = text.try_cast("double")
    return when(
        (F.abs(number) <= sys.float_info.max) & text.rlike(DECIMAL_PATTERN), number
    )


def to_whole(text: Column) -> Column:
    """Parse a string as a bigint. ``140.0`` is accepted, while ``140.5`` returns null."""
    return coalesce(
        text.try_cast("bigint"),
        regexp_extract(text, INTEGRAL_DECIMAL_PATTERN, 1).try_cast("bigint"),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given type, returning null if it is invalid."""
    if isinstance(data_type, DoubleType):
        return to_double(text)
    if isinstance(data_type, LongType):
        return to_whole(text)
    return text.try_cast(data_type)


def to_int(number: Column | str) -> Column:
    """Round half to even and cast to a 32-bit integer, returning null on overflow."""
    return rint(number).try_cast("int")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return numerator / when(denominator > 0, denominator)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Compute :func:`ratio` in single precision to match the published fact table."""
    return ratio(numerator.cast("float"), denominator).cast("float")
