"""Aggregate expressions that safely handle constant values and small samples."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from kerbside.functions.numbers import ratio

# Means of identical readings can differ by rounding error, so treat a range this small as constant.
RELATIVE_TOLERANCE = 1e-12
MIN_PAIRS = 3


def has_variance(value: Column) -> Column:
    """Check whether the values in a group vary by more than floating-point noise."""
    return F.max(value) - F.min(value) > RELATIVE_TOLERANCE * F.max(F.abs(value))


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over a group, ignoring pairs that contain a null.

    Returns null if there are fewer than three pairs or either column is constant.
    """
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    stddev_product = stddev_pop(paired_x) * stddev_pop(paired_y)
    coefficient = ratio(covar_pop(x, y), stddev_product)
    is_defined = (
        (count(paired_x) >= MIN_PAIRS) & has_variance(paired_x) & has_variance(paired_y)
    )
    return when(is_defined, greatest(lit(-1.0), least(lit(1.0), coefficient)))
