"""Helpers for building request URLs from the columns of a request table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, replace, url_encode


def build_request_url(base_url: Column | str, params: Mapping[str, object]) -> Column:
    """Build ``base_url?name=value&...``, form-encoding each value (column or literal) as UTF-8."""
    pairs = [
        concat(lit(f"{name}="), url_encode(lit(value).cast("string")))
        for name, value in params.items()
    ]
    return concat(lit(base_url), lit("?"), concat_ws("&", *pairs))


def build_url_path(base_url: str, *segments: Column | str) -> Column:
    """Build ``base_url/segment/...``, percent-encoding each segment (column or literal)."""
    encoded = [
        replace(url_encode(lit(segment)), lit("+"), lit("%20")) for segment in segments
    ]
    return concat_ws("/", lit(base_url), *encoded)
