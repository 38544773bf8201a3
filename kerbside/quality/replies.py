"""Validate recorded API replies and find the requests that are still pending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_contains_key,
    max_by,
    when,
)

from kerbside.functions.json_text import has_items, members
from kerbside.functions.text import classify
from kerbside.operators.relational import (
    add_pushdown_barrier,
    join_null_safe,
    union_all,
)
from kerbside.sources.catalog import is_successful, resources_text
from kerbside.sources.census import build_census_requests
from kerbside.sources.geography import extract_geography
from kerbside.sources.replies import (
    REQUEST_KEY_COLUMNS,
    filter_accepted,
    apply_rejection_checks,
    filter_rejected,
    reply_error_reason,
    build_requests,
    valid_body,
)
from kerbside.sources.weather import (
    first_hit_coordinates,
    parse_hourly_series,
    has_equal_lengths,
    has_nonzero_coordinates,
    resolve_municipality_locations,
)
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse

QUARANTINE_TABLE = "reply_quarantine"

# The JSON field that holds the payload, for services that nest it one level down.
CONTENT_FIELDS = {"district": "municipios", "map": "elements", "weather": "hourly"}

# Expected requests for these services come from the reply log; the rest are derived from geography.
INDEPENDENT_SERVICES = ("district", "municipality", "parishes", "map", "catalog")


def classify_replies(replies: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every attempt: ``ok``, or the reason for its first failed check."""
    service = col("service")
    body = col("body")
    top_level_fields = col("top")
    content_rules = [
        (service == name, top_level_fields[field])
        for name, field in CONTENT_FIELDS.items()
    ]
    content = classify(
        [*content_rules, (service == "catalog", resources_text(body))], body
    )
    parsed = replies.withColumn("reason", reply_error_reason()).withColumns(
        {
            "top": members(valid_body()),
            "series": parse_hourly_series(when(service == "weather", valid_body())),
        }
    )
    validated = apply_rejection_checks(
        add_pushdown_barrier(parsed),
        (map_contains_key(top_level_fields, "error"), "unsuccessful"),
        ((service == "catalog") & ~is_successful(body), "unsuccessful"),
        (~has_items(content), "empty"),
        (
            (service == "geocode")
            & ~has_nonzero_coordinates(*first_hit_coordinates(body)),
            "bad_coordinates",
        ),
        ((service == "weather") & ~has_equal_lengths(col("series")), "bad_series"),
    )
    return validated.select(
        *replies.columns, coalesce("reason", lit("ok")).alias("verdict")
    )


def validate_replies(replies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each attempt's verdict and write the full rejected rows to the quarantine table."""
    is_rejected = col("verdict") != "ok"
    rejected_body = when(is_rejected, col("body"))
    verdicts = materialize(classify_replies(replies).withColumn("body", rejected_body))
    warehouse.replace(QUARANTINE_TABLE, verdicts.filter(is_rejected))
    return verdicts.select("reply_id", "service", "request_key", "verdict")


def find_pending_requests(replies: DataFrame) -> DataFrame:
    """Return the expected requests that were never attempted or whose latest attempt failed."""
    geography = extract_geography(replies).rows
    expected_requests = union_all(
        [
            replies.filter(col("service").isin(*INDEPENDENT_SERVICES))
            .select(*REQUEST_KEY_COLUMNS)
            .distinct(),
            build_requests("geocode", geography, "concelho"),
            build_requests(
                "weather",
                filter_accepted(resolve_municipality_locations(replies, geography)),
                "request_key",
            ),
            build_census_requests(geography),
        ]
    )
    attempts = replies.select(
        *REQUEST_KEY_COLUMNS, "reply_id", "status", reply_error_reason().alias("reason")
    )
    attempts_by_request = add_pushdown_barrier(attempts).groupBy(*REQUEST_KEY_COLUMNS)
    attempts_by_request = attempts_by_request.agg(
        max_by("reason", "reply_id").alias("reason"),
        count("*").alias("attempts"),
        max_by("status", "reply_id").alias("last_status"),
    )
    history = join_null_safe(
        expected_requests, attempts_by_request, REQUEST_KEY_COLUMNS, "left"
    ).fillna({"attempts": 0})
    return filter_rejected(
        apply_rejection_checks(history, (col("attempts") == 0, "never_tried"))
    )


def reply_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a verdict for every recorded reply and quarantine the rejected ones."""
    return validate_replies(
        ParquetTables(spark, data_dir)["api_replies"], Warehouse.scratch(spark)
    )


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that a restarted run still has to send."""
    return find_pending_requests(ParquetTables(spark, data_dir)["api_replies"])
