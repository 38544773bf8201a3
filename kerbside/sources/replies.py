"""Deduplicate recorded API responses to the latest attempt and classify their errors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from kerbside.functions.json_text import is_document
from kerbside.functions.text import classify
from kerbside.operators.relational import add_pushdown_barrier, get_latest_per_key

HTTP_OK = 200

# Columns that identify a request. Only census requests have a ``varcd`` (the indicator code).
REQUEST_KEY_COLUMNS = ("service", "request_key", "varcd")
SUBJECT_KEY_COLUMNS = ("service", "request_key")


class ExtractResult(NamedTuple):
    """The rows extracted from a source, and an error row with a ``reason`` per failed request."""

    rows: DataFrame
    errors: DataFrame


def status_error_reason() -> Column:
    """Return ``no_reply`` or ``http_error``, or null for a response with status 200."""
    status = col("status")
    return classify([(status.isNull(), "no_reply"), (status != HTTP_OK, "http_error")])


def reply_error_reason() -> Column:
    """Return :func:`status_error_reason`, or ``bad_json`` if the body is not a JSON object or array."""
    return coalesce(status_error_reason(), when(~is_document(col("body")), "bad_json"))


def valid_body() -> Column:
    """Return the response body, or null if the row has an error ``reason``."""
    return when(col("reason").isNull(), col("body"))


def get_latest_replies(
    replies: DataFrame, *services: str, keys: Sequence[str] = SUBJECT_KEY_COLUMNS
) -> DataFrame:
    """Return the latest attempt for each request to the services, with any error as ``reason``.

    The latest attempt is used regardless of status, so a failure supersedes an earlier success.
    """
    attempts = replies.filter(col("service").isin(*services))
    attempts = attempts.select(*keys, "reply_id", "status", "body", "failure")
    # Omit a constant key: Spark drops it from later join keys, which would cause another shuffle.
    partition_keys = [key for key in keys if key != "service" or len(services) > 1]
    latest = get_latest_per_key(attempts, partition_keys, ["reply_id"])
    return add_pushdown_barrier(
        latest.withColumn("reason", reply_error_reason()), "reason"
    )


def build_requests(service: str, df: DataFrame, key: str) -> DataFrame:
    """Build one request to a service for each distinct non-null value of the ``key`` column."""
    requests = df.select(lit(service).alias("service"), col(key).alias("request_key"))
    return requests.dropna().distinct()


def join_latest_replies(
    requests: DataFrame, latest: DataFrame, keys: Sequence[str] = SUBJECT_KEY_COLUMNS
) -> DataFrame:
    """Left join requests to their latest responses, marking unmatched ones as ``never_tried``."""
    reason = when(col("reply_id").isNull(), "never_tried").otherwise(col("reason"))
    # Bodies compress so well that Spark would underestimate their size and broadcast them. They are
    # already partitioned by the join keys, so a sort-merge join does not shuffle them again.
    return requests.join(latest.hint("merge"), list(keys), "left").withColumn(
        "reason", reason
    )


def apply_rejection_checks(
    outcomes: DataFrame, *checks: tuple[Column, str]
) -> DataFrame:
    """Fill a null ``reason`` from the first ``(condition, reason)`` check that matches the row."""
    return outcomes.withColumn("reason", coalesce("reason", classify(checks)))


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    """Return the rows without an error ``reason``."""
    return outcomes.filter(col("reason").isNull())


def filter_rejected(outcomes: DataFrame) -> DataFrame:
    """Return the rows with an error ``reason``."""
    return outcomes.filter(col("reason").isNotNull())
