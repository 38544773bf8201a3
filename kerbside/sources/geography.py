"""Build the district, municipality and parish hierarchy from three services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, size, upper, when

from kerbside.functions.json_text import (
    get_first_present_value,
    is_valid_json,
    items,
    members,
    is_object_start,
)
from kerbside.functions.text import classify, empty_as_null
from kerbside.operators.relational import fill_from_lookup, union_all
from kerbside.sources.replies import (
    ExtractResult,
    join_latest_replies,
    get_latest_replies,
    filter_rejected,
    build_requests,
    valid_body,
)
from kerbside.storage.scratch import materialize

UNKNOWN = "N/A"

# JSON fields that may hold a municipality's code and its parishes, in order of precedence.
CODE_FIELDS = ("codigoine", "ine")
PARISH_FIELDS = ("freguesias", "results")


def parse_municipalities(districts: DataFrame) -> DataFrame:
    """Return ``(distrito, name, codigoine)`` per municipality, listed as an object or plain name."""
    item, fields = col("item"), col("fields")
    return (
        districts.withColumn(
            "item", explode(items(members(valid_body())["municipios"]))
        )
        .withColumn("fields", members(item))
        .select(
            upper("request_key").alias("distrito"),
            when(is_object_start(item), fields["nome"]).otherwise(item).alias("name"),
            get_first_present_value(fields, CODE_FIELDS).alias("codigoine"),
        )
        .filter(col("name") != "")
    )


def build_follow_up_requests(municipalities: DataFrame) -> DataFrame:
    """Build parish requests for all municipalities, and detail requests for those without a code."""
    missing_code = municipalities.filter(empty_as_null("codigoine").isNull())
    return build_requests("parishes", municipalities, "name").unionByName(
        build_requests("municipality", missing_code, "name")
    )


def flatten_hierarchy(
    municipalities: DataFrame, details: DataFrame, parishes: DataFrame
) -> DataFrame:
    """Return one row per municipality and parish, given the latest detail and parish responses.

    A municipality whose parish request returned an empty list or an HTTP error keeps one row, with
    the parish ``N/A``. One whose parish response is missing or malformed is dropped.
    """
    with_codes = fill_from_lookup(
        municipalities, _parse_municipality_codes(details), "name", "codigoine", UNKNOWN
    )
    return with_codes.join(_parse_parish_names(parishes), "name").select(
        "codigoine", "distrito", upper("name").alias("concelho"), "freguesia"
    )


def extract_geography(replies: DataFrame) -> ExtractResult:
    """Extract the hierarchy from recorded responses, along with any failed or missing requests."""
    latest = materialize(
        get_latest_replies(replies, "district", "municipality", "parishes")
    )
    districts, details, parishes = (
        latest.filter(col("service") == service)
        for service in ("district", "municipality", "parishes")
    )
    municipalities = parse_municipalities(districts)
    outcomes = union_all(
        [
            districts,
            join_latest_replies(build_follow_up_requests(municipalities), latest),
        ]
    )
    rows = materialize(flatten_hierarchy(municipalities, details, parishes))
    return ExtractResult(rows, filter_rejected(outcomes))


def _is_http_error() -> Column:
    return col("reason") == "http_error"


def _parse_municipality_codes(details: DataFrame) -> DataFrame:
    code = classify(
        [(_is_http_error(), None)],
        get_first_present_value(members(valid_body()), CODE_FIELDS, UNKNOWN),
    )
    return details.select(col("request_key").alias("name"), code.alias("codigoine"))


def _parse_parish_names(parishes: DataFrame) -> DataFrame:
    body, names = valid_body(), col("names")
    parishes_json = when(
        is_object_start(body), get_first_present_value(members(body), PARISH_FIELDS)
    ).otherwise(body)
    has_usable_response = _is_http_error() | (
        col("status").isNotNull() & is_valid_json(col("body"))
    )
    names_or_unknown = when(size(names) > 0, names).otherwise(lit([UNKNOWN]))
    return (
        parishes.filter(has_usable_response)
        .withColumn("names", items(parishes_json))
        .select(
            col("request_key").alias("name"),
            explode(names_or_unknown).alias("freguesia"),
        )
    )
