"""Audit scans of paginated feature layers and extract the features of complete layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    format_string,
    inline,
    json_object_keys,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    map_values,
    min_by,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from kerbside.functions.json_text import is_valid_json, is_object_start, parse_json
from kerbside.functions.numbers import parse_as
from kerbside.functions.text import classify
from kerbside.operators.maps import widen_map
from kerbside.operators.relational import get_latest_per_key, spread, union_all
from kerbside.sources.endpoints import PAGE_SIZE
from kerbside.sources.replies import ExtractResult, status_error_reason
from kerbside.storage.scratch import materialize, materialize_to_table
from kerbside.storage.tables import ParquetTables

LAYER_KEY = ["layer_url", "kind"]
PAGE_KEY = [*LAYER_KEY, "result_offset"]

COMPLETE = "complete"
MISSING_PAGE = "missing_page"

FEATURES_SCHEMA = (
    "features array<struct<attributes map<string,string>, geometry map<string,string>>>"
)


def classify_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the latest attempt for each page, with a ``features`` count in place of its body.

    ``outcome`` is the reason a scan would stop at the page, or null for a full page.
    Bodies are validated before deduplication, so only these few columns are shuffled.
    """
    body = col("body")
    feature_count = col("features")
    feature_array = parse_json(body, "features array<struct<>>")["features"]
    outcome = classify(
        [
            (status_error_reason().isNotNull(), "request_failed"),
            (~(is_valid_json(body) & is_object_start(body)), "bad_json"),
            (array_contains(json_object_keys(body), "error"), "error_body"),
            (feature_count < page_size, COMPLETE),
        ]
    )
    classified_pages = pages.withColumn(
        "features", coalesce(array_size(feature_array), lit(0))
    ).select(
        *PAGE_KEY,
        "page_id",
        "status",
        "failure",
        feature_count,
        outcome.alias("outcome"),
    )
    return materialize(get_latest_per_key(classified_pages, PAGE_KEY, ["page_id"]))


def find_scan_ends(
    classified_pages: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the ``stop_offset`` and ``outcome`` of paginating each layer from offset 0.

    This is computed without iterating. A scan stops at the lowest offset where a page is not full,
    or where an expected page (the first one, or the one after a full page) is missing.
    """
    offset = col("result_offset")
    outcome = col("outcome")
    aligned_pages = classified_pages.filter(_is_valid_page_offset(page_size))
    expected = union_all(
        [
            classified_pages.select(
                *LAYER_KEY, lit(0).cast("bigint").alias("result_offset")
            ).distinct(),
            aligned_pages.filter(outcome.isNull()).select(
                *LAYER_KEY, (offset + page_size).alias("result_offset")
            ),
        ]
    )
    missing = expected.join(classified_pages, PAGE_KEY, "anti").withColumn(
        "outcome", lit(MISSING_PAGE)
    )
    candidate_ends = missing.unionByName(
        aligned_pages.filter(outcome.isNotNull()).select(*PAGE_KEY, outcome)
    )
    return candidate_ends.groupBy(LAYER_KEY).agg(
        min_by(outcome, offset).alias("outcome"), F.min(offset).alias("stop_offset")
    )


def audit_layers(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return each layer's scan outcome, ingested feature count and count of pages past its end."""
    classified_pages = classify_pages(pages, page_size)
    ingested_count = when(_is_ingested_page(page_size), col("features")).otherwise(0)
    return (
        classified_pages.drop("outcome")
        .join(find_scan_ends(classified_pages, page_size), LAYER_KEY)
        .groupBy(*LAYER_KEY, "outcome", "stop_offset")
        .agg(
            F.sum(ingested_count).alias("features_landed"),
            count_if(col("result_offset") > col("stop_offset")).alias("pages_ignored"),
        )
    )


def flatten_features(pages: DataFrame) -> DataFrame:
    """Return ``(layer_url, fields)`` per feature, merging its attributes and geometry into one map.

    Keys are lower-cased, and the geometry takes precedence on duplicate keys.
    """
    source_maps = [
        coalesce(column, create_map()) for column in ("geometry", "attributes")
    ]
    all_names = concat(*map(map_keys, source_maps))
    names, values = col("names"), col("values")
    distinct_names = array_distinct(names)
    first_values = transform(
        distinct_names, lambda name: values[array_position(names, name) - 1]
    )
    has_unique_names = size(distinct_names) == size(names)
    fields = map_from_arrays(
        distinct_names, when(has_unique_names, values).otherwise(first_values)
    )
    return (
        pages.select(
            "layer_url", inline(parse_json(col("body"), FEATURES_SCHEMA)["features"])
        )
        .withColumn("names", transform(all_names, lambda name: lower(name)))
        .withColumn("values", concat(*map(map_values, source_maps)))
        .select("layer_url", fields.alias("fields"))
    )


def extract_layers(
    pages: DataFrame, kind: str, page_size: int = PAGE_SIZE
) -> ExtractResult:
    """Extract the features of all layers of a kind, discarding any layer with an incomplete scan."""
    pages = pages.filter(col("kind") == kind)
    classified_pages = classify_pages(pages, page_size)
    scan_ends = find_scan_ends(classified_pages, page_size)
    ingested_pages = (
        classified_pages.drop("outcome")
        .join(scan_ends, LAYER_KEY)
        .filter(_is_ingested_page(page_size))
    )
    # Materializing the IDs gives Spark their actual size, so it can broadcast them when small.
    bodies = pages.join(
        materialize_to_table(ingested_pages.select("page_id")), "page_id", "semi"
    )
    features = flatten_features(spread(bodies.select("layer_url", "body")))

    page_statuses = classified_pages.drop("outcome").withColumnRenamed(
        "result_offset", "stop_offset"
    )
    failed_layers = scan_ends.filter(col("outcome") != COMPLETE).join(
        page_statuses, [*LAYER_KEY, "stop_offset"], "left"
    )
    offset_message = format_string("at offset %d", "stop_offset")
    errors = failed_layers.withColumn(
        "failure", concat_ws(": ", offset_message, "failure")
    )
    column_renames = {
        "kind": "service",
        "layer_url": "request_key",
        "outcome": "reason",
    }
    return ExtractResult(
        materialize(features), errors.withColumnsRenamed(column_renames)
    )


def to_typed_features(features: DataFrame, schema: StructType) -> DataFrame:
    """Extract the schema's fields from the ``fields`` map as typed columns."""
    fields = col("fields")
    typed_columns = [
        parse_as(fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return features.select("layer_url", *typed_columns)


def pivot_features(features: DataFrame) -> DataFrame:
    """Pivot the ``fields`` map into one column per distinct key."""
    return widen_map(features, "fields")


def layer_scan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scan outcome of each recorded layer, so that discarded layers are visible."""
    return audit_layers(ParquetTables(spark, data_dir)["layer_pages"])


def _is_valid_page_offset(page_size: int) -> Column:
    return (col("result_offset") >= 0) & (col("result_offset") % page_size == 0)


def _is_ingested_page(page_size: int) -> Column:
    is_within_scan = _is_valid_page_offset(page_size) & (
        col("result_offset") <= col("stop_offset")
    )
    return is_within_scan & (col("outcome") == COMPLETE)
