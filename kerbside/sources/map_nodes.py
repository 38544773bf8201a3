"""Extract OpenStreetMap nodes and their free-form tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    lower,
    map_contains_key,
    map_filter,
    min_by,
    size,
    struct,
    when,
)

from kerbside import schemas
from kerbside.functions.json_text import parse_json
from kerbside.functions.numbers import to_double, to_whole
from kerbside.operators.maps import filter_tag, widen_map
from kerbside.operators.relational import count_by
from kerbside.sources.replies import (
    ExtractResult,
    get_latest_replies,
    apply_rejection_checks,
    filter_rejected,
    valid_body,
)
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import ParquetTables

ELEMENTS_SCHEMA = (
    "elements array<struct<id string, lat string, lon string, tags map<string,string>>>"
)

NODE_COLUMNS = ("osm_id", "lat", "lon")
COLUMN_TO_TAG = {
    "amenity": "amenity",
    "recycling_type": "recycling_type",
    **schemas.MATERIAL_TAGS,
}


def parse_elements(replies: DataFrame) -> DataFrame:
    """Return the latest response for each search area, with its body parsed into ``elements``."""
    elements = parse_json(valid_body(), ELEMENTS_SCHEMA)["elements"]
    parsed = (
        get_latest_replies(replies, "map").withColumn("elements", elements).drop("body")
    )
    return apply_rejection_checks(
        parsed, (coalesce(array_size("elements"), lit(0)) == 0, "empty")
    )


def flatten_elements(parsed: DataFrame) -> DataFrame:
    """Return ``(search_area, osm_id, lat, lon, tags)`` per node. Tags override same-named fields."""

    def get_tag_or_field(tag: str, field: str) -> Column:
        return when(map_contains_key("tags", tag), col("tags")[tag]).otherwise(
            col(field)
        )

    return parsed.select(
        col("request_key").alias("search_area"), inline("elements")
    ).select(
        "search_area",
        to_whole(get_tag_or_field("osm_id", "id")).alias("osm_id"),
        to_double(get_tag_or_field("lat", "lat")).alias("lat"),
        to_double(get_tag_or_field("lon", "lon")).alias("lon"),
        "tags",
    )


def extract_map_nodes(replies: DataFrame) -> ExtractResult:
    """Extract the nodes of all search areas, without deduplicating across areas."""
    parsed = materialize(parse_elements(replies))
    return ExtractResult(flatten_elements(parsed), filter_rejected(parsed))


def to_typed_nodes(nodes: DataFrame) -> DataFrame:
    """Replace ``tags`` with a tag count and one column per tag used by the silver layer."""
    tags = col("tags")
    tag_count = when(tags.isNull(), 0).otherwise(size(tags))
    tag_columns = {column: tags[tag] for column, tag in COLUMN_TO_TAG.items()}
    return nodes.withColumns({"tag_count": tag_count, **tag_columns}).drop("tags")


def pivot_nodes(nodes: DataFrame) -> DataFrame:
    """Pivot the ``tags`` map into one column per distinct tag key."""
    other_tags = map_filter("tags", lambda key, _: ~key.isin(*NODE_COLUMNS))
    nodes = nodes.withColumn("tags", other_tags)
    return widen_map(nodes, "tags", reserved=list(COLUMN_TO_TAG.values()))


def parse_tagged_nodes(replies: DataFrame) -> DataFrame:
    """Return ``(osm_id, tags)`` for every element, using the ID assigned by the map service."""
    elements = inline(parse_json(valid_body(), ELEMENTS_SCHEMA)["elements"])
    nodes = get_latest_replies(replies, "map").select(elements)
    return nodes.select(to_whole(col("id")).alias("osm_id"), "tags")


def explode_node_tags(nodes: DataFrame) -> DataFrame:
    """Explode node tags into distinct ``(osm_id, tag_key, tag_value)`` rows."""
    return nodes.select(
        "osm_id", explode("tags").alias("tag_key", "tag_value")
    ).distinct()


def summarise_tags(tags: DataFrame) -> DataFrame:
    """Return each tag key's node and value counts, most frequent value and case-collision flag."""
    tags = materialize(tags)
    key_stats = tags.groupBy("tag_key").agg(count_distinct("osm_id").alias("nodes"))
    value_stats = (
        tags.dropna(subset="tag_value")
        .groupBy("tag_key", "tag_value")
        .agg(count("osm_id").alias("nodes"))
        .groupBy("tag_key")
        .agg(
            count("*").alias("distinct_values"),
            min_by("tag_value", struct(-col("nodes"), "tag_value")).alias("top_value"),
        )
    )
    key_stats = key_stats.withColumn("lowered", lower("tag_key"))
    return (
        key_stats.join(count_by(key_stats, ["lowered"], "spellings"), "lowered")
        .join(value_stats, "tag_key", "left")
        .select(
            "tag_key",
            "nodes",
            coalesce("distinct_values", lit(0)).alias("distinct_values"),
            "top_value",
            (col("spellings") > 1).alias("case_clash"),
        )
    )


def map_tag_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the tag keys in the recorded map responses, which determine the bronze columns."""
    return summarise_tags(
        explode_node_tags(
            parse_tagged_nodes(ParquetTables(spark, data_dir)["api_replies"])
        )
    )


def recycling_node_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tags of the nodes tagged ``amenity=recycling``."""
    nodes = parse_tagged_nodes(ParquetTables(spark, data_dir)["api_replies"])
    return explode_node_tags(filter_tag(nodes, "amenity", "recycling"))
