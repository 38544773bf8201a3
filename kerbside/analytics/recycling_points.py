"""Spatial matching and clustering of official and community-mapped recycling points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, min_by, struct

from kerbside.functions.geo import mercator_to_degrees
from kerbside.functions.text import normalize_text
from kerbside.operators.relational import count_by, sum_by, fill_nulls_with_zero
from kerbside.operators.spatial import (
    COORDINATE_COLUMNS,
    cluster_within_radius,
    filter_valid_coordinates,
    find_nearest_within_radius,
)
from kerbside.plans.silver import community_points
from kerbside.schemas import PARISH
from kerbside.session import run_concurrently
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import ParquetTables, TableSource

POINT_MATCH_RADIUS_M = 50
SITE_CLUSTER_RADIUS_M = 25
PARISH_MATCH_RADIUS_M = 1_000


def locate_official_points(points: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` to landed council points, dropping invalid coordinates."""
    lat_lon = mercator_to_degrees(col("x"), col("y"))
    return filter_valid_coordinates(
        points.withColumns(dict(zip(COORDINATE_COLUMNS, lat_lon)))
    )


def match_to_official(nodes: DataFrame, points: DataFrame) -> DataFrame:
    """Left join community points with valid coordinates to the nearest official one within 50 m."""
    nodes = filter_valid_coordinates(nodes)
    nearest = find_nearest_within_radius(
        nodes, locate_official_points(points), POINT_MATCH_RADIUS_M, "objectid"
    )
    return nodes.join(nearest.hint("merge"), list(COORDINATE_COLUMNS), "left").select(
        "osm_id",
        col("objectid").alias("id_cml"),
        "distance_m",
        isnull("objectid").alias("unofficial"),
    )


def extract_city_blocks(landed_incidents: DataFrame) -> DataFrame:
    """Return the distinct complaint locations, each with its most frequent parish key."""
    locations = landed_incidents.select(
        "latitude_subseccao", "longitude_subseccao", "freguesia"
    )
    locations = filter_valid_coordinates(
        locations.toDF(*COORDINATE_COLUMNS, "freguesia").dropna()
    )
    raw_name_counts = count_by(locations, locations.columns, "rows")
    parish_counts = sum_by(
        raw_name_counts,
        [*COORDINATE_COLUMNS, normalize_text("freguesia").alias(PARISH)],
        ["rows"],
    )
    top_parish = min_by(PARISH, struct(-col("rows"), PARISH))
    return parish_counts.groupBy(*COORDINATE_COLUMNS).agg(top_parish.alias(PARISH))


def assign_parishes(nodes: DataFrame, landed_incidents: DataFrame) -> DataFrame:
    """Assign each community point the parish of the nearest city block within 1 km, or null."""
    nearest = find_nearest_within_radius(
        filter_valid_coordinates(nodes),
        extract_city_blocks(landed_incidents),
        PARISH_MATCH_RADIUS_M,
        PARISH,
    )
    geocoded = nodes.join(nearest.hint("merge"), list(COORDINATE_COLUMNS), "left")
    return geocoded.select("osm_id", PARISH, "distance_m")


def summarise_material_access(landed: TableSource) -> DataFrame:
    """Count official points, and community points by accepted material, per parish key."""
    nodes = community_points(landed["map_nodes"])
    points = landed["council_points"]
    parishes, matches = run_concurrently(
        nodes.sparkSession,
        lambda: assign_parishes(nodes, landed["incidents"]),
        lambda: match_to_official(nodes, points),
    )
    # Hint sort-merge joins: each side has one row per node, but is so narrow that Spark would
    # otherwise broadcast it.
    community_counts = (
        nodes.join(parishes.dropna(subset=PARISH).hint("merge"), "osm_id")
        .join(matches.select("osm_id", "unofficial").hint("merge"), "osm_id")
        .groupBy(PARISH)
        .agg(
            count("*").alias("community_points"),
            count_if("unofficial").alias("unofficial_points"),
            count_if("recicla_vidro").alias("glass_points"),
            count_if("recicla_papel").alias("paper_points"),
            count_if("recicla_plastico").alias("plastic_points"),
        )
    )
    points_with_parish = points.dropna(subset="fre_ab")
    official_counts = count_by(
        points_with_parish, [normalize_text("fre_ab").alias(PARISH)], "official_points"
    )
    joined = official_counts.join(community_counts, PARISH, "full")
    return fill_nulls_with_zero(joined, joined.drop(PARISH).columns)


def cluster_sites(nodes: DataFrame, points: DataFrame) -> DataFrame:
    """Cluster official and community points into sites, transitively linking points within 25 m.

    Points without valid coordinates are dropped. A site is identified by its lowest point id, with
    official points taking precedence over community points.
    """
    columns = ("origin", "point_id", *COORDINATE_COLUMNS)
    official = locate_official_points(points).select(
        lit("council"), "objectid", *COORDINATE_COLUMNS
    )
    community = filter_valid_coordinates(nodes).select(
        lit("community"), "osm_id", *COORDINATE_COLUMNS
    )
    members = materialize(
        cluster_within_radius(
            official.union(community).toDF(*columns), SITE_CLUSTER_RADIUS_M
        )
    )
    precedence = struct(col("origin") != "council", "point_id")
    sites = members.groupBy("chain").agg(
        min_by("origin", precedence).alias("site_origin"),
        min_by("point_id", precedence).alias("site_id"),
        count("*").alias("site_points"),
    )
    return members.join(sites, "chain").drop("chain", *COORDINATE_COLUMNS)


def match_community_to_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match community-mapped points to official points, flagging unmatched ones as unofficial."""
    tables = ParquetTables(spark, data_dir)
    return match_to_official(
        community_points(tables["map_nodes"]), tables["council_points"]
    )


def reverse_geocode_community_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parish of each community-mapped point."""
    tables = ParquetTables(spark, data_dir)
    return assign_parishes(community_points(tables["map_nodes"]), tables["incidents"])


def material_access_by_parish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points that accept glass, paper and plastic in each parish."""
    return summarise_material_access(ParquetTables(spark, data_dir))


def recycling_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located official and community points into physical sites."""
    tables = ParquetTables(spark, data_dir)
    return cluster_sites(
        community_points(tables["map_nodes"]), tables["council_points"]
    )
