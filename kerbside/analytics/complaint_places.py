"""Spatial analysis of complaints: nearby capacity, hotspots and siting of new recycling points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, struct

from kerbside.analytics.recycling_points import locate_official_points
from kerbside.functions.geo import distance_m
from kerbside.functions.text import classify
from kerbside.operators.relational import (
    count_by,
    add_pushdown_barrier,
    sum_by,
    union_all,
    fill_nulls_with_zero,
)
from kerbside.operators.spatial import (
    COORDINATE_COLUMNS,
    cluster_within_radius,
    filter_valid_coordinates,
    find_nearest_within_radius,
    sum_within_radius,
)
from kerbside.plans.gold import compute_point_capacity
from kerbside.plans.silver import SilverViews
from kerbside.schemas import PARISH
from kerbside.session import run_concurrently
from kerbside.storage.scratch import materialize, materialize_to_table

WALKING_DISTANCE_M = 300
HOTSPOT_RADIUS_M = 250
MIN_CORE_COMPLAINTS = 300
NEW_POINTS_PER_PARISH = 3


def aggregate_complaint_locations(
    incidents: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count silver ``complaints`` by ``group_cols`` and location, dropping invalid coordinates."""
    located = add_pushdown_barrier(
        filter_valid_coordinates(incidents).select(*group_cols, *COORDINATE_COLUMNS)
    ).dropna()
    return materialize(count_by(located, located.columns, "complaints"))


def add_nearby_capacity(
    locations: DataFrame, points: DataFrame, containers: DataFrame
) -> DataFrame:
    """Add the official point count, litres and nearest point distance within walking distance."""
    measures = ["points_nearby", "litres_nearby"]
    capacity = locate_official_points(compute_point_capacity(points, containers))
    capacity = capacity.withColumns(dict(zip(measures, (lit(1), col("litres")))))
    totals, nearest = run_concurrently(
        locations.sparkSession,
        lambda: sum_within_radius(locations, capacity, WALKING_DISTANCE_M, measures),
        lambda: find_nearest_within_radius(
            locations, locate_official_points(points), WALKING_DISTANCE_M, "objectid"
        ),
    )
    nearest = nearest.select(*COORDINATE_COLUMNS, col("distance_m").alias("nearest_m"))
    joined = locations.join(totals, list(COORDINATE_COLUMNS), "left").join(
        nearest, list(COORDINATE_COLUMNS), "left"
    )
    return fill_nulls_with_zero(joined, measures)


def find_hotspots(
    locations: DataFrame,
    radius_m: float = HOTSPOT_RADIUS_M,
    min_complaints: int = MIN_CORE_COMPLAINTS,
) -> DataFrame:
    """Cluster locations with DBSCAN, weighted by complaint count.

    A *core* location has at least ``min_complaints`` complaints within the radius. Connected cores
    form a hotspot, identified by its southernmost core. A *border* location is assigned to the
    hotspot of its nearest core.
    """
    nearby_counts = sum_within_radius(locations, locations, radius_m, ["complaints"])
    locations = materialize(
        locations.join(
            nearby_counts.toDF(*COORDINATE_COLUMNS, "complaints_nearby"),
            list(COORDINATE_COLUMNS),
        )
    )
    is_core = col("complaints_nearby") >= min_complaints

    core_clusters = materialize(
        cluster_within_radius(
            locations.filter(is_core).select(*COORDINATE_COLUMNS), radius_m
        )
    )
    hotspot_ids = core_clusters.groupBy("chain").agg(
        F.min(struct(*COORDINATE_COLUMNS)).alias("hotspot")
    )
    borders = find_nearest_within_radius(
        locations.filter(~is_core),
        core_clusters.withColumn("core", struct(*COORDINATE_COLUMNS, "chain")),
        radius_m,
        "core",
    )
    members = core_clusters.unionByName(
        borders.select(*COORDINATE_COLUMNS, "core.chain")
    ).join(hotspot_ids, "chain")
    role = classify([(is_core, "core"), (isnotnull("chain"), "border")], "outside")
    return locations.join(members, list(COORDINATE_COLUMNS), "left").select(
        *locations.columns,
        role.alias("role"),
        *[col("hotspot")[name].alias(f"hotspot_{name}") for name in COORDINATE_COLUMNS],
    )


def propose_points(
    locations: DataFrame,
    points: DataFrame,
    points_per_parish: int = NEW_POINTS_PER_PARISH,
    radius_m: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Select new point locations per parish by greedy maximum coverage of unserved complaints.

    Each iteration selects for all parishes in the same Spark job, so no parish has to be collected
    into a single task.
    """
    served = find_nearest_within_radius(
        locations, locate_official_points(points), radius_m, "objectid"
    )
    unserved = locations.join(served, list(COORDINATE_COLUMNS), "anti").withColumn(
        "locations", lit(1)
    )
    measures = ["locations", "complaints"]
    sort_key = struct(-col("complaints"), *COORDINATE_COLUMNS)
    distance_to_pick = distance_m(
        *map(col, COORDINATE_COLUMNS),
        *[col("pick")[name] for name in COORDINATE_COLUMNS],
    )

    unserved = materialize_to_table(unserved)
    proposals = []
    coverage = sum_within_radius(unserved, unserved, radius_m, measures, scope=[PARISH])
    for pick_no in range(1, points_per_parish + 1):
        coverage = materialize_to_table(coverage)
        best_candidate = min_by(struct(*COORDINATE_COLUMNS, *measures), sort_key).alias(
            "pick"
        )
        selected = materialize_to_table(coverage.groupBy(PARISH).agg(best_candidate))
        proposals.append(
            selected.select(PARISH, lit(pick_no).alias("pick_no"), "pick.*")
        )
        if pick_no == points_per_parish:
            break
        # Only candidates near the selected point lose coverage, so only those are recomputed.
        with_pick = unserved.join(selected, PARISH)
        served = with_pick.filter(distance_to_pick <= radius_m)
        unserved = with_pick.filter(distance_to_pick > radius_m)
        nearby = unserved.filter(distance_to_pick < 3 * radius_m)
        unserved = unserved.drop("pick")
        lost_coverage = sum_within_radius(
            nearby, served, radius_m, measures, scope=[PARISH]
        )
        remaining = (
            coverage.join(selected, PARISH)
            .filter(distance_to_pick > radius_m)
            .drop("pick")
        )
        deltas = lost_coverage.withColumns({name: -col(name) for name in measures})
        coverage = sum_by(
            union_all([remaining, deltas]), [PARISH, *COORDINATE_COLUMNS], measures
        )
    return union_all(proposals).withColumnsRenamed(
        {name: f"{name}_served" for name in measures}
    )


def complaint_site_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare complaints at each location with the recycling capacity within walking distance."""
    views = SilverViews.over(spark, data_dir)
    points = views.landed["council_points"]
    containers = views.landed["route_containers"]
    return add_nearby_capacity(
        aggregate_complaint_locations(views.incidents), points, containers
    )


def complaint_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high complaint density, ignoring parish boundaries."""
    return find_hotspots(
        aggregate_complaint_locations(SilverViews.over(spark, data_dir).incidents)
    )


def new_point_siting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose up to three new recycling points per parish, at unserved complaint locations."""
    views = SilverViews.over(spark, data_dir)
    locations = aggregate_complaint_locations(views.incidents, [PARISH])
    return propose_points(locations, views.landed["council_points"])
