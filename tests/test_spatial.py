"""Tests that check radius searches against brute force. A tiny cell capacity forces cell splits."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kerbside.analytics.complaint_places import new_point_siting
from kerbside.equivalent_sql import build_equivalent_sql
from kerbside.operators import joins
from kerbside.operators.spatial import (
    CELL_CAPACITY,
    cluster_within_radius,
    find_nearest_within_radius,
    sum_within_radius,
)
from kerbside.storage.scratch import materialize_to_table
from tests.brute_force import (
    group_by_label,
    find_connected_components,
    great_circle_distance_m,
)
from tests.builders import rows
from tests.comparison import run_sql

RADIUS_M = 60
CAPACITIES = [6, CELL_CAPACITY]


def generate_points(seed: int) -> list[tuple]:
    """Generate a town with a dense centre, plus near-duplicate, antimeridian, polar and duplicate points."""
    rng = random.Random(seed)

    def sample_around(
        latitude: float,
        longitude: float,
        lat_spread: float,
        lon_spread: float,
        count: int,
    ) -> list:
        return [
            (
                latitude + rng.uniform(-lat_spread, lat_spread),
                (longitude + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    return [
        *sample_around(38.7, -9.1, 4e-3, 4e-3, 150),
        *sample_around(38.7, -9.1, 5e-4, 5e-4, 150),
        *sample_around(38.701, -9.1, 1e-8, 1e-8, 30),
        *sample_around(-16.8, 180, 1e-3, 1e-3, 30),
        *sample_around(89.999, 0, 9e-4, 180, 30),
        *[(38.7005, -9.1005)] * 200,
    ]


PROBES = generate_points(1)
TARGETS = generate_points(2)


def create_points_df(spark, points: list[tuple]):
    indexed_points = [(*point, index, index % 2) for index, point in enumerate(points)]
    return spark.createDataFrame(
        indexed_points, "latitude double, longitude double, n int, side int"
    )


@pytest.mark.parametrize("capacity", CAPACITIES)
def test_sum_within_radius_matches_brute_force(spark, capacity):
    expected = Counter()
    for side, probe in {(index % 2, point) for index, point in enumerate(PROBES)}:
        for index, target in enumerate(TARGETS):
            if index % 2 == side and great_circle_distance_m(probe, target) <= RADIUS_M:
                expected[side, *probe] += index
    probes_df = create_points_df(spark, PROBES)
    targets_df = create_points_df(spark, TARGETS)
    actual_df = sum_within_radius(
        probes_df, targets_df, RADIUS_M, ["n"], ["side"], capacity
    )
    assert rows(actual_df) == Counter(
        (*probe, total) for probe, total in expected.items()
    )


@pytest.mark.parametrize("capacity", CAPACITIES)
def test_find_nearest_within_radius_matches_brute_force(spark, capacity):
    nearest_by_probe = {
        p: min((great_circle_distance_m(p, t), n) for n, t in enumerate(TARGETS))
        for p in set(PROBES)
    }
    expected = {
        probe: nearest
        for probe, nearest in nearest_by_probe.items()
        if nearest[0] <= RADIUS_M
    }
    probes_df = create_points_df(spark, PROBES)
    targets_df = create_points_df(spark, TARGETS)
    actual = find_nearest_within_radius(
        probes_df, targets_df, RADIUS_M, "n", capacity
    ).collect()
    assert len(actual) == len(expected)
    for row in actual:
        nearest = expected[row.latitude, row.longitude]
        assert (row.distance_m, row.n) == pytest.approx(nearest, abs=1e-6)


@pytest.mark.parametrize("capacity", CAPACITIES)
def test_cluster_within_radius_matches_brute_force(spark, capacity):
    points = set(TARGETS)
    edges = [
        (a, b)
        for a in points
        for b in points
        if a <= b and great_circle_distance_m(a, b) <= RADIUS_M
    ]
    actual = cluster_within_radius(
        create_points_df(spark, TARGETS), RADIUS_M, capacity
    ).collect()
    assert len(actual) == len(TARGETS)
    assert group_by_label(
        ((r.latitude, r.longitude), r.chain) for r in actual
    ) == find_connected_components(edges)


@pytest.mark.parametrize("capacity", CAPACITIES)
def test_targets_above_broadcast_threshold_are_not_broadcast(
    spark, capacity, monkeypatch, capsys
):
    probes_df = materialize_to_table(create_points_df(spark, PROBES))
    targets_df = materialize_to_table(create_points_df(spark, TARGETS))
    expected = rows(find_nearest_within_radius(probes_df, targets_df, RADIUS_M, "n"))
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 0)
    actual_df = find_nearest_within_radius(
        probes_df, targets_df, RADIUS_M, "n", capacity
    )
    actual_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert rows(actual_df) == expected


def test_new_point_siting_matches_greedy_selection(spark, awkward_dir):
    points = run_sql(build_equivalent_sql("located_points"), awkward_dir).to_pylist()
    official_points = [(p["lat"], p["lon"]) for p in points if p["origin"] == "council"]
    unserved_by_parish: dict[str, dict] = {}
    for row in run_sql(
        build_equivalent_sql("complaint_locations"), awkward_dir
    ).to_pylist():
        parish, *location, complaints = row.values()
        if parish is not None and all(
            great_circle_distance_m(location, point) > 300 for point in official_points
        ):
            unserved_by_parish.setdefault(parish, {})[tuple(location)] = complaints

    expected = Counter()
    for parish, weights in unserved_by_parish.items():
        for pick_no in (1, 2, 3):
            coverage = {
                a: [b for b in weights if great_circle_distance_m(a, b) <= 300]
                for a in weights
            }
            if coverage:
                best_site = min(
                    coverage, key=lambda a: (-sum(weights[b] for b in coverage[a]), a)
                )
                served_weights = [
                    weights.pop(location) for location in coverage[best_site]
                ]
                expected[
                    parish,
                    pick_no,
                    *best_site,
                    len(served_weights),
                    sum(served_weights),
                ] += 1
    assert {site[1] for site in expected} == {1, 2, 3}
    assert rows(new_point_siting(spark, awkward_dir)) == expected
