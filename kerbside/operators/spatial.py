"""Exact radius searches on the sphere: sums, nearest neighbours and single-linkage clusters.

Every input has ``latitude`` and ``longitude`` columns in degrees. *Probes* are the query points,
*targets* are the points being searched, and the radius is inclusive. Rows with identical
coordinates are reduced to one before the search.

Targets are indexed in a 3D grid of cells two radii wide, so a probe joins to at most eight cells.
Pairwise distances are computed only for sparse cells. A dense cell is tested by its bounding box
instead: it is pruned if out of range, answered from its aggregates if fully within range, and
otherwise subdivided into cells that are tested the same way. In a dense town centre, a probe's cost
therefore depends on the cells along the boundary of its circle, not on all the points inside.

Probes are never broadcast. Targets and their cells are, but only if a count shows they are small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from kerbside.functions.geo import (
    EARTH_RADIUS_M,
    to_cartesian,
    distance_m,
    is_valid_coordinate,
)
from kerbside.operators.components import connected_components
from kerbside.operators.joins import choose_join_hint, prepare_lookup_if_nonempty
from kerbside.operators.relational import count_by, spread, sum_by, union_all
from kerbside.storage.scratch import materialize, materialize_to_table

COORDINATE_COLUMNS = ("latitude", "longitude")
AXES = ("x", "y", "z")
BBOX_COLUMNS = ("low_x", "low_y", "low_z", "high_x", "high_y", "high_z")

# A grid cell with more targets than this is dense, and is subdivided until its subcells are small.
CELL_CAPACITY = 400
SMALL_CELL_THRESHOLD = 48
SPLITS_PER_AXIS = 4
# Floating-point margin for bounding box tests. Pairs within the margin get an exact distance check.
TOLERANCE_M = 1e-7

# Splits the cells in a probe's range into those accepted in full and those to search further.
CellResolver = Callable[[DataFrame], tuple[DataFrame | None, DataFrame]]


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Return the rows with valid coordinates."""
    return df.filter(is_valid_coordinate(col("latitude"), col("longitude")))


def sum_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    measures: Sequence[str],
    scope: Sequence[str] = (),
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Sum the measures of the targets within the radius of each probe location.

    Probes with no target in range are omitted. ``scope`` lists extra join keys on which a probe
    and a target must match.
    """
    location_keys = [*scope, *COORDINATE_COLUMNS]
    is_contained = _is_bbox_within_radius(radius_m)
    search = _RadiusSearch(
        radius_m,
        capacity,
        triage=lambda cells: (cells.filter(is_contained), cells.filter(~is_contained)),
        summaries=[F.sum(name).alias(name) for name in measures],
        scope=scope,
    )
    matches = search.run(
        probes.select(location_keys), sum_by(targets, location_keys, measures)
    )
    return sum_by(matches, location_keys, measures)


def find_nearest_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    label_col: str,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return the nearest target's ``label_col`` and ``distance_m`` for each probe location.

    Probes with no target in range are omitted. Ties are broken by the smallest label.
    """

    def prune_farther_cells(cells: DataFrame) -> tuple[None, DataFrame]:
        """Drop cells whose minimum distance exceeds another cell's maximum distance."""
        upper_bound = (
            F.min("far").over(Window.partitionBy(*COORDINATE_COLUMNS)) + TOLERANCE_M
        )
        return None, cells.withColumn("bound", upper_bound).filter(
            col("near") <= col("bound")
        )

    locations = targets.groupBy(*COORDINATE_COLUMNS).agg(
        F.min(label_col).alias(label_col)
    )
    matches = _RadiusSearch(radius_m, capacity, prune_farther_cells).run(
        probes.select(*COORDINATE_COLUMNS), locations
    )
    nearest = F.min(struct("distance_m", label_col)).alias("nearest")
    return (
        matches.groupBy(*COORDINATE_COLUMNS)
        .agg(nearest)
        .select(*COORDINATE_COLUMNS, "nearest.*")
    )


def cluster_within_radius(
    points: DataFrame, radius_m: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Add ``chain``, a string cluster ID shared by points linked by hops of at most the radius.

    All points in a voxel whose diagonal equals the radius are connected, so the graph needs only
    one vertex per voxel and has bounded degree regardless of point density.
    """
    voxel_size = (_chord_length(radius_m) - TOLERANCE_M) / math.sqrt(3)
    vertex = concat_ws(
        ":", *[floor(axis / voxel_size) for axis in _cartesian_position()]
    )
    is_contained = _is_bbox_within_radius(radius_m)

    def to_edges(df: DataFrame) -> DataFrame:
        return df.select(
            col("vertex").alias("source"), explode("vertices").alias("target")
        )

    def prune_linked_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Search only cells that could add a new edge, since one edge per voxel pair is enough."""
        contained_cells = cells.filter(is_contained)
        adjacency = (
            to_edges(contained_cells)
            .groupBy("source")
            .agg(collect_set("target"))
            .toDF("vertex", "linked")
        )
        is_already_linked = forall(
            "vertices", lambda other: array_contains("linked", other)
        )
        boundary_cells = cells.filter(~is_contained).join(adjacency, "vertex", "left")
        return contained_cells, boundary_cells.filter(
            ~is_already_linked.eqNullSafe(True)
        )

    indexed_points = points.withColumn("vertex", vertex)
    locations = indexed_points.select(*COORDINATE_COLUMNS, "vertex").distinct()
    vertices_agg = collect_set(col("vertices")[0]).alias("vertices")
    matches = _RadiusSearch(radius_m, capacity, prune_linked_cells, [vertices_agg]).run(
        locations,
        locations.select(*COORDINATE_COLUMNS, array("vertex").alias("vertices")),
    )
    labelled_points = indexed_points.join(
        connected_components(to_edges(matches)), "vertex", "left"
    )
    return labelled_points.select(
        *points.columns, coalesce("component", "vertex").alias("chain")
    )


@dataclass(frozen=True)
class _RadiusSearch:
    """A grid-based radius search.

    ``summaries`` are per-cell aggregates of target columns, aliased to the original column names.
    """

    radius_m: float
    capacity: int
    triage: CellResolver
    summaries: Sequence[Column] = ()
    scope: Sequence[str] = ()

    @property
    def cell(self) -> list[str]:
        return [*self.scope, "cell"]

    @property
    def reach(self) -> float:
        return _chord_length(self.radius_m) + TOLERANCE_M

    def run(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Match each distinct probe to individual targets in range and to fully accepted cells.

        No target is reported twice for a probe. Only individual targets have a ``distance_m``.
        """
        output_cols = [
            *probes.columns,
            *targets.drop(*self.scope, *COORDINATE_COLUMNS).columns,
            "distance_m",
        ]
        # The join output is larger than either input, and Spark may stream either side, so
        # repartition both.
        targets = materialize(_assign_target_cells(spread(targets), self.reach))
        frontier = _assign_probe_cells(spread(probes.distinct()), self.reach)

        hint = choose_join_hint(targets.count())
        cell_counts = count_by(targets, self.cell, "members")
        dense_cells = prepare_lookup_if_nonempty(
            cell_counts.filter(col("members") > self.capacity)
        )
        dense_matches = []
        if dense_cells is not None:
            dense_matches += self._descend(
                frontier, targets.join(dense_cells, self.cell, "semi")
            )
            targets = targets.join(dense_cells, self.cell, "anti")
        return union_all(
            [self._compare(frontier, targets.hint(hint)), *dense_matches]
        ).select(output_cols)

    def _descend(self, frontier: DataFrame, targets: DataFrame) -> Iterator[DataFrame]:
        """Resolve cells by bounding box, subdividing unresolved cells until they are small."""
        cell_aggregates = [
            count("*").alias("members"),
            *_bbox_aggregates(),
            *self.summaries,
        ]
        is_small = (col("members") <= min(self.capacity, SMALL_CELL_THRESHOLD)) | (
            _bbox_width() == 0
        )
        # Cells and subcells never outnumber their targets, so the same hint is safe for all three.
        hint = choose_join_hint(targets.count())
        while True:
            cells = materialize(targets.groupBy(self.cell).agg(*cell_aggregates))
            cells_in_range = _filter_cells_in_range(
                frontier.join(cells.hint(hint), self.cell), self.reach
            )
            accepted, unresolved = self.triage(cells_in_range)
            if accepted is not None:
                yield accepted
            unresolved = unresolved.select(
                *frontier.columns, is_small.alias("is_small")
            )
            unresolved = materialize_to_table(spread(unresolved))
            yield self._compare(unresolved.filter("is_small"), targets.hint(hint))

            to_split = unresolved.filter(~col("is_small")).drop("is_small")
            if to_split.isEmpty():
                return
            bboxes = (
                cells.filter(~is_small).select(*self.cell, *BBOX_COLUMNS).hint(hint)
            )
            subcell_id = _subcell_id().alias("part")
            split_targets = materialize_to_table(
                targets.join(bboxes, self.cell).select(*targets.columns, subcell_id)
            )
            subcells = split_targets.select(*self.cell, "part").distinct().hint(hint)
            frontier = _promote_subcells(to_split.join(subcells, self.cell))
            targets = _promote_subcells(split_targets)

    def _compare(self, frontier: DataFrame, targets: DataFrame) -> DataFrame:
        """Join probes to the targets in their cells and keep the pairs within the radius.

        The chord distance decides most pairs, so few need the great-circle calculation.
        """
        chord_distance = _euclidean_norm(
            [col(axis) - col(f"target_{axis}") for axis in AXES]
        )
        coordinates = [
            col(prefix + name)
            for prefix in ("", "target_")
            for name in COORDINATE_COLUMNS
        ]
        is_definite_match = chord_distance <= _chord_length(self.radius_m) - TOLERANCE_M
        return (
            frontier.join(targets, self.cell)
            .filter(chord_distance <= self.reach)
            .withColumn("distance_m", distance_m(*coordinates))
            .filter(is_definite_match | (col("distance_m") <= self.radius_m))
        )


def _is_bbox_within_radius(radius_m: float) -> Column:
    return col("far") <= _chord_length(radius_m) - TOLERANCE_M


def _chord_length(radius_m: float) -> float:
    """Convert a great-circle distance to the straight-line distance through the Earth."""
    return 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))


def _cartesian_position() -> tuple[Column, Column, Column]:
    return to_cartesian(col("latitude"), col("longitude"))


def _euclidean_norm(offsets: Sequence[Column]) -> Column:
    return sqrt(reduce(add, (offset * offset for offset in offsets)))


def _grid_index(coordinate: Column, search_radius: float) -> Column:
    """Return the cell index on one axis.

    Cells are slightly wider than two radii, so a search spans at most two cells per axis.
    """
    return floor(coordinate / (2 * (search_radius + TOLERANCE_M)))


def _assign_target_cells(targets: DataFrame, search_radius: float) -> DataFrame:
    """Add each target's hashed cell ID. A collision merges two cells, but results stay exact."""
    cartesian_df = targets.withColumns(dict(zip(AXES, _cartesian_position())))
    cell_id = xxhash64(*[_grid_index(col(axis), search_radius) for axis in AXES])
    aliases = {name: f"target_{name}" for name in (*COORDINATE_COLUMNS, *AXES)}
    return cartesian_df.withColumn("cell", cell_id).withColumnsRenamed(aliases)


def _assign_probe_cells(probes: DataFrame, search_radius: float) -> DataFrame:
    bounds = [
        [
            _grid_index(col(axis) + offset, search_radius)
            for offset in (-search_radius, search_radius)
        ]
        for axis in AXES
    ]
    cell_ids = array_distinct(
        array(*[xxhash64(*corner) for corner in product(*bounds)])
    )
    return probes.withColumns(dict(zip(AXES, _cartesian_position()))).withColumn(
        "cell", explode(cell_ids)
    )


def _bbox_aggregates() -> list[Column]:
    bounds = [
        agg_func(f"target_{axis}") for agg_func in (F.min, F.max) for axis in AXES
    ]
    return [bound.alias(name) for bound, name in zip(bounds, BBOX_COLUMNS)]


def _bbox_width() -> Column:
    return greatest(*[col(f"high_{axis}") - col(f"low_{axis}") for axis in AXES])


def _subcell_id() -> Column:
    """Return the ID of the subcell that contains a target when its dense cell is subdivided."""
    fractions = [
        (col(f"target_{axis}") - col(f"low_{axis}")) / _bbox_width() for axis in AXES
    ]
    indices = [
        least(floor(fraction * SPLITS_PER_AXIS), lit(SPLITS_PER_AXIS - 1))
        for fraction in fractions
    ]
    return xxhash64("cell", *indices)


def _promote_subcells(df: DataFrame) -> DataFrame:
    return df.drop("cell").withColumnRenamed("part", "cell")


def _filter_cells_in_range(cells: DataFrame, search_radius: float) -> DataFrame:
    """Keep cells in range, adding the min and max probe-to-box distance as ``near`` and ``far``."""
    offsets = [(col(f"low_{a}") - col(a), col(a) - col(f"high_{a}")) for a in AXES]
    min_distance = _euclidean_norm(
        [greatest(below, above, lit(0.0)) for below, above in offsets]
    )
    max_distance = _euclidean_norm([least(below, above) for below, above in offsets])
    return cells.withColumns({"near": min_distance, "far": max_distance}).filter(
        col("near") <= search_radius
    )
