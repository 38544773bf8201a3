"""Connected components by randomised contraction.

In each iteration, every vertex merges into the neighbour (or itself) with the smallest hash. This
shrinks any graph by a constant factor, even long paths (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). An iteration is one aggregation and two joins, so the edges
of a high-degree vertex are reduced map-side and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from kerbside.storage.scratch import materialize_to_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component)`` for every vertex that has an edge to another vertex.

    ``edges`` must have non-null ``source`` and ``target`` columns, both numeric or both strings.
    Edge direction and duplicates are ignored. A component's ID is an arbitrary one of its vertices.
    """
    edges = materialize_to_table(_deduplicate_edges(edges))
    mappings = []
    while not (mappings and edges.isEmpty()):
        mappings.append(
            materialize_to_table(_choose_representatives(edges, seed=len(mappings)))
        )
        edges = materialize_to_table(
            _deduplicate_edges(_contract_edges(edges, mappings[-1]))
        )

    labels = mappings.pop()
    while mappings:
        labels = _compose_mappings(mappings.pop(), labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = ("source", "target")
    non_loop_edges = edges.filter(col("source") != col("target"))
    return (
        non_loop_edges.select(least(*endpoints), greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("source", "target")
    candidates = edges.withColumn("vertex", explode(endpoints)).withColumn(
        "choice", explode(endpoints)
    )
    representative = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates.groupBy("vertex").agg(representative.alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined_df = edges.withColumnRenamed(endpoint, "vertex").join(mapping, "vertex")
        edges = joined_df.drop("vertex").withColumnRenamed("component", endpoint)
    return edges


def _compose_mappings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two vertex mappings. A component absent from ``later`` is already final."""
    next_mapping = later.toDF("component", "onward")
    return earlier.join(next_mapping, "component", "left").select(
        "vertex", coalesce("onward", "component").alias("component")
    )
