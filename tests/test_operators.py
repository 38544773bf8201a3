"""Tests that check the generic operators against plain Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, levenshtein, lit

from kerbside import schemas
from kerbside.operators import relational
from kerbside.operators.components import connected_components
from kerbside.operators.fuzzy import edit_distance_join
from kerbside.operators.joins import salted_join
from kerbside.operators.ranking import add_rank_counts, top_k_per_group
from kerbside.operators.spine import (
    Period,
    date_range,
    build_month_spine,
    build_date_spine,
    explode_months_to_days,
)
from kerbside.session import temporary_settings
from tests.brute_force import group_by_label, find_connected_components
from tests.builders import to_multiset, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_conform_to_schema_matches_columns_by_name(spark):
    df = spark.createDataFrame(
        [("x", "n/d", "007")], "`a.b` string, LAT string, code string"
    )
    target_schema = schemas.schema(
        code=schemas.TEXT, lat=schemas.REAL, absent=schemas.WHOLE
    )
    conformed_df = relational.conform_to_schema(df, target_schema)
    assert conformed_df.schema == target_schema
    assert rows(conformed_df) == to_multiset(("007", None, None))


def test_union_all_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    narrow_df = spark.range(1)
    wide_df = spark.range(1).selectExpr("'x' AS extra", "id")
    assert rows(relational.union_all([narrow_df, wide_df, narrow_df])) == to_multiset(
        (0, None), (0, "x"), (0, None)
    )


def test_split_valid_reports_first_failed_check(spark):
    checks = [
        (col("id") > 1, "large"),
        (col("id") > 0, "positive"),
        (lit(None) == 1, "null"),
    ]
    valid_df, rejected_df = relational.split_valid(spark.range(3), checks)
    assert (rows(valid_df), rows(rejected_df)) == (
        to_multiset((0,)),
        to_multiset((1, "positive"), (2, "large")),
    )


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(3)
    texts = sorted(
        {"".join(rng.choices("abç", k=rng.randrange(9))) for _ in range(150)}
    )
    left_df, right_df = (
        spark.createDataFrame(list(zip(texts)), [name]) for name in "ab"
    )
    all_pairs_df = left_df.join(right_df).withColumn("edits", levenshtein("a", "b"))
    actual_df = edit_distance_join(left_df, right_df, [], ("a", "b"), 2)
    assert rows(actual_df) == rows(all_pairs_df.filter("edits <= 2"))


@pytest.mark.parametrize("last_day, days", [(3, [1, 2]), (1, [])])
def test_period_end_is_exclusive(spark, last_day, days):
    period = Period(date(2024, 3, 1), date(2024, 3, last_day))
    days = [date(2024, 3, day) for day in days]
    assert rows(date_range(spark, period, "day")) == Counter((day,) for day in days)
    assert rows(build_date_spine(spark.range(2), period, "day")) == Counter(
        (entity, day) for entity in (0, 1) for day in days
    )


@pytest.mark.parametrize(
    "end", [date(2023, 12, 30), date(2024, 1, 1), date(2024, 3, 2)]
)
def test_exploded_month_spine_matches_date_spine(spark, end):
    period = Period(date(2023, 12, 30), end)
    entities_df = spark.range(3)
    days_df = explode_months_to_days(
        build_month_spine(entities_df, period), period, ["id"], "day"
    )
    assert rows(days_df, "id", "day") == rows(
        build_date_spine(entities_df, period, "day")
    )


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_salted_join_matches_plain_join(spark, keep_unmatched):
    left_keys = (
        ["both"] * 20 + ["left"] * 9 + ["only left"] * 9 + ["right", "few", None] * 2
    )
    right_keys = (
        ["both"] * 15
        + ["right"] * 9
        + ["only right"] * 9
        + ["left", "few"]
        + [None] * 9
    )
    left_df = spark.createDataFrame(
        [(k, n // 2) for n, k in enumerate(left_keys)], ["k", "a"]
    )
    right_df = spark.createDataFrame(
        [(k, n // 5) for n, k in enumerate(right_keys)], ["k", "b"]
    )
    expected_df = left_df.join(right_df, "k", "left" if keep_unmatched else "inner")
    assert rows(
        salted_join(left_df, right_df, ["k"], keep_unmatched, rows_per_slice=4)
    ) == rows(expected_df)


def test_hot_key_is_aggregated_before_join(spark, capsys):
    counts_df = relational.count_by(
        spark.range(9).selectExpr("least(id, 2) AS k"), ["k"], "n"
    )
    unmatched_df = relational.exclude_keys(counts_df, spark.range(1).toDF("k"))
    unmatched_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("Aggregate")
    assert rows(unmatched_df) == to_multiset((1, 1), (2, 7))


def test_top_k_applies_group_limit_before_shuffle(spark, capsys):
    top_k_df = top_k_per_group(
        spark.range(9).selectExpr("id", "id > 0 AS g"), ["g"], ["id"], 2, "n"
    )
    top_k_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")
    assert rows(top_k_df, "id", "n") == to_multiset((0, 1), (1, 1), (2, 2))


def test_rank_counts_are_correct_across_range_partitions(spark):
    rng = random.Random(1)
    groups = rng.choices(["big", "big", "small", None], k=400)
    values = [(group, rng.randrange(80)) for group in groups]
    with temporary_settings(spark, NO_COALESCE_CONF):
        actual = rows(
            add_rank_counts(
                spark.createDataFrame(values, "g string, v int"), ["g"], ["v"]
            )
        )
    assert actual == Counter(
        (*row, sum(g == row[0] and v < row[1] for g, v in values), values.count(row))
        for row in values
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)]
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(70)]
    edges_df = spark.createDataFrame(
        edges + edges[:5] + [(999, 999)], "source bigint, target bigint"
    )
    labels = connected_components(edges_df).collect()
    assert len(labels) == len({vertex for edge in edges for vertex in edge})
    assert group_by_label(labels) == find_connected_components(edges)
