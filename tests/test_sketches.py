"""Tests that sketch estimates stay within their stated error bounds of the exact result."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from kerbside.analytics import sketches
from kerbside.equivalent_sql import build_equivalent_sql
from tests.builders import rows
from tests.comparison import run_sql


def truncate_to_month(timestamps):
    return timestamps.map(lambda ts: ts.date().replace(day=1))


def test_affected_blocks_are_exact_at_low_cardinality(spark, awkward_dir):
    incidents_pdf = run_sql(
        build_equivalent_sql("dated_incidents"), awkward_dir
    ).to_pandas()
    incidents_pdf = incidents_pdf.dropna(
        subset=["tipo", "subseccao", "filed_at"]
    ).fillna({"area": "null"})
    incidents_pdf["month"] = truncate_to_month(incidents_pdf.filed_at)
    actual_df = sketches.approx_affected_blocks(spark, awkward_dir).fillna(
        {"area": "null"}
    )
    expected = {
        (
            area,
            month,
            len(group),
            group.subseccao.nunique(),
            cumulative.subseccao.nunique(),
        ): 1
        for (area, month), group in incidents_pdf.groupby(["area", "month"])
        for cumulative in [
            incidents_pdf[(incidents_pdf.area == area) & (incidents_pdf.month <= month)]
        ]
    }
    assert rows(actual_df) == expected


def test_high_cardinality_block_estimates_are_unaffected_by_duplicates(spark):
    incidents_df = spark.range(200_000).selectExpr(
        "'a' AS area",
        "'t' AS tipo",
        "string(id % 150000) AS subseccao",
        "if(id < 100000, '2025-01-01', '2025-02-01') AS dt_registo",
    )
    without_duplicates, with_duplicates = (
        sorted(
            rows(
                sketches.estimate_affected_blocks(df),
                "month_start",
                "blocks",
                "blocks_to_date",
            )
        )
        for df in (
            incidents_df.coalesce(1),
            incidents_df.union(incidents_df).repartition(7),
        )
    )
    assert without_duplicates == with_duplicates
    estimates = [
        estimate
        for _, *month_estimates in without_duplicates
        for estimate in month_estimates
    ]
    assert estimates == pytest.approx([100_000, 100_000, 100_000, 150_000], rel=0.05)


def test_percentiles_are_observed_values_within_rank_error(spark, awkward_dir):
    weather_pdf = run_sql(
        build_equivalent_sql("timed_weather"), awkward_dir
    ).to_pandas()
    weather_pdf = weather_pdf.dropna(subset=["read_at", "concelho", "temperatura_c"])
    groups = weather_pdf.groupby(
        ["concelho_norm", truncate_to_month(weather_pdf.read_at)]
    ).temperatura_c
    actual = sketches.approx_weather_percentiles(spark, awkward_dir).collect()
    assert len(actual) == groups.ngroups
    for municipality, month, reading_count, *estimates in actual:
        values = np.sort(groups.get_group((municipality, month)))
        assert reading_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                abs(ranks - quantile * reading_count).min() <= 0.01 * reading_count + 1
            )


def test_finds_frequent_problems_when_cardinality_exceeds_sketch_capacity(spark):
    total = 600_000
    block_col = when(col("id") % 3 == 0, '"hot", one').otherwise(
        when(col("id") < 90_000, floor(sqrt("id"))).otherwise(col("id")).cast("string")
    )
    incidents_df = spark.range(total).select(
        block_col.alias("subseccao"), lit("").alias("tipo")
    )
    counts_df = (
        incidents_df.groupBy("subseccao").count().filter(col("count") >= 0.0004 * total)
    )
    exact_counts = dict(counts_df.collect())
    actual = sketches.find_frequent_problems(incidents_df).collect()
    heavy_hitters = {
        block for block, count in exact_counts.items() if count >= 0.0005 * total
    }
    assert len(heavy_hitters) > 50
    assert heavy_hitters <= {row.subseccao for row in actual} <= set(exact_counts)
    for row in actual:
        assert (row.tipo, row.all_complaints) == ("", total)
        assert (
            abs(row.estimated_complaints - exact_counts[row.subseccao])
            <= 0.0001 * total
        )
