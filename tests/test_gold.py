"""Tests for the gold fact table and its full refresh and incremental jobs, using a worked example."""

from __future__ import annotations

from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import add_months, col, lit, spark_partition_id

from kerbside import cli
from kerbside.operators.spine import Period
from kerbside.plans import gold, incremental, silver, sql_access
from kerbside.session import temporary_settings
from kerbside.storage import warehouse as storage
from kerbside.storage.tables import ParquetTables
from tests.builders import to_multiset, records, rows, table, write_tables

FRIDAY = date(2024, 1, 5)
SATURDAY = date(2024, 1, 6)
TWO_DAY_PERIOD = Period(FRIDAY, date(2024, 1, 7))

EXAMPLE_TABLES = {
    "parishes": records(
        "codigoine concelho freguesia",
        ("01", "NORTE", "Belém"),
        ("01", "NORTE", "Ventosa"),
        ("02", "SERTÃ", "Ventosa"),
        ("03", "SUL", "Ota"),
    ),
    "census_cells": records(
        "geocod dim_3 dim_3_t dim_4 dim_5 valor",
        ("01", "T", "HM", "T", "T", 900),
        ("01", "1", "H", "T", "T", 400),
        ("02", "X", "HM", "T", "T", 50),
    ),
    "council_points": records(
        "cod_sig fre_ab", ("10", "Belém"), ("11", "BELEM"), ("12", "S.Vicente")
    ),
    "route_containers": records(
        "cod_sig contentor_total_litros", ("10", 140.0), ("10", 240.0)
    ),
    "incidents": records(
        "dt_registo tipo freguesia",
        ("05-01-2024", "recolha", "belém"),
        ("2024-01-05", "recolha de pragas", "Belém"),
        ("2024-01-05", None, "Belém"),
        ("2024-01-06", "outro", "Ventosa"),
    ),
    "weather_hours": records(
        "datetime concelho temperatura_c chuva_mm",
        ("2024-01-05T00:00", "NORTE", 10.0, 0.5),
        ("2024-01-05T01:00", "NORTE", 12.0, 1.0),
        ("2024-01-06T00:00", "Sertã", 8.0, None),
    ),
}

# Ota has no census total and is dropped. Belém's two points join to three rows, the abbreviated
# name matches no parish, and the single Ventosa complaint joins to both parishes of that name.
EXPECTED_FACT_ROWS = [
    (
        SATURDAY,
        "Saturday",
        1,
        "NORTE",
        "Belém",
        900,
        3,
        380,
        300.0,
        0,
        0,
        0,
        None,
        None,
    ),
    (SATURDAY, "Saturday", 1, "NORTE", "Ventosa", 900, 0, 0, None, 1, 0, 0, None, None),
    (SATURDAY, "Saturday", 1, "SERTÃ", "Ventosa", 50, 0, 0, None, 1, 0, 0, 8.0, None),
    (FRIDAY, "Friday", 0, "NORTE", "Belém", 900, 3, 380, 300.0, 2, 2, 1, 11.0, 1.5),
    (FRIDAY, "Friday", 0, "NORTE", "Ventosa", 900, 0, 0, None, 0, 0, 0, 11.0, 1.5),
    (FRIDAY, "Friday", 0, "SERTÃ", "Ventosa", 50, 0, 0, None, 0, 0, 0, None, None),
]


@pytest.fixture
def example(spark, tmp_path) -> ParquetTables:
    return ParquetTables(spark, write_tables(tmp_path / "example", EXAMPLE_TABLES))


def read_exported_rows(warehouse) -> list[tuple]:
    part_files = sorted(Path(warehouse.path(gold.EXPORT_DIR)).glob("*.parquet"))
    return [
        tuple(row.values())
        for path in part_files
        for row in pq.read_table(path).to_pylist()
    ]


def test_cli_refresh_builds_queryable_fact_table(example, bronze, warehouse, capsys):
    bronze.land_tables(example)
    path_args = ["--bronze", bronze.root, "--warehouse", Path(warehouse.root).as_uri()]
    cli.main(["refresh", *path_args, "--start", "2024-01-05", "--end", "2024-01-07"])
    assert read_exported_rows(warehouse) == EXPECTED_FACT_ROWS
    assert gold.FACT_TABLE in capsys.readouterr().out

    warehouse.spark.catalog.dropTempView(gold.FACT_TABLE)
    top_parish_sql = f"SELECT max_by(normalizar_texto(freguesia), total_queixas_diarias) FROM {gold.FACT_TABLE}"
    cli.main(["sql", "--warehouse", warehouse.root, "--statement", top_parish_sql])
    assert "belem" in capsys.readouterr().out


def test_cli_query_writes_output(spark, example, tmp_path):
    output = str(tmp_path / "capacity")
    cli.main(
        [
            "query",
            "--name",
            "parish_capacity",
            "--tables",
            example.folder,
            "--output",
            output,
        ]
    )
    assert rows(spark.read.parquet(output)) == to_multiset(
        ("belem", 3, 380), ("s.vicente", 1, 0)
    )


def test_incremental_merge_is_idempotent_and_matches_full_rebuild(
    spark, example, warehouse
):
    tables = {name: example[name] for name in EXAMPLE_TABLES}
    initial_tables = {
        **tables,
        "incidents": table(spark, "incidents", EXAMPLE_TABLES["incidents"][0]),
    }
    gold.write_fact(
        warehouse, gold.build_daily_analysis_from_landed(initial_tables, TWO_DAY_PERIOD)
    )

    def merge_load(load_id: str, complaints: list[dict]):
        load_df = table(spark, "incidents", *complaints)
        return rows(incremental.merge_incidents(warehouse, load_df, load_id))

    out_of_period = records(
        "dt_registo tipo freguesia", ("2020-01-01", "x", "Belém"), (None, "x", None)
    )
    for _ in range(2):
        assert merge_load("a", EXAMPLE_TABLES["incidents"][1:3]) == to_multiset(
            (FRIDAY, "NORTE", "Belém", 1, 2, 2, 1)
        )
        assert (
            len(merge_load("b", EXAMPLE_TABLES["incidents"][3:] + out_of_period)) == 2
        )
    assert not merge_load("c", [])
    assert (
        rows(warehouse.read(gold.FACT_TABLE))
        == rows(spark.table(gold.FACT_TABLE))
        == to_multiset(*EXPECTED_FACT_ROWS)
    )


def test_preaggregated_capacity_matches_row_level_join(spark, awkward_dir):
    tables = ParquetTables(spark, awkward_dir)
    joined_df = silver.official_points(
        tables["council_points"], tables["route_containers"]
    )
    assert rows(gold.aggregate_capacity_by_parish(joined_df)) == rows(
        gold.aggregate_landed_capacity(tables)
    )


def test_fact_plan_uses_native_operators_column_pruning_and_pushdown(
    spark, small_dir, capsys
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        gold.build_daily_analysis_from_landed(ParquetTables(spark, small_dir)).explain(
            "formatted"
        )
    plan = capsys.readouterr().out
    for forbidden_operator in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "Broadcast",
    ):
        assert forbidden_operator not in plan
    assert "ReadSchema: struct<dt_registo:string,tipo:string,freguesia:string>" in plan
    assert "PushedFilters: [IsNotNull(tipo)]" in plan
    assert (
        plan.count("RLIKE(dt_registo") == 2
    ), "each of the two date forms is tested just once"


def test_period_filter_is_pushed_down_to_both_scans(spark, example, warehouse, capsys):
    silver.write_silver_tables(example, warehouse)
    fact_df = gold.build_daily_analysis_from_silver(warehouse, TWO_DAY_PERIOD)
    fact_df.explain("formatted")
    plan = capsys.readouterr().out
    partition_filters = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert ["20240100000" in line for line in partition_filters] == [True, True]
    for date_col in ("data_ocorrencia", "data_referencia"):
        assert f"GreaterThanOrEqual({date_col},2024-01-05" in plan
    assert rows(fact_df) == to_multiset(*EXPECTED_FACT_ROWS)


def test_new_session_resolves_tables_and_name_normalization_function(spark, example):
    summary_df = sql_access.warehouse_sql_by_name(spark, example.folder)
    stats_by_table = {row[0]: row[1:] for row in rows(summary_df)}
    assert len(stats_by_table) == 8
    assert (
        stats_by_table[gold.FACT_TABLE],
        stats_by_table[silver.COUNCIL_POINTS_TABLE],
    ) == ((3 * 1095, 2), (4, 2))


def test_export_is_sorted_with_bounded_rows_per_file(spark, warehouse, monkeypatch):
    monkeypatch.setattr(gold, "FACT_ROWS_PER_TASK", 1)
    fact_df = spark.createDataFrame(EXPECTED_FACT_ROWS[::-1], gold.FACT_SCHEMA)
    gold.export_parquet(fact_df, warehouse.path(gold.EXPORT_DIR))
    part_files = Path(warehouse.path(gold.EXPORT_DIR)).glob("*.parquet")
    assert [pq.read_metadata(path).num_rows for path in part_files] == [1] * 6
    assert read_exported_rows(warehouse) == EXPECTED_FACT_ROWS


def test_partition_count_scales_with_fact_size(spark, example, monkeypatch):
    monkeypatch.setattr(gold, "FACT_ROWS_PER_TASK", 3660)
    parishes = records("codigoine freguesia", *[("01", str(n)) for n in range(120)])
    tables = {name: example[name] for name in EXAMPLE_TABLES}
    tables["parishes"] = table(spark, "parishes", *parishes)
    fact_df = gold.build_daily_analysis_from_landed(
        tables, Period(date(2024, 1, 1), date(2025, 1, 1))
    )
    partition_sizes = [
        size for _, size in fact_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (sum(partition_sizes), max(partition_sizes)) == (120 * 366, 120 * 31)


def test_write_and_merge_shuffle_fact_once_in_total(
    spark, example, warehouse, monkeypatch
):
    shuffle_counts = []

    def spy_write_parts(fact_df, *args, original_write=storage._write_parts, **kwargs):
        with redirect_stdout(StringIO()) as plan:
            fact_df.explain()
        plan_above_explode = plan.getvalue().partition("Generate explode")[0]
        shuffle_counts.append(plan_above_explode.count("Exchange"))
        original_write(fact_df, *args, **kwargs)

    monkeypatch.setattr(storage, "_write_parts", spy_write_parts)
    initial_tables = {name: example[name] for name in EXAMPLE_TABLES} | {
        "incidents": table(spark, "incidents")
    }
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        gold.write_fact(
            warehouse,
            gold.build_daily_analysis_from_landed(initial_tables, TWO_DAY_PERIOD),
            by_day=True,
        )
        incremental.merge_incidents(warehouse, example["incidents"], "all")
    assert shuffle_counts == [0, 1]
    assert rows(warehouse.read(gold.FACT_TABLE)) == to_multiset(*EXPECTED_FACT_ROWS)


def test_silver_fact_tables_are_written_without_shuffle(spark, warehouse):
    date_col = add_months(lit(FRIDAY), (col("id") % 50).cast("int")).alias(
        "data_referencia"
    )
    readings_df = spark.range(0, 200, 1, 2).select(
        date_col, spark_partition_id().alias("task")
    )
    stored_df = silver.write_silver_table(warehouse, silver.WEATHER_TABLE, readings_df)
    part_files = list(Path(warehouse.path(silver.WEATHER_TABLE)).glob("*/*.parquet"))
    assert len(part_files) == 2 * 50
    for path in part_files:
        assert (
            pq.read_table(path)["task"].to_pylist()
            == [int(path.name.split("-")[1])] * 2
        )
    assert rows(stored_df) == rows(readings_df)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
