"""Edge-case tests for reports and data quality checks, with hand-computed expected results."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from kerbside.analytics.complaints import find_episodes
from kerbside.catalogue import discover_queries
from tests.builders import to_multiset, records, make_reply, rows, table, write_tables

CENSUS_COLUMNS = "geocod ano_referencia dim_3 dim_4 dim_5 valor"
GEOGRAPHY_TABLES = {
    "parishes": records(
        "codigoine concelho freguesia",
        *[("01", "SUL", name) for name in "ABCD"],
        ("02", "SUL", "E"),
    ),
    "census_cells": records(CENSUS_COLUMNS, ("01", "2021", "T", "T", "T", 1000)),
}
# Parish A is duplicated in one municipality and shares its normalized name with a parish in the other.
DUPLICATE_NAME_TABLES = {
    "parishes": records(
        "codigoine concelho freguesia",
        *[("01", "SUL", name) for name in "AAB"],
        ("02", "NORTE", "Á"),
    ),
    "census_cells": records(
        CENSUS_COLUMNS,
        ("01", "2021", "T", "T", "T", 1000),
        ("02", "2021", "T", "T", "T", 0),
    ),
}


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query_name: str, columns: str = "", **tables: list[dict]):
        data_dir = write_tables(tmp_path, GEOGRAPHY_TABLES | tables)
        return rows(discover_queries()[query_name](spark, data_dir), *columns.split())

    return run_query


def july_date(day: int) -> date:
    return date(2025, 7, day)


def filed(parish: str | None, *days: int, tipo: str = "lixo") -> list[dict]:
    values = [(str(july_date(day)), tipo, parish, parish) for day in days]
    return records("dt_registo tipo freguesia subseccao", *values)


def test_spike_must_exceed_three_times_a_fourteen_day_baseline(result_of):
    baseline_days = [*range(1, 15)] * 8
    too_few_days = range(1, 14)
    incidents = filed("A", *baseline_days, *[29] * 12) + filed(
        "B", *baseline_days, *[29] * 13
    )
    incidents += filed("C", *too_few_days, *[29] * 50) + filed(
        "D", *range(1, 15), *[29] * 9
    )
    result = result_of("complaint_spikes", incidents=incidents)
    assert result == to_multiset(("b", july_date(29), 13, 4, 14, 3.25))


def test_episode_allows_gap_of_three_days_but_not_four(result_of):
    incidents = (
        filed("A", 1, 4, 4, 7, 11, 12)
        + filed("A", 9, tipo="other")
        + filed("B", 1, 1, 2)
    )
    result = result_of("recurring_problem_episodes", incidents=incidents)
    assert result == to_multiset(("A", "lixo", july_date(1), july_date(7), 3, 4))


@pytest.mark.parametrize("blocks", [6, 12])
def test_episode_partition_count_scales_with_input_size(spark, blocks):
    incidents = [
        row for block in range(blocks) for row in filed(str(block), 1, 4, 4, 7, 11)
    ]
    result_df = find_episodes(table(spark, "incidents", *incidents), rows_per_task=5)
    assert result_df.rdd.getNumPartitions() == blocks
    assert rows(result_df) == to_multiset(
        *[(str(n), "lixo", july_date(1), july_date(7), 3, 4) for n in range(blocks)]
    )


def test_heat_wave_requires_three_consecutive_days_of_at_least_32_degrees(result_of):
    daily_max_temps = enumerate([32.0, 35.0, 32.0, 31.9, 33.0, 33.0, None, 33.0], 1)
    readings = [
        (f"{july_date(day)}T15:00", "Sul", max_temp)
        for day, max_temp in daily_max_temps
    ]
    result = result_of(
        "heat_wave_complaints",
        weather_hours=records("datetime concelho temperatura_c", *readings),
        incidents=filed("A", 1, 2, 4, 5, 7) + filed("B", 3, tipo="pragas"),
    )
    assert result == to_multiset(("sul", july_date(1), 3, 35.0, 3, 1, 0.5, 2.0))


def test_parishes_without_capacity_rank_first_and_ties_share_rank(result_of):
    result = result_of(
        "parish_pressure_ranking",
        "freguesia_norm complaints_per_1000_litres rank_no",
        incidents=filed("A", 1) + filed("B", 1, 2) + filed("C", 1) + filed("D", 1),
        council_points=records("cod_sig fre_ab", *zip("123", "ABC")),
        route_containers=records(
            "cod_sig contentor_total_litros", *zip("123", [500.0, 1e3, 1e3])
        ),
    )
    assert result == to_multiset(
        ("d", None, 1), ("a", 2.0, 2), ("b", 2.0, 2), ("c", 1.0, 4)
    )


def test_top_five_types_break_ties_by_code_point(result_of):
    incidents = [row for tipo in "zzzéabcZ" for row in filed("A", 1, tipo=tipo)]
    result = result_of("top_complaint_types", "rank_no tipo share", incidents=incidents)
    assert result == to_multiset(
        (1, "z", 0.375), *[(rank, tipo, 0.125) for rank, tipo in enumerate("Zabc", 2)]
    )


def test_site_reappearing_unchanged_starts_new_version(result_of):
    snapshot_rows = [(july_date(1), "1", 1.0), (july_date(3), "1", 1.0)]
    snapshot_rows += [
        (july_date(1), "2", 5.0),
        (july_date(2), "2", 5.0),
        (july_date(3), "2", 6.0),
    ]
    columns = "cod_sig version_no valid_from valid_to"
    editions = records("edition cod_sig x", *snapshot_rows)
    assert result_of(
        "council_point_history", columns, point_editions=editions
    ) == to_multiset(
        *[("1", 1, july_date(1), july_date(2)), ("1", 2, july_date(3), None)],
        *[("2", 1, july_date(1), july_date(3)), ("2", 2, july_date(3), None)],
    )


def test_relocation_is_measured_from_last_non_null_coordinates(result_of):
    snapshot_rows = [
        (july_date(1), "1", 1000.0, 1.0),
        (july_date(2), "1", None, None),
        (july_date(3), "1", 1100.0, 1.0),
    ]
    editions = records("edition cod_sig x y", *snapshot_rows)
    [relocation] = result_of(
        "site_relocations", "moved_by distance_m", point_editions=editions
    )
    assert relocation == (july_date(3), pytest.approx(100, abs=0.2))


def test_weekday_range_wraps_past_sunday(result_of):
    rules = (
        (1, "6ªfeira a 2ª", "6:15"),
        (2, "3ª e SÁBADO", "24:00"),
        (3, "nunca", "7:00"),
    )
    routes = records("objectid circuito_regra circuito_hora_inicio", *rules)
    columns = "objectid weekday_no start_minute"
    assert result_of(
        "route_weekday_schedule", columns, route_containers=routes
    ) == to_multiset(
        *[(1, day, 375) for day in (5, 6, 7, 1)], (2, 2, None), (2, 6, None)
    )


def test_demographics_use_latest_year_and_deduplicate_cells(result_of):
    total = ("01", "2021", "T", "T", "T", 200)
    children = ("01", "2021", "T", "1", "T", 50)
    cells = records(
        CENSUS_COLUMNS, total, total, children, ("01", "2011", "T", "5", "T", 9)
    )
    result = result_of("municipal_demographics", census_cells=cells)
    assert result == to_multiset(("01", "2021", 200, 0.25, None, None))


def test_census_total_check_classifies_each_problem(result_of):
    cells = [("sound", "T", 3), ("sound", "1", 3), ("off", "T", 3), ("off", "1", 2)]
    cells += [
        ("twice", "T", 1),
        ("twice", "T", 1),
        ("bare", "T", 1),
        ("headless", "1", 1),
    ]
    census = records("geocod dim_3 valor", *cells)
    assert result_of(
        "census_total_check", "geocod problem", census_cells=census
    ) == to_multiset(
        *[("off", "mismatch"), ("twice", "repeated_total")],
        *[("bare", "no_details"), ("headless", "no_total")],
    )


def test_null_temperature_counts_as_coverage_gap(result_of):
    readings = [
        (f"2023-01-01T0{hour}:00", "sul", temp)
        for hour, temp in enumerate([1.0, None, 1.0])
    ]
    weather = records("datetime concelho temperatura_c", *readings)
    assert result_of("weather_coverage_gaps", weather_hours=weather) == to_multiset(
        ("sul", datetime(2023, 1, 1, 1), datetime(2023, 1, 1, 1), 1),
        ("sul", datetime(2023, 1, 1, 3), datetime(2025, 12, 31, 23), 1096 * 24 - 3),
    )


def test_unmatched_parish_names_are_reported_with_reason(result_of):
    incidents = filed(" á", 1) + filed("E", 1, 2) + filed("F", 1) + filed(None, 1)
    result = result_of(
        "unmatched_parish_names", "name_key reason row_count", incidents=incidents
    )
    assert result == to_multiset(
        ("e", "no_population", 2), ("f", "unknown_name", 1), (None, "no_name", 1)
    )


def test_crew_address_fuzzy_matches_closest_street_name_in_same_parish(result_of):
    official_addresses = [
        ("A", "Rua da Prata"),
        ("A", "R. Prata"),
        ("A", "Rua Preta"),
        ("B", "Rua Prat"),
    ]
    crew_addresses = (
        (1, "á", "R Prat"),
        (2, "A", "Rua Prxta"),
        (3, "A", "Rua Pr"),
        (4, None, "Rua Prata"),
    )
    result = result_of(
        "match_crew_addresses",
        council_points=records("fre_ab top_mod_1", *official_addresses),
        crew_addresses=records("objectid fre_ab top_mod_1", *crew_addresses),
    )
    assert result == to_multiset(
        *[(1, 2, "rua prata", 1, 2), (2, 2, "rua prata", 1, 2)],
        *[(3, 0, None, None, 0), (4, 0, None, None, 0)],
    )


def test_all_rollup_levels_match_fact_table_counts_for_duplicate_parish_names(
    result_of,
):
    incidents = filed("A", 1, tipo="pragas") + filed("B", 2, 31) + filed("unknown", 1)
    columns = "month_start geo_level concelho freguesia total_queixas queixas_pragas"
    assert result_of(
        "monthly_complaint_rollup",
        columns,
        incidents=incidents,
        **DUPLICATE_NAME_TABLES,
    ) == to_multiset(
        (july_date(1), "parish", "SUL", "A", 2, 2),
        (july_date(1), "parish", "SUL", "B", 2, 0),
        (july_date(1), "parish", "NORTE", "Á", 1, 1),
        (july_date(1), "municipality", "SUL", None, 4, 2),
        (july_date(1), "municipality", "NORTE", None, 1, 1),
        (july_date(1), "district", None, None, 5, 3),
        (july_date(1), "all", None, None, 5, 3),
    )


def test_only_complaints_within_calendar_range_are_overcounted(result_of):
    year_end_incidents = records(
        "dt_registo tipo freguesia", *[(f"2025-12-{day}", "x", "a") for day in (30, 31)]
    )
    result = result_of(
        "ambiguous_parish_names",
        incidents=filed("A", 1) + year_end_incidents,
        **DUPLICATE_NAME_TABLES,
    )
    assert result == to_multiset(("a", 3, 2, 2, 4))


def test_reconciliation_assigns_first_matching_outcome(result_of):
    incidents = records(
        "dt_registo tipo freguesia",
        *[("soon", None, None), ("2025-02-29", "x", None), ("2025-12-31", "x", None)],
        *[
            ("2022-12-31", "x", "A"),
            ("2025-12-30", "x", None),
            ("2023-01-01", "x", "unknown"),
        ],
        *[("2023-01-01", "x", "A"), ("30-12-2025", "", "B")],
    )
    columns = "fate row_count fact_complaints"
    assert result_of(
        "incident_reconciliation", columns, incidents=incidents, **DUPLICATE_NAME_TABLES
    ) == to_multiset(
        *[("no_type", 1, 0), ("bad_date", 1, 0), ("outside_calendar", 2, 0)],
        *[("no_parish", 1, 0), ("unmatched_parish", 1, 0), ("counted", 2, 4)],
    )


def test_service_ratios_count_distinct_points_and_avoid_division_by_zero(result_of):
    result = result_of(
        "municipal_service_ratios",
        incidents=filed("A", 1) + filed("B", 1, 1),
        council_points=records("cod_sig fre_ab", ("1", "B"), ("2", "B")),
        route_containers=records(
            "cod_sig contentor_total_litros", ("1", 100.0), ("1", 400.0)
        ),
        **DUPLICATE_NAME_TABLES,
    )
    assert result == to_multiset(
        ("01", 1000, 2, 500, 3, 500.0, 0.5, 3.0), ("02", 0, 0, 0, 1, None, None, None)
    )


def test_rank_correlation_uses_average_rank_for_ties(result_of):
    """Child counts 1, 1, 3, 7 rank as 1.5, 1.5, 3, 4; complaint counts 1, 2, 3, 6 rank as 1, 2, 3, 4."""
    cells = [(code, "2021", "T", "T", "T", 10) for code in "ABCD"]
    cells += [
        (code, "2021", "T", "1", "T", count)
        for code, count in zip("ABCD", [1, 1, 3, 7])
    ]
    result = result_of(
        "demographic_complaint_correlation",
        parishes=records(
            "codigoine concelho freguesia", *[(name, name, name) for name in "ABCD"]
        ),
        census_cells=records(CENSUS_COLUMNS, *cells),
        incidents=[row for parish in "ABBCCCDDDDDD" for row in filed(parish, 1)],
    )
    assert {factor: stats for factor, *stats in result} == {
        "share_children": pytest.approx(
            [4, 18 / (24 * 14) ** 0.5, 4.5 / (4.5 * 5) ** 0.5]
        ),
        "share_elderly": [0, None, None],
        "share_university": [0, None, None],
        "litres_per_inhabitant": [4, None, None],
    }


def test_building_stock_uses_latest_year_and_deduplicates_cells(result_of):
    def make_cells(*values: tuple) -> list[dict]:
        return records("dim_3 dim_4 valor", *values)

    latest_cells = make_cells(
        ("T", "T", "40"), ("1", "T", "30"), ("1", "T", "30"), ("2", "T", "x")
    )
    buildings = {"2011": make_cells(("3", "T", "9")), "2021": latest_cells}
    residents = {
        "2021": make_cells(("T", "T", "100"), ("T", "1", "20"), ("1", "T", "50"))
    }
    responses = [
        make_reply(
            "district", "Um", {"municipios": [{"nome": "Sul", "codigoine": "01"}]}
        ),
        make_reply("parishes", "Sul", ["A"]),
        make_reply("census", "01", [{"Dados": buildings}], varcd="0012582"),
        make_reply("census", "01", [{"Dados": residents}], varcd="0011638"),
    ]
    assert result_of("municipal_building_stock", api_replies=responses) == to_multiset(
        ("01", "T", "2021", 40, 1.0, 100, 2.5),
        ("01", "1", "2021", 30, 0.75, 100, 2.5),
        ("01", "2", "2021", None, None, 100, 2.5),
    )


def test_route_summary_counts_distinct_stops_and_breaks_category_ties(result_of):
    routes = records(
        "circuito_codigo cod_sig ponto_recolha_freguesia contentor_total_litros circuito_regra",
        *[("r", "1", "Á", 0.5, "domingo"), ("r", "1", " a", None, "domingo")],
        *[
            ("r", "1.0", None, 2.0, "2ª"),
            ("r", None, "B", 2.0, "2ª"),
            (None, "9", "C", 1.0, "2ª"),
        ],
    )
    result = result_of("route_summary", route_containers=routes)
    assert result == to_multiset(("r", 4, 2, 2, 4.5, "Dias Uteis"))


def test_weekly_capacity_is_installed_litres_times_collection_days(result_of):
    routes = records(
        "ponto_recolha_freguesia contentor_residuo contentor_total_litros circuito_regra",
        *[("A", "vidro", 10.5, "de 2ª a 6ª feira"), ("á", "vidro", 100.0, "nunca")],
        *[("A", "vidro", None, "domingo"), (None, None, 7.0, "3ª e sábado")],
    )
    result = result_of("weekly_collection_capacity", route_containers=routes)
    assert result == to_multiset(
        ("a", "vidro", 110.5, 52.5, 1), (None, None, 7.0, 14.0, 0)
    )


def test_service_vs_complaints_has_one_row_per_parish_and_weekday(result_of):
    """1 July 2025 is a Tuesday."""
    routes = records(
        "ponto_recolha_freguesia circuito_codigo contentor_total_litros circuito_regra",
        *[("A", "r", 10.0, "2ª e 3ª"), ("A", "r", 5.0, "3ª"), ("A", None, 1.0, "3ª")],
    )
    incidents = filed("A", 1, 6) + filed("A", 8, tipo="Recolha")
    result = result_of(
        "weekday_service_vs_complaints", incidents=incidents, route_containers=routes
    )
    assert sorted(row[:2] for row in result) == [
        (parish, day) for parish in "abcd" for day in range(1, 8)
    ]
    nonzero_rows = {row for row in result if row[2:] != (0, 0, 0, 0)}
    assert nonzero_rows == {
        ("a", 1, 10.0, 1, 0, 0),
        ("a", 2, 16.0, 1, 2, 1),
        ("a", 7, 0.0, 0, 1, 0),
    }


def test_routes_form_connected_components_through_shared_non_null_stops(result_of):
    stops = [
        ("a", "1"),
        ("b", "1"),
        ("b", "2"),
        ("Z", "2"),
        ("Z", None),
        ("c", None),
        ("d", "2.0"),
    ]
    routes = records("circuito_codigo cod_sig", *stops, (None, "1"), (None, "2.0"))
    assert result_of("route_networks", route_containers=routes) == to_multiset(
        *[(route, "Z", 3, 2) for route in "abZ"], ("c", "c", 1, 0), ("d", "d", 1, 1)
    )


def test_daily_series_counts_parish_once_per_municipality(result_of):
    readings = [
        (f"{july_date(2)}T0{hour}:00", "Sul", temp, None)
        for hour, temp in enumerate([10.0, 20.0])
    ]
    result = result_of(
        "municipal_daily_series",
        incidents=filed("A", 5, 5, tipo="pragas") + filed("B", 5),
        weather_hours=records("datetime concelho temperatura_c chuva_mm", *readings),
        **DUPLICATE_NAME_TABLES,
    )
    assert result.total() == 2 * 1095
    assert {row for row in result if row[3:] != (0, 0, None, None, None)} == {
        ("sul", july_date(2), 0, 0, 0, 15.0, 20.0, None),
        ("sul", july_date(5), 1, 3, 2, None, None, None),
        ("norte", july_date(5), 1, 2, 2, None, None, None),
    }


def test_wet_day_threshold_is_ten_millimetres_after_rounding(result_of):
    daily_rainfall = [(1, 9.96), (2, 9.9), (3, 0.0), (4, None)]
    weather = records(
        "datetime concelho chuva_mm",
        *[(str(july_date(day)), "Sul", mm) for day, mm in daily_rainfall],
    )
    incidents = (
        filed("A", 1, 1, 2, 4, 5)
        + filed("A", 1, tipo="cheia")
        + filed("A", 4, tipo="x")
    )
    result = result_of(
        "rain_effect_by_type", incidents=incidents, weather_hours=weather
    )
    assert result == to_multiset(("lixo", 2, 1, 1, 2, 4.0), ("cheia", 1, 0, 1, 2, None))


def test_temperature_complaint_correlation_detects_one_day_lag(result_of):
    """Days 1 to 3 have 10, 30 and 20 degrees, and days 1 to 6 have 0, 1, 3, 2, 0, 0 complaints."""
    readings = [
        (str(july_date(day)), "Sul", temp, 0.1)
        for day, temp in enumerate([10.0, 30.0, 20.0], 1)
    ]
    result = result_of(
        "weather_complaint_correlation",
        "measure lag_days pairs correlation",
        incidents=filed("A", 2, 3, 3, 3, 4, 4),
        weather_hours=records("datetime concelho temperatura_c chuva_mm", *readings),
    )
    expected_by_lag = [(3 / 28) ** 0.5, 1.0, -((3 / 28) ** 0.5), -(0.75**0.5)]
    assert sorted(result) == [
        *[("precipitacao_total_mm", lag, 3, None) for lag in range(4)],
        *[
            ("temp_media", lag, 3, pytest.approx(value))
            for lag, value in enumerate(expected_by_lag)
        ],
    ]


def test_container_join_fans_out_on_duplicate_point_codes(result_of):
    points = records(
        "cod_sig fre_ab", ("1", "A"), ("1", "á"), ("01", "A"), (None, None)
    )
    containers = records("cod_sig", *zip(["1", "1", "1", None]))
    result = result_of(
        "container_join_fanout", council_points=points, route_containers=containers
    )
    assert result == to_multiset(("a", 3, 1, 7, 3), (None, 1, 1, 1, 0))


def test_spellings_normalize_to_same_key_unless_inner_text_differs(result_of):
    decomposed_name = "\N{NO-BREAK SPACE}SA\N{COMBINING TILDE}O BENTO "
    result = result_of(
        "sql_parish_spellings",
        parishes=records("freguesia", ("São Bento",)),
        incidents=filed(decomposed_name, 1, 2) + filed(None, 1),
        council_points=records("fre_ab", ("SãoBento",)),
    )
    assert result == to_multiset(
        ("parishes", "São Bento", "sao bento", 1, True),
        ("incidents", decomposed_name, "sao bento", 2, True),
        ("council_points", "SãoBento", "saobento", 1, False),
    )


def test_alias_resolves_to_shortest_candidate_and_recovers_rows_only_if_unambiguous(
    result_of,
):
    tables = {
        "parishes": records(
            "freguesia", *zip(["São Vicente", "Santo Vicente", "Santa Clara"])
        ),
        "incidents": filed("S.Vicente", 1) + filed("StaClara", 1, 2) + filed("Sara", 1),
        "council_points": records("fre_ab", ("S.Vicente",), ("Vicente",)),
    }
    assert result_of("parish_alias_resolution", **tables) == to_multiset(
        *[("s.vicente", 2, 2, "sao vicente"), ("staclara", 2, 1, "santa clara")],
        *[("sara", 1, 0, None), ("vicente", 1, 0, None)],
    )
    assert result_of("alias_recoverable_rows", **tables) == to_multiset(
        ("santa clara", "incidents", 1, 2)
    )


def test_refetch_backlog_depends_only_on_latest_attempt(result_of):
    responses = [
        make_reply("map", "mended", None, 500),
        make_reply("map", "mended", {}),
    ]
    responses += [make_reply("map", "broken", {}), make_reply("map", "broken", {}, 429)]
    responses += [
        make_reply("map", "silent", None, None),
        make_reply("catalog", "trailing", '["A"],"x":1'),
    ]
    columns = "request_key reason attempts last_status"
    assert result_of("refetch_backlog", columns, api_replies=responses) == to_multiset(
        ("broken", "http_error", 2, 429),
        ("silent", "no_reply", 1, None),
        ("trailing", "bad_json", 1, 200),
    )


def test_column_profile_compares_strings_exactly_and_measures_length_in_code_points(
    result_of,
):
    notes = ["é", "e\N{COMBINING ACUTE ACCENT}", "\N{GRINNING FACE}" * 3, "é", None]
    result = result_of("bronze_column_profile", map_nodes=records("note", *zip(notes)))
    assert result >= to_multiset(
        ("map_nodes", "note", 5, 1, 3, 3),
        ("map_nodes", "osm_id", 5, 0, 5, None),
        ("map_nodes", "amenity", 5, 5, 0, None),
        ("incidents", "tipo", 0, 0, 0, None),
    )


def test_landing_delay_thresholds_are_inclusive(result_of):
    load_dates = [
        july_date(2),
        july_date(3),
        july_date(8),
        july_date(9),
        july_date(31),
        date(2025, 8, 1),
        july_date(1),
        july_date(1),
    ]
    complaints = [("2025-07-01T23:59", "lixo", load_date) for load_date in load_dates]
    complaints += [("30-06-2025", "lixo", july_date(2))]
    complaints += [
        ("2025-07-01", None, july_date(1)),
        ("2025-02-30", "lixo", july_date(1)),
    ]
    incidents = records("dt_registo tipo loaded_on", *complaints)
    assert result_of("complaint_landing_delay", incidents=incidents) == to_multiset(
        (date(2025, 6, 1), 1, 0.0, 1.0, 1.0, 2),
        (july_date(1), 8, 3 / 8, 5 / 8, 7 / 8, 31),
    )


def test_material_access_does_not_broadcast_node_tables(spark, tmp_path, capsys):
    nodes = records("lat lon recycling_glass", (38.7, -9.1, "yes"), (39.7, -9.1, "yes"))
    blocks = records(
        "latitude_subseccao longitude_subseccao freguesia", (38.701, -9.1, "Á")
    )
    data_dir = write_tables(tmp_path, {"map_nodes": nodes, "incidents": blocks})
    result_df = discover_queries()["material_access_by_parish"](spark, data_dir)
    result_df.explain()
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(\w+)", capsys.readouterr().out)
    assert set(broadcast_keys) == {"cell"}
    assert rows(result_df) == to_multiset(("a", 0, 1, 1, 1, 0, 0))
