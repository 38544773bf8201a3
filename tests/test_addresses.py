"""Standard forms of streets and spots. The addresses are made up for the tests."""

from __future__ import annotations

from kerbside.analytics.addresses import (
    standardize_addresses,
    standardize_point_addresses,
)
from tests.builders import to_multiset, read_records, rows, table


def test_street_spelling_variants_share_address_key(spark):
    expected_keys = {
        "Av. Dr. João de Sá": "avenida doutor joao sa",
        " AVENIDA  DOUTOR JOAO SA": "avenida doutor joao sa",
        "R.S.Tomé": "rua sao tome",
        "Calç. 25 de Abril": "calcada 25 abril",
        "Quinta do Rio": "quinta rio",
        "--": None,
        None: None,
    }
    points_df = table(
        spark, "council_points", *[{"top_mod_1": street} for street in expected_keys]
    )
    assert rows(
        standardize_addresses(points_df), "top_mod_1", "address_key"
    ) == to_multiset(*expected_keys.items())


def test_parses_relation_and_number_from_location_description(spark):
    cases = [
        ("ao lado do nº 17", "beside", "porta", "17"),
        ("Ft. ao n.º17", "opposite", "porta", "17"),
        ("esquina, lote 77", "corner", "lote", "77"),
        ("bloco 23\\B", None, "bloco", "23B"),
        ("cais 4\nacesso pela rampa", None, "cais", "4"),
        ('em frente ao café "Maré 5"', "opposite", None, None),
        ("texto longo, " * 500 + "atrás do chafariz", "behind", None, None),
        (None, None, None, None),
    ]
    points_df = table(
        spark, "council_points", *[{"prsl_local": case[0]} for case in cases]
    )
    columns = ("prsl_local", "spot_relation", "number_kind", "spot_number")
    assert rows(standardize_addresses(points_df), *columns) == to_multiset(*cases)


def test_standardization_preserves_row_count_and_is_idempotent(spark, small_dir):
    standardized_df = standardize_point_addresses(spark, small_dir)
    points = read_records(small_dir, "council_points") + read_records(
        small_dir, "point_editions"
    )
    assert standardized_df.count() == len(points)
    second_pass_df = standardize_addresses(
        standardized_df.select("address_key", "spot_key").toDF(
            "top_mod_1", "prsl_local"
        )
    )
    assert rows(second_pass_df, "address_key", "spot_key") == rows(
        standardized_df, "address_key", "spot_key"
    )
