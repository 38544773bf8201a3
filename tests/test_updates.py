"""Tests that upserts and syncs are idempotent and independent of load order."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import raise_error

from kerbside.plans import incremental, sites
from tests.builders import to_multiset, records, rows, table


def test_late_arriving_load_does_not_overwrite_newer_records(spark, warehouse):
    columns = "datetime concelho temperatura_c loaded_on"
    july, august = date(2025, 7, 2), date(2025, 8, 2)
    loads = {
        "old": records(
            columns,
            ("2025-07-01T00:00", "Sertã", 30.0, july),
            ("2025-06-01T00:00", "Sertã", None, july),
            ("2025-06-01 00:00:00", "SERTA", -1.0, july),
            ("soon", "Sertã", 1.0, july),
        ),
        "new": records(
            columns,
            ("2025-07-01T00:00", "sertã", None, august),
            ("x", None, 1.0, august),
        ),
    }
    for load_id in ("new", "old", "old"):
        incremental.upsert_weather(
            warehouse, table(spark, "weather_hours", *loads[load_id]), load_id
        )

    stored_df = warehouse.read(incremental.HOURLY_WEATHER_TABLE)
    assert rows(
        stored_df, "concelho_norm", "hour_start", "temperatura_c", "loaded_on"
    ) == to_multiset(
        ("serta", datetime(2025, 7, 1), None, august),
        ("serta", datetime(2025, 6, 1), -1.0, july),
    )
    quarantined_rows = rows(
        warehouse.read(incremental.WEATHER_QUARANTINE_TABLE), "load_id", "reason"
    )
    assert quarantined_rows == to_multiset(
        ("old", "bad_time"), ("new", "no_municipality")
    )


def test_sync_sites_is_idempotent(spark, warehouse):
    def sync(*points: tuple):
        layer_df = table(
            spark, "council_points", *records("cod_sig top_mod_1", *points)
        )
        return rows(sites.sync_sites(warehouse, layer_df), "cod_sig", "change_kind")

    with pytest.raises(Exception, match="made up"):
        warehouse.replace(
            sites.SITES_TABLE, spark.range(1).filter(raise_error("made up").isNull())
        )
    assert sync(("1", None), ("2", "Rua A"), ("3", "Rua B")) == to_multiset(
        *zip("123", ["insert"] * 3)
    )
    updated_points = [
        ("1", None),
        ("2", "Rua A"),
        ("2", "rua A"),
        ("4", "Rua C"),
        (None, "Rua D"),
    ]
    assert sync(*updated_points) == to_multiset(
        ("1", "keep"), ("2", "update"), ("3", "delete"), ("4", "insert")
    )
    assert sync(*updated_points) == to_multiset(*zip("124", ["keep"] * 3))
    stored_rows = rows(warehouse.read(sites.SITES_TABLE), "cod_sig", "top_mod_1")
    assert stored_rows == to_multiset(("1", None), ("2", "rua A"), ("4", "Rua C"))
