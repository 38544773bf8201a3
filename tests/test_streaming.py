"""Tests for stream restarts, late data and quarantine. Final results are checked against SQL elsewhere."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse
from kerbside.streaming import combined, complaint_feeds, weather_feeds
from kerbside.streaming.runner import Runner, backfill, read_feed, await_all_streams
from tests.builders import to_multiset, hourly, records, make_reply, rows, table


def complaints(spark, *values: tuple):
    return table(
        spark, "incidents", *records("dt_registo tipo freguesia", *values)
    ).coalesce(1)


@dataclass(frozen=True)
class FailsAfterWriting(Warehouse):
    """Warehouse that raises after merging a micro-batch, so the stream replays it on restart."""

    def merge_staged(self, *args):
        super().merge_staged(*args)
        raise OSError("a failure made up for the test")


def test_replayed_batch_is_not_double_counted(spark, warehouse, tmp_path):
    source = ParquetTables(spark, str(tmp_path / "inbox"))
    batches = [
        [("2025-07-01", "recolha", "Belém")] * 2
        + [("soon", "x", "Belém"), ("soon", None, None)],
        [
            ("01-07-2025", "pragas", "BELEM"),
            ("2019-01-01", "x", "Ota"),
            ("2025-07-01", "x", None),
        ],
    ]
    for batch in batches:
        complaints(spark, *batch).write.mode("append").parquet(source.path("incidents"))

    def run_stream(target: Warehouse) -> None:
        stream_df = read_feed(source, "incidents", files_per_batch=1)
        await_all_streams(complaint_feeds.start_daily_counts(Runner(target), stream_df))

    with pytest.raises(StreamingQueryException):
        run_stream(FailsAfterWriting(spark, warehouse.root))
    assert warehouse.read(complaint_feeds.DAILY_COUNTS_TABLE).count() == 1
    run_stream(warehouse)

    assert rows(warehouse.read(complaint_feeds.DAILY_COUNTS_TABLE)) == to_multiset(
        (date(2025, 7, 1), "belem", 3, 2, 1), (date(2019, 1, 1), "ota", 1, 0, 0)
    )
    quarantine_df = warehouse.read(complaint_feeds.INCIDENT_QUARANTINE_TABLE)
    assert rows(quarantine_df, "reason") == to_multiset(("bad_date",), ("no_parish",))


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    source = ParquetTables(spark, str(tmp_path / "inbox"))

    def append_readings(*temperatures: float) -> None:
        values = [
            ("2025-07-01T00:00", "SUL", temperature) for temperature in temperatures
        ]
        batch_df = table(
            spark, "weather_hours", *records("datetime concelho temperatura_c", *values)
        )
        batch_df.write.mode("append").parquet(source.path("weather_hours"))

    append_readings(10.0)
    runner = Runner(warehouse, every="1 second")
    [query] = weather_feeds.start_daily_weather(
        runner, read_feed(source, "weather_hours")
    )
    try:
        query.processAllAvailable()
        append_readings(10.0, 20.0)
        query.processAllAvailable()
    finally:
        query.stop()
    daily_df = warehouse.read(weather_feeds.DAILY_WEATHER)
    assert rows(daily_df, "readings", "temp_media") == to_multiset((2, 15.0))


def test_late_complaints_can_retract_an_alert(spark):
    pest_reports_df = complaints(spark, *[("2025-07-10", "pragas", "Ota")] * 5)
    late_complaints_df = complaints(spark, *[("2025-07-09", "outro", "Ota")] * 21)
    warehouse = backfill(
        spark,
        complaint_feeds.start_pest_alerts,
        {"incidents": [pest_reports_df, late_complaints_df]},
    )
    assert warehouse.read(complaint_feeds.ALERTS_TABLE).count() == 7
    expected_alert = ("ota", date(2025, 7, 10), date(2025, 7, 16), 5, 5)
    assert rows(complaint_feeds.read_active_alerts(warehouse)) == to_multiset(
        expected_alert
    )


def test_stale_or_failed_reply_does_not_overwrite_readings(spark):
    hours = ["2025-07-01T00:00", "2025-07-01T01:00"]
    newer = make_reply("weather", "SUL", hourly(hours[:1], [2.0]), reply_id=2)
    older = make_reply("weather", "SUL", hourly(hours, [1.0, 1.0]), reply_id=1)
    failed = make_reply("weather", "SUL", hourly(hours, rain=[]), reply_id=3)
    batches = [
        table(spark, "api_replies", newer),
        table(spark, "api_replies", older, failed),
    ]
    warehouse = backfill(
        spark, weather_feeds.start_weather_feed, {"api_replies": batches}
    )

    readings = rows(
        warehouse.read(weather_feeds.LATEST_READINGS), "datetime", "temperatura_c"
    )
    assert readings == to_multiset((hours[0], 2.0), (hours[1], 1.0))
    errors_df = warehouse.read(weather_feeds.REPLY_ERRORS)
    assert rows(errors_df, "reply_id", "reason") == to_multiset((3, "bad_series"))


def test_municipal_view_handles_one_feed_arriving_first_and_being_replayed(
    spark, warehouse, tmp_path
):
    source = ParquetTables(spark, str(tmp_path / "inbox"))
    geography_df = spark.createDataFrame(
        [("SUL", "ota")], "concelho string, freguesia_norm string"
    )
    reading = {"datetime": "2025-07-01T00:00", "concelho": "Sul", "temperatura_c": 20.0}

    def append_and_run(
        target: Warehouse, *complaint_rows: tuple, readings: tuple = ()
    ) -> None:
        complaints(spark, *complaint_rows).write.parquet(
            source.path("incidents"), "append"
        )
        weather_df = table(spark, "weather_hours", *readings)
        weather_df.write.parquet(source.path("weather_hours"), "append")
        stream_dfs = [
            read_feed(source, name) for name in ("incidents", "weather_hours")
        ]
        await_all_streams(
            combined.start_municipal_view(Runner(target), *stream_dfs, geography_df)
        )

    with pytest.raises(StreamingQueryException):
        append_and_run(FailsAfterWriting(spark, warehouse.root), readings=(reading,))
    append_and_run(warehouse, ("2025-07-01", "x", "Ota"), ("2019-01-01", "x", "Ota"))
    assert rows(warehouse.read(combined.MUNICIPAL_DAYS_TABLE)) == to_multiset(
        ("sul", date(2025, 7, 1), 1, 1, 20.0, None),
        ("sul", date(2019, 1, 1), 1, 0, None, None),
    )
