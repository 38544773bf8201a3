"""Replies that look sound and are not, or are very wide. All are made up for the test."""

from __future__ import annotations

from pyspark.sql.functions import col

from kerbside.functions.json_text import is_document
from kerbside.quality import replies
from kerbside.sources.replies import get_latest_replies
from kerbside.sources.weather import flatten_hourly, parse_hourly
from kerbside.storage.warehouse import Warehouse
from tests.builders import to_multiset, hourly, make_reply, rows, table, write_tables


def test_is_document_rejects_json_with_trailing_content(spark):
    suffixes = ["", ',"x":1', ",1", '],"x":[1', ',"reached_end":true}']
    bodies_df = spark.createDataFrame(
        [('["A"]' + suffix,) for suffix in suffixes], ["body"]
    )
    assert rows(bodies_df.filter(is_document(col("body")))) == to_multiset(('["A"]',))


def test_rejected_replies_are_quarantined(spark, tmp_path, warehouse, monkeypatch):
    monkeypatch.setattr(Warehouse, "scratch", lambda spark: warehouse)
    responses = {
        "good": ('["A"]', 200),
        "tail": ('["A"],"x":1', 200),
        "busy": ("", 429),
    }
    tables = {
        "api_replies": [
            make_reply("parishes", key, *response)
            for key, response in responses.items()
        ]
    }
    replies.reply_validation(spark, write_tables(tmp_path / "tables", tables))
    quarantined_rows = rows(
        warehouse.read(replies.QUARANTINE_TABLE), "request_key", "verdict"
    )
    assert quarantined_rows == to_multiset(("tail", "bad_json"), ("busy", "http_error"))


def test_non_finite_weather_values_become_null(spark):
    reply = make_reply("weather", "SUL", hourly([*"abc"], ["NaN", "Infinity", "1.5"]))
    parsed_df = parse_hourly(
        get_latest_replies(table(spark, "api_replies", reply), "weather")
    )
    assert rows(flatten_hourly(parsed_df), "temperatura_c") == to_multiset(
        (None,), (None,), (1.5,)
    )
