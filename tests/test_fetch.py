"""Fetching, with stand-ins for the network. All replies and headers are made up for the tests."""

from __future__ import annotations

import io
import json
import time
from datetime import date
from email.message import Message
from itertools import pairwise
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from kerbside.plans import live
from kerbside.session import register_pickle_by_value
from kerbside.sources import fetch
from kerbside.sources.endpoints import EXAMPLE_ENDPOINTS
from kerbside.sources.fetch import (
    UNTHROTTLED_POLICY,
    FetchResponse,
    RequestPolicy,
    Transport,
)
from kerbside.sources.layers import audit_layers
from kerbside.storage.tables import ParquetTables
from tests.builders import to_multiset, hourly, page, make_reply, rows, write_tables

register_pickle_by_value(__name__)


def test_hosts_are_fetched_concurrently_with_per_host_rate_limit(spark):
    def fake_send(request, calls, headers):
        return FetchResponse(
            time.monotonic_ns(), 200, content=json.dumps(headers).encode()
        )

    requests_df = spark.range(12).selectExpr(
        "concat('https://host', id % 2, '.example/', id) AS url"
    )
    responses = fetch.fetch(
        requests_df, Transport(fake_send), {"From": "team"}, RequestPolicy(0.3)
    ).collect()
    host0_times, host1_times = (
        sorted(r.reply_id for r in responses if f"host{n}" in r.url) for n in (0, 1)
    )
    assert all(
        later - earlier >= 0.3e9
        for earlier, later in [*pairwise(host0_times), *pairwise(host1_times)]
    )
    assert host0_times[0] < host1_times[-1] and host1_times[0] < host0_times[-1]
    assert json.loads(responses[0].content) == {**fetch.DEFAULT_HEADERS, "From": "team"}


def test_retries_only_transient_failures_and_at_most_once(spark):
    def fake_send(request, calls, headers):
        if request["statuses"][calls] is None:
            raise URLError("no route")
        return FetchResponse(calls, request["statuses"][calls])

    status_sequences = [
        [200, 500],
        [404, 200],
        [429, 200],
        [None, 200],
        [503, 500, 200],
    ]
    requests_df = spark.createDataFrame(
        list(enumerate(status_sequences)), "n int, statuses array<int>"
    )
    responses_df = fetch.fetch(
        requests_df, Transport(fake_send), pacing=UNTHROTTLED_POLICY
    )
    expected = to_multiset(
        (0, 1, 200), (1, 1, 404), (2, 2, 200), (3, 2, 200), (4, 2, 500)
    )
    assert rows(responses_df, "n", "calls", "status") == expected


@pytest.mark.parametrize(
    "outcome, status, content",
    [
        (addinfourl(io.BytesIO(b"[]"), Message(), "", 200), 200, b"[]"),
        (HTTPError("", 429, "slow down", Message(), io.BytesIO(b"wait")), 429, b"wait"),
    ],
)
def test_http_get_returns_response_on_success_and_http_error(
    monkeypatch, outcome, status, content
):
    def fake_urlopen(request, timeout):
        assert (
            request.full_url
            == "https://files.example/a%20b/ocorr%C3%AAncias%202025.csv?v=1"
        )
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    response = fetch.http_get(
        {"url": "https://files.example/a%20b/ocorrências 2025.csv?v=1"}, 0, {}
    )
    assert (response.status, response.content) == (status, content)


def test_local_files_are_not_fetched(spark):
    requests_df = spark.createDataFrame([(f"file://{__file__}",)], ["url"])
    [response] = fetch.fetch(requests_df, pacing=UNTHROTTLED_POLICY).collect()
    assert response.content is None and "only http" in response.failure


def test_layer_pagination_completes_and_resumes_after_failure(spark, tmp_path):
    def build_transports(failing_offset: int | None) -> dict[str, Transport]:
        def fake_send(request, calls, headers):
            query_params = {
                k: v[0] for k, v in parse_qs(urlsplit(request["url"]).query).items()
            }
            offset = int(query_params["resultOffset"])
            page_size = int(query_params["resultRecordCount"])
            features = [{}] * len(
                range(int(request["layer_url"]))[offset : offset + page_size]
            )
            body = json.dumps({"features": features}).encode()
            return FetchResponse(
                time.time_ns(), 500 if offset == failing_offset else 200, content=body
            )

        return {"layer_pages": Transport(fake_send)}

    store = ParquetTables(spark, str(tmp_path))
    seeds_df = spark.createDataFrame(
        [("1", "points"), ("8", "routes")], ["layer_url", "kind"]
    )

    def crawl(failing_offset: int | None):
        live.Crawler(
            store,
            pacing=UNTHROTTLED_POLICY,
            transports=build_transports(failing_offset),
        ).read_paged(seeds_df, 2)
        audit_df = audit_layers(store["layer_pages"], 2)
        return rows(audit_df, "layer_url", "outcome", "features_landed")

    assert crawl(failing_offset=4) == to_multiset(
        ("1", "complete", 1), ("8", "request_failed", 0)
    )
    assert crawl(failing_offset=None) == to_multiset(
        ("1", "complete", 1), ("8", "complete", 8)
    )
    assert rows(store["layer_pages"], "result_offset") == to_multiset(
        *zip([0, 0, 2, 4, 4, 6, 8])
    )


def test_dependent_requests_are_built_from_earlier_responses(spark, tmp_path):
    file_url = "https://files.example/a"
    catalog = {
        "success": True,
        "result": {"resources": [{"format": "CSV", "url": file_url}]},
    }
    recorded_tables = {
        "api_replies": [
            make_reply("district", "Um", {"municipios": ["São Zé"]}),
            make_reply("municipality", "São Zé", "", 503),
            make_reply("municipality", "São Zé", {"ine": "01"}),
            make_reply("parishes", "São Zé", ["A"]),
            make_reply("geocode", "SÃO ZÉ", [{"lat": "38.5", "lon": "-9"}]),
            make_reply("weather", "SÃO ZÉ", hourly(["2025-01-01T00:00"])),
            make_reply("census", "01", [], varcd="0011697"),
            make_reply("catalog", "queixas", catalog),
        ],
        "layer_pages": [page("https://layers.example/0", 0, 3)],
        "downloads": [{"url": file_url, "status": 200, "payload": b"tipo\nx\n"}],
    }
    report = live.fetch_live_sources(
        spark, write_tables(tmp_path, recorded_tables)
    ).collect()
    successful_urls = {row.service: row.url for row in report if row.status == 200}
    assert [row.service for row in report if row.status != 200] == ["census"] * 2
    assert len(successful_urls) == len(report) - 2 == 9
    assert successful_urls["parishes"].endswith(
        "/municipio/S%C3%A3o%20Z%C3%A9/freguesias?json=1"
    )
    assert parse_qs(urlsplit(successful_urls["geocode"]).query)["q"] == [
        "SÃO ZÉ, UM, Portugal"
    ]
    assert (
        "latitude=38.5&longitude=-9.0&start_date=2023-01-01"
        in successful_urls["weather"]
    )
    assert successful_urls["census"].endswith("varcd=0011697&lang=PT&Dim2=01")


def test_successful_responses_are_not_refetched(spark, tmp_path):
    previous_responses = [
        make_reply("map", "good", {"elements": []}),
        make_reply("map", "refused", "", 429),
    ]
    store = ParquetTables(spark, str(tmp_path / "store"))
    recorded_tables = ParquetTables(
        spark, write_tables(tmp_path / "earlier", {"api_replies": previous_responses})
    )
    recorded_tables["api_replies"].write.parquet(store.path("api_replies"))

    transport = Transport(lambda *_: FetchResponse(time.time_ns(), 200, content=b"{}"))
    crawler = live.Crawler(
        store,
        EXAMPLE_ENDPOINTS,
        UNTHROTTLED_POLICY,
        transports={"api_replies": transport},
    )
    crawler.run(live.get_recorded_seeds(recorded_tables), date(2025, 12, 16))
    attempts = rows(store["api_replies"], "request_key", "status")
    assert attempts == to_multiset(("good", 200), ("refused", 429), ("refused", 200))
