"""Execute one request per DataFrame row with rate limiting and retries, keeping failures as rows."""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from http.client import HTTPException
from string import punctuation
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    lit,
    lower,
    max_by,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, StructType

from kerbside import __version__, schemas
from kerbside.operators.ranking import top_k_per_group
from kerbside.operators.relational import conform_to_schema, join_null_safe, spread
from kerbside.schemas import LOCAL_TIME, STATUS, TEXT, WHOLE
from kerbside.session import parallelism, register_pickle_by_value
from kerbside.sources.replies import REQUEST_KEY_COLUMNS
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse

register_pickle_by_value(__name__)

DEFAULT_HEADERS = {"User-Agent": f"kerbside/{__version__} (municipal waste analytics)"}
TIMEOUT_SECONDS = 60
HOST_PATTERN = r"^\w+://(?:[^/?#@]*@)?([^/?#:]*)"
TOO_MANY_REQUESTS, FIRST_SERVER_ERROR = 429, 500

RESPONSE_SCHEMA = schemas.schema(
    reply_id=WHOLE, status=STATUS, media_type=TEXT, content=BinaryType(), failure=TEXT
)
FETCH_RESULT_SCHEMA = StructType(
    [*schemas.schema(calls=IntegerType(), fetched_at=LOCAL_TIME), *RESPONSE_SCHEMA]
)


class FetchResponse(NamedTuple):
    """The result of one attempt. With no response, ``status`` is None and ``failure`` says why."""

    reply_id: int | None = None
    status: int | None = None
    media_type: str | None = None
    content: bytes | None = None
    failure: str | None = None

    @property
    def is_transient(self) -> bool:
        """Whether this is a retryable failure: no response, HTTP 429 or a server error."""
        return (
            self.status in (None, TOO_MANY_REQUESTS)
            or self.status >= FIRST_SERVER_ERROR
        )


# Takes a request row, its number of previous attempts and the headers. Runs in a Spark task and
# returns None when it has no more responses. Network errors it raises are captured as failure rows.
RequestHandler = Callable[
    [Mapping[str, Any], int, Mapping[str, str]], FetchResponse | None
]


@dataclass(frozen=True)
class Transport:
    """A request backend. ``brief`` may join a ``context`` column onto the requests for ``call``."""

    call: RequestHandler
    brief: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class RequestPolicy:
    """The minimum delay between calls to the same host, and the retry settings.

    Retries use exponential backoff: each delay is ``backoff`` times the previous one.
    """

    min_pause: float = 1.0
    retries: int = 1
    backoff: float = 10.0


UNTHROTTLED_POLICY = RequestPolicy(min_pause=0.0)


def http_get(
    request: Mapping[str, Any], _calls: int, headers: Mapping[str, str]
) -> FetchResponse:
    """GET the request's ``url``. ``reply_id`` is a timestamp, so later responses have higher IDs."""
    # Download URLs come from external catalogues and must not be able to reference local files.
    if urlsplit(request["url"]).scheme not in ("http", "https"):
        raise ValueError("only http and https URLs are fetched")
    url = quote(request["url"], safe=punctuation)
    try:
        response = urlopen(Request(url, headers=headers), timeout=TIMEOUT_SECONDS)
    except HTTPError as http_error:
        response = http_error
    with response:
        media_type = response.headers.get_content_type()
        return FetchResponse(
            time.time_ns(), response.status, media_type, response.read()
        )


HTTP_TRANSPORT = Transport(http_get)


def build_replay_transport(
    attempts: DataFrame, keys: Sequence[str], max_attempts: int = 2
) -> Transport:
    """Build a transport that replays a request's n-th recorded attempt on its n-th call.

    ``attempts`` has the key columns and whichever :class:`FetchResponse` fields were recorded.
    They are joined onto the requests, so the recording can be of any size.
    """
    attempts = conform_to_schema(
        attempts, StructType([*attempts.select(*keys).schema, *RESPONSE_SCHEMA])
    )
    first_attempts = top_k_per_group(
        attempts, keys, ["reply_id"], max_attempts, "call_no"
    )
    sorted_responses = array_sort(collect_list(struct(*RESPONSE_SCHEMA.names)))
    recorded = (
        first_attempts.groupBy(*keys)
        .agg(sorted_responses.alias("context"))
        .hint("merge")
    )
    return Transport(
        _next_recorded_response,
        lambda requests: join_null_safe(requests, recorded, keys, "left"),
    )


def fetch(
    requests: DataFrame,
    transport: Transport = HTTP_TRANSPORT,
    headers: Mapping[str, str] | None = None,
    pacing: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Return each request with its attempt count (``calls``) and its last response.

    Hosts are fetched in parallel. With a rate limit, each host is handled by a single task;
    without one, its requests are distributed across the cluster.

    The result is lazy and every action resends the requests, so write it once and read it back.
    """
    schema = StructType([*requests.schema, *FETCH_RESULT_SCHEMA])
    prepared = transport.brief(requests) if transport.brief else requests
    client = _RateLimitedClient(
        transport.call, {**DEFAULT_HEADERS, **(headers or {})}, pacing
    )
    fetch_batches = partial(client.answer_batches, schema=to_arrow_schema(schema))
    url = col("url") if "url" in requests.columns else lit("")
    with_host = prepared.withColumn(
        "_host", regexp_extract(lower(url), HOST_PATTERN, 1)
    )
    return (
        _partition_by_host(with_host) if pacing.min_pause else spread(with_host)
    ).mapInArrow(fetch_batches, schema)


def fetch_with_retry(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None = None,
    headers: Mapping[str, str] | None = None,
    min_pause: float = 0.0,
) -> DataFrame:
    """Resend each recorded request, by default via the replay transport, and store the responses."""
    recorded = ParquetTables(spark, data_dir)["api_replies"]
    requests = recorded.groupBy(*REQUEST_KEY_COLUMNS).agg(
        max_by("url", "reply_id").alias("url")
    )
    transport = transport or build_replay_transport(
        recorded.withColumnRenamed("body", "content"), REQUEST_KEY_COLUMNS
    )
    body = col("content").cast("string").alias("body")
    replies = fetch(requests, transport, headers, RequestPolicy(min_pause))
    replies = replies.select(
        *REQUEST_KEY_COLUMNS, "calls", "reply_id", "status", body, "failure"
    )
    return Warehouse.scratch(spark).replace("fetched_replies", replies)


def _partition_by_host(requests: DataFrame) -> DataFrame:
    """Partition by host and order each partition round-robin, so the hosts' delays overlap."""
    row_number = F.row_number().over(Window.partitionBy("_host").orderBy("_host"))
    partitioned = requests.repartition(parallelism(requests.sparkSession), "_host")
    return partitioned.withColumn("_turn", row_number).sortWithinPartitions("_turn")


def _next_recorded_response(
    request: Mapping[str, Any], calls: int, _headers: Mapping
) -> FetchResponse | None:
    recorded = request["context"] or []
    return FetchResponse(**recorded[calls]) if calls < len(recorded) else None


@dataclass
class _RateLimitedClient:
    """A per-task client that enforces the rate limit by tracking when each host's last call ended.

    The start of the task counts as a call, since an earlier job may have just made one.
    """

    call: RequestHandler
    headers: Mapping[str, str]
    pacing: RequestPolicy

    def answer_batches(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        start_time = time.monotonic()
        self._last_call = defaultdict(lambda: start_time)
        # Yield responses one at a time, because a full batch of them could be very large.
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [request | self.answer(request)], schema
                )

    def answer(self, request: Mapping[str, Any]) -> dict[str, Any]:
        calls = 0
        last_response = FetchResponse(reply_id=0, failure="the transport has no answer")
        while calls <= self.pacing.retries and last_response.is_transient:
            delay = self.pacing.min_pause * self.pacing.backoff**calls
            time.sleep(
                max(self._last_call[request["_host"]] + delay - time.monotonic(), 0)
            )
            try:
                response = self.call(request, calls, self.headers)
            except (OSError, HTTPException, ValueError) as error:
                response = FetchResponse(
                    time.time_ns(), failure=f"{type(error).__name__}: {error}"
                )
            if response is None:
                break
            calls, last_response, self._last_call[request["_host"]] = (
                calls + 1,
                response,
                time.monotonic(),
            )
        return {"calls": calls, "fetched_at": datetime.now(), **last_response._asdict()}
