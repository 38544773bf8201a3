"""Fetch job: crawl the public APIs, deriving follow-up requests from earlier replies.

Replies are appended to three tables, ``api_replies``, ``layer_pages`` and ``downloads``, which the
landing job reads. Rerunning on an existing folder retries only the requests without a successful
reply, so use one folder per day and rerun the job to recover from a failure.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
)

from kerbside import schemas
from kerbside.operators.relational import (
    conform_to_schema,
    join_null_safe,
    get_latest_per_key,
    union_all,
)
from kerbside.session import run_concurrently
from kerbside.sources import layers
from kerbside.sources.catalog import pick_resource
from kerbside.sources.census import build_census_requests
from kerbside.sources.endpoints import EXAMPLE_ENDPOINTS, PAGE_SIZE, Endpoints, page_url
from kerbside.sources.fetch import (
    HTTP_TRANSPORT,
    UNTHROTTLED_POLICY,
    RequestPolicy,
    Transport,
    fetch,
    build_replay_transport,
)
from kerbside.sources.geography import (
    extract_geography,
    build_follow_up_requests,
    parse_municipalities,
)
from kerbside.sources.replies import (
    REQUEST_KEY_COLUMNS,
    SUBJECT_KEY_COLUMNS,
    filter_accepted,
    get_latest_replies,
    reply_error_reason,
    status_error_reason,
)
from kerbside.sources.weather import (
    FIRST_YEAR,
    LAST_YEAR,
    resolve_municipality_locations,
    plan_weather_requests,
)
from kerbside.storage import files
from kerbside.storage.scratch import new_scratch_folder, materialize_to_table
from kerbside.storage.tables import ParquetTables, TableSource

SEED_SERVICES = ("district", "map", "catalog")
LAYER_KINDS = ("points", "routes")

# Seed requests for Lisbon, as (service, request key): the district, the map search area, the
# complaints dataset and the council's two feature layers.
LISBON_LAYERS_URL = "https://services.arcgis.com/1dSrzEWVQn5kHHyK/arcgis/rest/services"
LISBON_SEEDS = (
    ("district", "lisboa"),
    ("map", "Lisboa"),
    ("catalog", "ocorrencias-na-minha-rua"),
    ("points", f"{LISBON_LAYERS_URL}/Amb_Reciclagem/FeatureServer/2/query"),
    ("routes", f"{LISBON_LAYERS_URL}/CircuitosContentores/FeatureServer/0/query"),
)


@dataclass(frozen=True)
class ReplyTableSpec:
    """The name, request key columns, ID column and content column of one of the reply tables."""

    table: str
    keys: tuple[str, ...]
    id_column: str
    content_column: str

    def as_answers(self, attempts_df: DataFrame) -> DataFrame:
        return attempts_df.withColumnsRenamed(
            {self.id_column: "reply_id", self.content_column: "content"}
        )

    def from_answers(self, replies_df: DataFrame) -> DataFrame:
        column_mapping = {"reply_id": self.id_column, "content": self.content_column}
        return conform_to_schema(
            replies_df.withColumnsRenamed(column_mapping), schemas.TABLES[self.table]
        )


API_REPLIES_SPEC = ReplyTableSpec(
    "api_replies", REQUEST_KEY_COLUMNS, "reply_id", "body"
)
LAYER_PAGES_SPEC = ReplyTableSpec(
    "layer_pages", tuple(layers.PAGE_KEY), "page_id", "body"
)
DOWNLOADS_SPEC = ReplyTableSpec("downloads", ("url",), "download_id", "payload")


@dataclass(frozen=True)
class Crawler:
    """Fetches all sources into one folder. ``transports`` overrides HTTP per table name."""

    store: ParquetTables
    endpoints: Endpoints = Endpoints()
    pacing: RequestPolicy = RequestPolicy()
    weather_years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR)
    headers: Mapping[str, str] = field(default_factory=dict)
    transports: Mapping[str, Transport] = field(default_factory=dict)
    # Serializes fetches so that two never hit the same host or append to the same table at once.
    _fetching: Lock = field(default_factory=Lock, init=False)

    def __post_init__(self) -> None:
        for spec in (API_REPLIES_SPEC, LAYER_PAGES_SPEC, DOWNLOADS_SPEC):
            files.make_folder(self.store.spark, self.store.path(spec.table))

    @classmethod
    def replaying(cls, recorded: ParquetTables) -> Crawler:
        """Create a crawler in a scratch folder that replays each request's latest recorded attempt."""
        store = ParquetTables(
            recorded.spark, new_scratch_folder(recorded.spark, "replies")
        )
        return cls(
            store,
            EXAMPLE_ENDPOINTS,
            UNTHROTTLED_POLICY,
            transports=build_replay_transports(recorded),
        )

    def run(self, seeds: DataFrame, today: date) -> None:
        """Crawl all sources starting from ``seeds``, a table of ``(service, request_key)``.

        Each ``fetch_`` method handles one source and returns its number of distinct requests.
        """

        def fetch_location_sources(seeds: DataFrame) -> None:
            self.fetch_geography(seeds)
            geography_df = self.geography()
            self.fetch_census(geography_df)
            self.fetch_weather(geography_df, today)

        fetchers = (
            fetch_location_sources,
            self.fetch_layers,
            self.fetch_map,
            self.fetch_incidents,
        )
        run_concurrently(
            self.store.spark, *[partial(fetcher, seeds) for fetcher in fetchers]
        )

    def fetch_geography(self, seeds: DataFrame) -> int:
        """Fetch the districts, then their municipalities' parishes and missing codes."""
        num_districts = self._look_up(_filter_seeds(seeds, "district"))
        municipalities_df = parse_municipalities(
            get_latest_replies(self.store[API_REPLIES_SPEC.table], "district")
        )
        return num_districts + self._look_up(
            build_follow_up_requests(municipalities_df)
        )

    def geography(self) -> DataFrame:
        """Return the geographic hierarchy parsed from the replies fetched so far."""
        return extract_geography(self.store[API_REPLIES_SPEC.table]).rows

    def fetch_census(self, geography: DataFrame) -> int:
        """Fetch every census indicator for each municipality that has a code."""
        url = self.endpoints.census_url(col("varcd"), col("request_key"))
        return self._ask_services(
            build_census_requests(geography).withColumn("url", url)
        )

    def fetch_weather(self, geography: DataFrame, today: date) -> int:
        """Geocode each municipality within its district, then fetch weather history for the matches.

        Replies are keyed by municipality name, so when two municipalities share a name, only the
        one whose district sorts first is geocoded.
        """
        municipality = col("concelho")
        municipalities_df = geography.groupBy(municipality).agg(
            F.min("distrito").alias("distrito")
        )
        url = self.endpoints.geocode_url(municipality, col("distrito"))
        geocode_cols = {
            "service": lit("geocode"),
            "request_key": municipality,
            "url": url,
        }
        num_geocode_requests = self._ask_services(
            municipalities_df.filter(municipality.isNotNull()).withColumns(geocode_cols)
        )
        locations_df = resolve_municipality_locations(
            self.store[API_REPLIES_SPEC.table], geography
        )
        weather_requests_df = plan_weather_requests(
            locations_df, self.endpoints, today, *self.weather_years
        )
        weather_cols = {"service": lit("weather"), "request_key": municipality}
        return num_geocode_requests + self._ask_services(
            weather_requests_df.withColumns(weather_cols)
        )

    def fetch_map(self, seeds: DataFrame) -> int:
        """Fetch the recycling nodes in each search area."""
        return self._look_up(_filter_seeds(seeds, "map"))

    def fetch_incidents(self, seeds: DataFrame) -> int:
        """Fetch each dataset's catalogue entry, then download the file selected from it."""
        num_datasets = self._look_up(_filter_seeds(seeds, "catalog"))
        urls_df = (
            filter_accepted(pick_resource(self.store[API_REPLIES_SPEC.table]))
            .select("url")
            .dropna()
            .distinct()
        )
        return num_datasets + self._ask_open(
            DOWNLOADS_SPEC, urls_df, status_error_reason()
        )

    def fetch_layers(self, seeds: DataFrame) -> int:
        """Fetch the feature layers. Pages requested past the end of a layer are not counted."""
        layers_df = _filter_seeds(seeds, *LAYER_KINDS).toDF("kind", "layer_url")
        self.read_paged(layers_df)
        num_pages = F.sum(floor(col("stop_offset") / PAGE_SIZE) + 1)
        return self._scan_ends(layers_df, PAGE_SIZE).agg(num_pages).first()[0] or 0

    def read_paged(self, seeds: DataFrame, page_size: int = PAGE_SIZE) -> None:
        """Paginate each ``(layer_url, kind)`` layer until it returns a partial or failed page.

        Layer sizes are unknown, so pages are requested for all pending layers in batches of 1, 2,
        4, ... pages. A layer left incomplete by an earlier run resumes where it stopped.
        """
        seeds = materialize_to_table(seeds.select(layers.LAYER_KEY).distinct())
        scan_ends_df = seeds.join(
            self._scan_ends(seeds, page_size), layers.LAYER_KEY, "left"
        )
        pending_df = scan_ends_df.filter(~col("outcome").eqNullSafe(layers.COMPLETE))
        for batch_index in count():
            start_offset = coalesce("stop_offset", lit(0))
            offsets = sequence(
                start_offset,
                start_offset + (2**batch_index - 1) * page_size,
                lit(page_size),
            )
            pages_df = pending_df.select(
                *layers.LAYER_KEY, explode(offsets).alias("result_offset")
            )
            url = page_url(col("layer_url"), col("result_offset"), page_size)
            self._ask(LAYER_PAGES_SPEC, pages_df.withColumn("url", url))
            scan_ends_df = self._scan_ends(pending_df, page_size)
            pending_df = materialize_to_table(
                scan_ends_df.filter(col("outcome") == layers.MISSING_PAGE)
            )
            if pending_df.isEmpty():
                return

    def _look_up(self, requests_df: DataFrame) -> int:
        url = self.endpoints.lookup_url(*map(col, SUBJECT_KEY_COLUMNS))
        return self._ask_services(requests_df.distinct().withColumn("url", url))

    def _ask_services(self, requests_df: DataFrame) -> int:
        requests_df = conform_to_schema(requests_df, schemas.API_REPLIES).select(
            *REQUEST_KEY_COLUMNS, "url"
        )
        return self._ask_open(API_REPLIES_SPEC, requests_df, reply_error_reason())

    def _ask_open(
        self, spec: ReplyTableSpec, requests_df: DataFrame, error_reason: Column
    ) -> int:
        """Send the requests that have no successful reply. Return the total, including skipped ones."""
        requests_df = materialize_to_table(requests_df)
        attempts_df = self.store[spec.table].select(
            *spec.keys, spec.id_column, error_reason.alias("reason")
        )
        succeeded_df = filter_accepted(
            get_latest_per_key(attempts_df, spec.keys, [spec.id_column])
        )
        self._ask(spec, join_null_safe(requests_df, succeeded_df, spec.keys, "anti"))
        return requests_df.count()

    def _ask(self, spec: ReplyTableSpec, requests_df: DataFrame) -> None:
        replies_df = fetch(
            requests_df,
            self.transports.get(spec.table, HTTP_TRANSPORT),
            self.headers,
            self.pacing,
        )
        with self._fetching:
            spec.from_answers(replies_df).write.mode("append").parquet(
                self.store.path(spec.table)
            )

    def _scan_ends(self, layers_df: DataFrame, page_size: int) -> DataFrame:
        pages_df = self.store[LAYER_PAGES_SPEC.table].join(
            layers_df, layers.LAYER_KEY, "semi"
        )
        return layers.find_scan_ends(
            layers.classify_pages(pages_df, page_size), page_size
        )


def _filter_seeds(seeds: DataFrame, *services: str) -> DataFrame:
    return seeds.filter(col("service").isin(*services)).select(*SUBJECT_KEY_COLUMNS)


def build_lisbon_seeds(spark: SparkSession) -> DataFrame:
    """Build the seed requests for the Lisbon district."""
    return spark.createDataFrame(
        list(LISBON_SEEDS), "service string, request_key string"
    )


def get_recorded_seeds(recorded: TableSource) -> DataFrame:
    """Return the seeds of a recorded run: its districts, search areas, datasets and layers."""
    api_seeds_df = (
        recorded[API_REPLIES_SPEC.table]
        .filter(col("service").isin(*SEED_SERVICES))
        .select(*SUBJECT_KEY_COLUMNS)
    )
    return api_seeds_df.union(
        recorded[LAYER_PAGES_SPEC.table].select("kind", "layer_url")
    ).distinct()


def build_replay_transports(recorded: TableSource) -> dict[str, Transport]:
    """Build transports that replay a recorded run's latest attempts instead of using the network."""

    def build_transport(spec: ReplyTableSpec) -> Transport:
        attempts_df = spec.as_answers(recorded[spec.table])
        return build_replay_transport(
            get_latest_per_key(attempts_df, spec.keys, ["reply_id"]), spec.keys
        )

    return {
        spec.table: build_transport(spec)
        for spec in (API_REPLIES_SPEC, LAYER_PAGES_SPEC, DOWNLOADS_SPEC)
    }


def build_fetch_report(store: TableSource) -> DataFrame:
    """Return one row per stored attempt across all services, with its content size in bytes."""
    request_cols_by_spec = {
        API_REPLIES_SPEC: ("service", "request_key", "url"),
        LAYER_PAGES_SPEC: (
            "kind",
            "layer_url",
            page_url(col("layer_url"), col("result_offset")),
        ),
        DOWNLOADS_SPEC: (lit("download"), "url", "url"),
    }
    return union_all(
        store[spec.table]
        .select(*request_cols, "status", octet_length(spec.content_column), "failure")
        .toDF(*SUBJECT_KEY_COLUMNS, "url", "status", "content_bytes", "failure")
        for spec, request_cols in request_cols_by_spec.items()
    )


def fetch_live_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full fetch job on recorded replies instead of the network and return its report."""
    recorded = ParquetTables(spark, data_dir)
    crawler = Crawler.replaying(recorded)
    crawler.run(get_recorded_seeds(recorded), date.today())
    return build_fetch_report(crawler.store)
