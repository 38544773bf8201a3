"""Geocode municipalities, plan their weather requests and flatten the hourly series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    col,
    get,
    lit,
    posexplode,
    rint,
    size,
    struct,
    transform,
    when,
)

from kerbside.functions.dates import get_history_date_range
from kerbside.functions.json_text import items, members, parse_json
from kerbside.functions.numbers import finite_or_null, to_double
from kerbside.operators.relational import add_pushdown_barrier, union_all
from kerbside.sources.endpoints import EXAMPLE_ENDPOINTS, Endpoints
from kerbside.sources.geography import extract_geography
from kerbside.sources.replies import (
    ExtractResult,
    filter_accepted,
    join_latest_replies,
    get_latest_replies,
    apply_rejection_checks,
    filter_rejected,
    build_requests,
    valid_body,
)
from kerbside.storage.scratch import materialize
from kerbside.storage.tables import ParquetTables

# The years of history to request, and the variable names used by the archive API.
FIRST_YEAR, LAST_YEAR = 2023, 2025
HOURLY_VARIABLES = "temperature_2m,relative_humidity_2m,rain,wind_speed_10m"

# Maps each array in a response to its bronze column.
SERIES_TO_COLUMN = {
    "time": "datetime",
    "temperature_2m": "temperatura_c",
    "rain": "chuva_mm",
    "wind_speed_10m": "vento_kmh",
    "relative_humidity_2m": "umidade_relativa",
}


def first_hit_coordinates(body: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude of the first geocoding result, each null if not numeric."""
    first_result = members(get(items(body), 0))
    return to_double(first_result["lat"]), to_double(first_result["lon"])


def has_nonzero_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return whether both coordinates are non-null and non-zero. Never null."""
    return ((latitude != 0) & (longitude != 0)).eqNullSafe(True)


def parse_geocode(replies: DataFrame) -> DataFrame:
    """Replace each body with its first result's coordinates (both or neither); reject nulls and zeros."""
    latitude = col("latitude")
    longitude = col("longitude")
    parsed = replies.withColumns(
        dict(zip(("latitude", "longitude"), first_hit_coordinates(valid_body())))
    )
    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    locations = add_pushdown_barrier(parsed.drop("body")).withColumns(
        {
            "latitude": when(has_coordinates, latitude),
            "longitude": when(has_coordinates, longitude),
        }
    )
    return apply_rejection_checks(
        locations, (~has_nonzero_coordinates(latitude, longitude), "bad_coordinates")
    )


def resolve_municipality_locations(
    replies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return the geocoding outcome for each municipality in ``geography``."""
    requests = build_requests("geocode", geography, "concelho")
    return parse_geocode(
        join_latest_replies(requests, get_latest_replies(replies, "geocode"))
    )


def plan_weather_requests(
    locations: DataFrame,
    endpoints: Endpoints,
    today: date,
    start_year: int = FIRST_YEAR,
    end_year: int = LAST_YEAR,
) -> DataFrame:
    """Build a history request per municipality geocoded by :func:`resolve_municipality_locations`."""
    start_date, end_date = get_history_date_range(start_year, end_year, today)
    requests = filter_accepted(locations).select(
        col("request_key").alias("concelho"),
        "latitude",
        "longitude",
        lit(start_date).alias("start_date"),
        lit(end_date).alias("end_date"),
        lit(HOURLY_VARIABLES).alias("hourly"),
    )
    return requests.withColumn("url", endpoints.weather_url())


def parse_hourly_series(body: Column) -> Column:
    """Parse the five arrays of a weather response into a struct.

    Parsing the measures as doubles is several times faster than going through strings, but a single
    non-numeric element nulls its whole array. Only those responses fall back to string parsing.
    """
    double_schema = _series_type("double")
    string_schema = _series_type("string")
    double_series, string_series = (
        parse_json(body, f"hourly {schema}")["hourly"]
        for schema in (double_schema, string_schema)
    )

    def cast_measures(series: Column) -> Column:
        time_field, *measures = SERIES_TO_COLUMN
        arrays = [transform(series[name], to_double).alias(name) for name in measures]
        return struct(series[time_field].alias(time_field), *arrays)

    return when(has_equal_lengths(double_series), double_series).otherwise(
        transform(array(string_series), cast_measures)[0]
    )


def _series_type(measure_type: str) -> str:
    time_field, *measures = SERIES_TO_COLUMN
    arrays = [
        f"{time_field} array<string>",
        *[f"{name} array<{measure_type}>" for name in measures],
    ]
    return f"struct<{', '.join(arrays)}>"


def has_equal_lengths(series: Column) -> Column:
    """Return whether all five arrays are non-null and the same length. Never null."""
    lengths = array(*[array_size(series[name]) for name in SERIES_TO_COLUMN])
    return series["time"].isNotNull() & (size(array_distinct(lengths)) == 1)


def parse_hourly(replies: DataFrame) -> DataFrame:
    """Parse each body into ``series``, rejecting rows with missing or unequal-length arrays."""
    parsed = replies.withColumn("series", parse_hourly_series(valid_body())).drop(
        "body"
    )
    return apply_rejection_checks(
        add_pushdown_barrier(parsed), (~has_equal_lengths(col("series")), "bad_series")
    )


def flatten_hourly(parsed: DataFrame) -> DataFrame:
    """Explode accepted responses into typed hourly rows with ``reply_id`` and array ``position``."""
    arrays = [
        col("series")[name].alias(column) for name, column in SERIES_TO_COLUMN.items()
    ]
    hourly_rows = filter_accepted(parsed).select(
        col("request_key").alias("concelho"),
        "reply_id",
        posexplode(arrays_zip(*arrays)).alias("position", "hour"),
    )
    hourly_rows = hourly_rows.select("hour.*", "concelho", "reply_id", "position")
    measures = ("temperatura_c", "chuva_mm", "vento_kmh")
    hourly_rows = hourly_rows.withColumns(
        {name: finite_or_null(col(name)) for name in measures}
    )
    return hourly_rows.withColumn(
        "umidade_relativa", rint("umidade_relativa").try_cast("bigint")
    )


def extract_weather(replies: DataFrame, geography: DataFrame) -> ExtractResult:
    """Extract the hourly weather history of every geocoded municipality in ``geography``."""
    locations = materialize(resolve_municipality_locations(replies, geography))
    requests = build_requests("weather", filter_accepted(locations), "request_key")
    parsed = materialize(
        parse_hourly(
            join_latest_replies(requests, get_latest_replies(replies, "weather"))
        )
    )
    hourly_rows = flatten_hourly(parsed).drop("reply_id", "position")
    return ExtractResult(
        hourly_rows, union_all([filter_rejected(locations), filter_rejected(parsed)])
    )


def geocode_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates from the recorded geocoding responses, with a ``usable`` flag."""
    locations = parse_geocode(
        get_latest_replies(ParquetTables(spark, data_dir)["api_replies"], "geocode")
    )
    is_usable = col("reason").isNull().alias("usable")
    return locations.select(
        col("request_key").alias("concelho"), "latitude", "longitude", is_usable
    )


def weather_request_plan(
    spark: SparkSession, data_dir: str, today: date = date(2025, 12, 16)
) -> DataFrame:
    """Return the weather requests that an ingestion run on ``today`` would send (a dry run)."""
    replies = ParquetTables(spark, data_dir)["api_replies"]
    return plan_weather_requests(
        resolve_municipality_locations(replies, extract_geography(replies).rows),
        EXAMPLE_ENDPOINTS,
        today,
    )
