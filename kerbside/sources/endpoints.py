"""Endpoint configuration and request URL builders for the public APIs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, format_string, lit, regexp_replace

from kerbside.functions.text import classify
from kerbside.functions.urls import build_request_url, build_url_path

PAGE_SIZE = 1000

# Overpass query for the recycling nodes within a named area.
RECYCLING_NODES_QUERY = '[out:json][timeout:25];area["name"="%s"];node["amenity"="recycling"](area);out body;'


@dataclass(frozen=True)
class Endpoints:
    """Base URLs and regional settings. The defaults are the public services that cover Lisbon."""

    geography: str = "https://geoapi.pt"
    census: str = "https://www.ine.pt/ine/json_indicador/pindica.jsp"
    geocoder: str = "https://nominatim.openstreetmap.org/search"
    weather: str = "https://archive-api.open-meteo.com/v1/archive"
    map_search: str = "https://overpass-api.de/api/interpreter"
    catalog: str = "https://dados.cm-lisboa.pt/api/3/action/package_show"
    country: str = "Portugal"
    timezone: str = "Europe/Lisbon"

    def lookup_url(self, service: Column, key: Column) -> Column:
        """Build the request URL for any service that takes a single lookup key."""

        def build_geography_url(*path: Column | str) -> Column:
            return build_request_url(build_url_path(self.geography, *path), {"json": 1})

        overpass_query = format_string(
            RECYCLING_NODES_QUERY, regexp_replace(key, r'["\\]', r"\\$0")
        )
        urls = {
            "district": build_geography_url("distrito", key, "municipios"),
            "municipality": build_geography_url("municipio", key),
            "parishes": build_geography_url("municipio", key, "freguesias"),
            "map": build_request_url(self.map_search, {"data": overpass_query}),
            "catalog": build_request_url(self.catalog, {"id": key}),
        }
        return classify([(service == name, url) for name, url in urls.items()])

    def geocode_url(self, municipality: Column, district: Column) -> Column:
        """Build the geocoding URL for a municipality, qualified by its district."""
        query = concat_ws(", ", municipality, district, lit(self.country))
        return build_request_url(
            self.geocoder, {"q": query, "format": "json", "limit": 1}
        )

    def census_url(self, indicator: Column, area_code: Column) -> Column:
        """Build the census URL for one indicator and municipality."""
        parameters = {"op": 2, "varcd": indicator, "lang": "PT", "Dim2": area_code}
        return build_request_url(self.census, parameters)

    def weather_url(self) -> Column:
        """Build the weather history URL from the columns named after its query parameters."""
        names = ("latitude", "longitude", "start_date", "end_date", "hourly")
        parameters = {name: col(name) for name in names}
        return build_request_url(
            self.weather, {**parameters, "timezone": self.timezone}
        )


def page_url(layer_url: Column, offset: Column, page_size: int = PAGE_SIZE) -> Column:
    """Build the URL for one page of a feature layer, with no row filter and all fields selected."""
    query_params = {"where": "1=1", "outFields": "*", "f": "json"}
    pagination_params = {"resultOffset": offset, "resultRecordCount": page_size}
    return build_request_url(layer_url, {**query_params, **pagination_params})


# Reserved example hosts, for dry runs and for replaying recorded responses.
EXAMPLE_ENDPOINTS = Endpoints(
    geography="https://geo.example",
    census="https://stats.example/indicador",
    geocoder="https://places.example/search",
    weather="https://weather.example/archive",
    map_search="https://map.example/query",
    catalog="https://catalog.example/package_show",
)
