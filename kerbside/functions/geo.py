"""Coordinate conversion, validation and great-circle distance. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan,
    cos,
    degrees,
    radians,
    sin,
    sinh,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
WEB_MERCATOR_RADIUS_M = 6_378_137.0


def mercator_to_degrees(x: Column, y: Column) -> tuple[Column, Column]:
    """Convert Web Mercator metres to latitude and longitude."""
    latitude = degrees(atan(sinh(y / WEB_MERCATOR_RADIUS_M)))
    return latitude, degrees(x / WEB_MERCATOR_RADIUS_M)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and non-zero. The sources use zero for "unknown"."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & (latitude != 0) & (longitude != 0)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y, z in metres, avoiding pole and antimeridian edge cases."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_M * cos(lat_rad)
    return (
        xy_radius * cos(lon_rad),
        xy_radius * sin(lon_rad),
        EARTH_RADIUS_M * sin(lat_rad),
    )
