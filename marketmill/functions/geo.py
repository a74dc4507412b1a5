"""Geospatial distance and coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km between points given in degrees; exactly 0 if equal."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlng = sin(radians(col(lng_b) - col(lng_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng * sin_half_dlng
    )
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to unit-sphere x, y and z, avoiding edge cases at the poles and date line."""
    cos_lat = cos(radians(lat))
    return {
        "x": cos_lat * cos(radians(lng)),
        "y": cos_lat * sin(radians(lng)),
        "z": sin(radians(lat)),
    }
