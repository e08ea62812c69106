"""Geographic coordinate helpers. Cleaning fills missing coordinates with 0, so 0 means missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_latitude(degrees: Column) -> Column:
    """Check that a cleaned latitude is non-zero and within [-90, 90]."""
    return (degrees != 0) & (F.abs(degrees) <= 90)


def is_valid_longitude(degrees: Column) -> Column:
    """Check that a cleaned longitude is non-zero and within [-180, 180]."""
    return (degrees != 0) & (F.abs(degrees) <= 180)


def _haversine(degrees: Column) -> Column:
    return F.sin(F.radians(degrees) / 2) ** 2


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points, using the haversine formula."""
    cos_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = _haversine(lat_b - lat_a) + cos_product * _haversine(lon_b - lon_a)
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(hav_angle), F.sqrt(F.abs(1 - hav_angle)))
    )
