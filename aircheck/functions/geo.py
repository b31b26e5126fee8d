"""Geospatial distance expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def distance_km(
    lat: Column, lon: Column, origin_lat: float, origin_lon: float
) -> Column:
    """Compute the great-circle distance from a fixed point using the haversine formula. Coordinates are in degrees."""
    lat_term = F.sin(F.radians(lat - origin_lat) / 2) ** 2
    lon_term = F.sin(F.radians(lon - origin_lon) / 2) ** 2
    haversine = (
        lat_term + math.cos(math.radians(origin_lat)) * F.cos(F.radians(lat)) * lon_term
    )
    # Floating-point error can push the haversine of antipodes just above 1.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
