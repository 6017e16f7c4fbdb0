"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablemark.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the great-circle distance between two points given in degrees; null unless all coordinates are finite."""
    lat_a, lng_a, lat_b, lng_b = (
        F.radians(degrees) for degrees in (lat_a, lng_a, lat_b, lng_b)
    )
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lng_b - lng_a) / 2) ** 2
    )
    # Floating-point error can push the haversine just outside [0, 1], where the central angle is undefined.
    central_angle = 2 * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))
    return F.when(
        is_finite(lat_a + lng_a + lat_b + lng_b), central_angle * EARTH_RADIUS_KM
    )
