"""Coordinate and distance functions for a spherical earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.numbers import finite_or_null

EARTH_RADIUS_MILES = 3958.8


def haversine_miles(
    lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str
) -> Column:
    """Return the haversine distance in miles, or null if any input is null or non-finite."""
    sin_half_dlat = F.sin(F.radians(F.try_subtract(lat2, lat1)) / 2)
    sin_half_dlng = F.sin(F.radians(F.try_subtract(lng2, lng1)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_half_dlng**2
    )
    # Floating-point error can push the value just outside the domain of the arcsine.
    clamped = F.least(F.abs(haversine), F.lit(1.0))
    return F.when(
        finite_or_null(haversine).isNotNull(),
        F.asin(F.sqrt(clamped)) * 2 * EARTH_RADIUS_MILES,
    )


def to_cartesian_miles(lat: str, lng: str) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to earth-centred x, y and z coordinates in miles."""
    axis_distance = F.cos(F.radians(lat)) * EARTH_RADIUS_MILES
    return (
        axis_distance * F.cos(F.radians(lng)),
        axis_distance * F.sin(F.radians(lng)),
        F.sin(F.radians(lat)) * EARTH_RADIUS_MILES,
    )
