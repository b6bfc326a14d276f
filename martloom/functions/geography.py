"""Geographic distance calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the distance in km between two ``latitude``/``longitude`` structs in degrees."""

    def haversine(axis: str) -> Column:
        return F.sin(F.radians(end[axis] - start[axis]) / 2) ** 2

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return 2 * EARTH_RADIUS_KM * F.asin(half_chord)
