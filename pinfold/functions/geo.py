"""Column expressions for coordinates in degrees.

There are three levels of validation. Promotion requires both coordinates to be present
(``has_coordinates``). Reports also require that neither is the placeholder zero
(``has_nonzero_coordinates``). Geometry also requires both in range (``has_valid_coordinates``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    lit,
    nanvl,
    nullif,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
NEAR_DEGREES = 0.01


def nan_to_null(coordinate: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(coordinate, lit(None))


def nan_or_zero_to_null(coordinate: Column | str) -> Column:
    """Replace NaN and zero with null."""
    return nullif(nan_to_null(coordinate), lit(0.0))


def has_coordinates(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Check that neither coordinate is null or NaN. Zero is allowed."""
    return nan_to_null(latitude).isNotNull() & nan_to_null(longitude).isNotNull()


def has_nonzero_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that neither coordinate is null, NaN or zero."""
    return (
        nan_or_zero_to_null(latitude).isNotNull()
        & nan_or_zero_to_null(longitude).isNotNull()
    )


def is_in_range(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]; false if either is null."""
    return coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), lit(False))


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are in range and nonzero."""
    return (
        is_in_range(latitude, longitude) & (col(latitude) != 0) & (col(longitude) != 0)
    )


def is_near(left: str, right: str) -> Column:
    """Check that two coordinates differ by at most ``NEAR_DEGREES``. NaN never matches."""
    return F.abs(col(left) - col(right)) <= NEAR_DEGREES


def distance_m(start: Column, end: Column) -> Column:
    """Compute the great-circle distance in metres between two latitude/longitude structs."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def unit_vector(
    latitude: str = "latitude", longitude: str = "longitude"
) -> list[Column]:
    """Convert coordinates to x, y and z on the unit sphere, avoiding antimeridian wraparound."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return [cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)]
