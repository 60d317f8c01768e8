"""Geospatial expressions for coordinates and great-circle distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, expr, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def is_valid_point() -> Column:
    """Check that a row's coordinates are in range and not the (0, 0) missing-value placeholder."""
    # A direct comparison with zero would be pushed down to Parquet, which distinguishes -0.0 from 0.0.
    return expr(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
        " AND abs(latitude) + abs(longitude) > 0"
    )


def haversine_distance_m(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> Column:
    """Compute the haversine distance in meters between two points given in degrees."""
    sin_half_dlat = sin(radians(col(to_latitude) - col(latitude)) / 2)
    sin_half_dlon = sin(radians(col(to_longitude) - col(longitude)) / 2)
    cos_lat_product = cos(radians(latitude)) * cos(radians(to_latitude))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    # Clamp to 1: floating-point error can push the haversine of antipodal points just above it.
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector() -> dict[str, Column]:
    """Convert coordinates to a 3D unit vector, avoiding edge cases at the poles and antimeridian."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
