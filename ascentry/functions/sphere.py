"""Distance calculations on a spherical Earth.

Spatial searches use 3D points on the unit sphere, which avoids special cases at the poles and the
antimeridian. The straight-line *chord* length between two points increases monotonically with
their great-circle distance, so both rank neighbours in the same order.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    degrees,
    expr,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def unit_vector() -> Column:
    """Convert the ``lat`` and ``lon`` columns to an ``(x, y, z)`` unit vector."""
    lat, lon = radians("lat"), radians("lon")
    return struct(
        (cos(lat) * cos(lon)).alias("x"),
        (cos(lat) * sin(lon)).alias("y"),
        sin(lat).alias("z"),
    )


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance (km) between two positions given in degrees."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlon = sin(radians(col(lon_b) - col(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def destination_point(
    lat: str, lon: str, east_km: str, north_km: str
) -> tuple[Column, Column]:
    """Return the ``(lat, lon)`` reached by applying a displacement along a great circle."""
    arc = hypot(east_km, north_km) / EARTH_RADIUS_KM
    bearing = atan2(east_km, north_km)
    start_lat = radians(lat)
    northward = sin(arc) * cos(bearing)
    x = cos(start_lat) * cos(arc) - sin(start_lat) * northward
    y = sin(arc) * sin(bearing)
    z = sin(start_lat) * cos(arc) + cos(start_lat) * northward
    end_lon = col(lon) + degrees(atan2(y, x))
    return degrees(atan2(z, hypot(x, y))), (end_lon + 540) % 360 - 180


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def bounding_box(point: str) -> Column:
    """Aggregate points into their axis-aligned bounding box ``(low, high)``."""
    return struct(
        struct(*[F.min(f"{point}.{axis}").alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(f"{point}.{axis}").alias(axis) for axis in AXES]).alias("high"),
    )


def point_box(point: Column) -> Column:
    """Return the zero-size bounding box of a single point."""
    return struct(point.alias("low"), point.alias("high"))


def min_box_distance(a: str, b: str) -> Column:
    """Return the minimum distance between a point in box ``a`` and a point in box ``b``."""
    return _vector_norm(f"greatest({a}.low.# - {b}.high.#, {b}.low.# - {a}.high.#, 0D)")


def max_box_distance(a: str, b: str) -> Column:
    """Return the maximum distance between a point in box ``a`` and a point in box ``b``."""
    return _vector_norm(f"greatest({a}.high.# - {b}.low.#, {b}.high.# - {a}.low.#)")


def _vector_norm(component_sql: str) -> Column:
    """Return the Euclidean norm of a vector given a SQL template in which ``#`` is the axis."""
    squares = (f"pow({component_sql.replace('#', axis)}, 2)" for axis in AXES)
    return expr(f"sqrt({' + '.join(squares)})")
