"""Positions and distances on a spherical Earth.

Positions are Earth-centred Cartesian coordinates ``(x, y, z)`` in kilometres, so a spatial grid needs no
special handling for the poles or the date line.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgauge.functions.columns import ColumnOrName, as_column, sum_columns

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert latitude and longitude in degrees to an ``(x, y, z)`` struct."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def length(components: list[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(sum_columns(component**2 for component in components))


def distance_km(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the great-circle distance between two positions."""
    a, b, diameter = as_column(a), as_column(b), 2 * EARTH_RADIUS_KM
    return diameter * F.asin(
        F.least(length([a[axis] - b[axis] for axis in AXES]) / diameter, F.lit(1.0))
    )


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))
