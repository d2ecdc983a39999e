"""Spatial index for finding neighbouring stations without an all-pairs comparison.

Space is divided into a grid of cubic cells (*patches*), small enough that all stations in a cell are neighbours.
A dense cluster of stations therefore reduces to a few cells, and exact distances are needed only for the
bounded number of cells that lie partially within a station's search radius.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgauge.functions.geo import AXES, chord_km, distance_km, length, position
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize

NEIGHBOR_RADIUS_KM = 2.0

# Relative tolerance for the cell size and bounding-box checks, so rounding errors cannot misclassify a neighbour.
_MARGIN = 1e-6


def drop_null_coordinates(stations: DataFrame) -> DataFrame:
    """Drop stations with a null latitude or longitude."""
    return stations.filter(F.isnotnull("latitude") & F.isnotnull("longitude"))


def _block_index(patch_index: Column) -> Column:
    """Map a patch to its four-patch block. Neighbours are at most two patches away, so span two blocks per axis."""
    return F.shiftright(patch_index, 2)


def _find_nearby_patches(
    members: DataFrame, station_count: int, chord: float
) -> DataFrame:
    """Join each station to the patches whose station bounding box intersects its search radius."""
    bounds = members.groupBy(F.col("patch").alias("other_patch")).agg(
        F.struct(*(F.min(f"position.{axis}").alias(axis) for axis in AXES)).alias(
            "low"
        ),
        F.struct(*(F.max(f"position.{axis}").alias(axis) for axis in AXES)).alias(
            "high"
        ),
    )
    for axis in AXES:
        index = F.col("other_patch")[axis]
        bounds = bounds.withColumn(
            f"block_{axis}",
            F.explode(F.sequence(_block_index(index - 2), _block_index(index + 2))),
        )

    block_keys = {f"block_{axis}": _block_index(F.col("patch")[axis]) for axis in AXES}
    point = F.col("position")
    low = F.col("low")
    high = F.col("high")
    axis_offsets = [
        (low[axis] - point[axis], point[axis] - high[axis]) for axis in AXES
    ]
    min_distance = length(
        [F.greatest(*offsets, F.lit(0.0)) for offsets in axis_offsets]
    )
    max_distance = length([F.least(*offsets) for offsets in axis_offsets])
    return (
        lookup_join(
            members.withColumns(block_keys),
            bounds,
            list(block_keys),
            at_most=2 ** len(AXES) * station_count,
        )
        .filter(min_distance <= chord * (1 + _MARGIN))
        .select(
            "sensor_id",
            "position",
            "other_patch",
            (max_distance <= chord * (1 - _MARGIN)).alias("whole"),
        )
    )


class Neighborhood:
    """A grid-based spatial index of stations.

    ``members`` holds ``sensor_id``, ``other_position`` and ``other_patch`` for each station with coordinates, named
    for the neighbour side of a join. ``reach`` pairs each station's ``position`` with every candidate ``other_patch``;
    ``whole`` marks patches whose stations are all within the radius. ``size`` is the row count of ``members``.
    """

    def __init__(self, stations: DataFrame, radius_km: float = NEIGHBOR_RADIUS_KM):
        self.radius_km = radius_km
        chord = chord_km(radius_km)
        patch_size = chord / math.sqrt(len(AXES)) * (1 - 2 * _MARGIN)
        patch = F.struct(
            *(
                F.floor(F.col("position")[axis] / patch_size).alias(axis)
                for axis in AXES
            )
        )
        positions = drop_null_coordinates(stations).select(
            "sensor_id", position("latitude", "longitude").alias("position")
        )
        members = materialize(positions.withColumn("patch", patch))
        self.members = members.withColumnsRenamed(
            {"position": "other_position", "patch": "other_patch"}
        )
        self.size = members.count()
        self.reach = materialize(_find_nearby_patches(members, self.size, chord))

    def is_near(self) -> Column:
        """True if ``position`` and ``other_position`` are within the radius."""
        return distance_km("position", "other_position") <= self.radius_km

    def pairs(self) -> DataFrame:
        """Return each neighbour pair once, with ``distance_km``. Use only when the output needs individual pairs."""
        candidates = lookup_join(
            self.reach,
            self.members.withColumnRenamed("sensor_id", "sensor_b"),
            ["other_patch"],
        )
        return (
            candidates.withColumnRenamed("sensor_id", "sensor_a")
            .filter((F.col("sensor_a") < F.col("sensor_b")) & self.is_near())
            .select(
                "sensor_a",
                "sensor_b",
                distance_km("position", "other_position").alias("distance_km"),
            )
        )
