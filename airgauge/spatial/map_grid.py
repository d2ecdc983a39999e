"""Hourly AQI map interpolated by inverse-distance weighting."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.geo import EARTH_RADIUS_KM, distance_km, position
from airgauge.operators.scoring import compute_hourly_aqi
from airgauge.sources.dataset import Dataset
from airgauge.spatial.neighborhood import NEIGHBOR_RADIUS_KM, drop_null_coordinates

CELLS_PER_DEGREE = 100
MIN_DISTANCE_KM = 0.1

_CELLS_PER_180_DEGREES = 180 * CELLS_PER_DEGREE
_LOCATION_KEYS = ["latitude", "longitude"]


def _cells_around(coordinate_col: str, radius_degrees: Column | float) -> Column:
    bounds = (
        F.col(coordinate_col) - radius_degrees,
        F.col(coordinate_col) + radius_degrees,
    )
    return F.sequence(
        *(F.floor(bound * CELLS_PER_DEGREE).cast("int") for bound in bounds)
    )


def cell_weights(locations: DataFrame, radius_km: float) -> DataFrame:
    """Compute each location's ``weight`` for every grid cell whose centre is within the radius.

    Each location is exploded into the cells of its bounding box. Grid columns wrap around at the antimeridian,
    and a circle that contains a pole spans all of them.
    """
    angle = radius_km / EARTH_RADIUS_KM
    cos_lat = F.cos(F.radians("latitude"))
    bbox_columns = _cells_around(
        "longitude", F.degrees(F.asin(math.sin(angle) / cos_lat))
    )
    all_columns = F.sequence(
        F.lit(-_CELLS_PER_180_DEGREES), F.lit(_CELLS_PER_180_DEGREES - 1)
    )
    centre = position(
        *((F.col(index) + 0.5) / CELLS_PER_DEGREE for index in ("cell_row", "cell_col"))
    )
    return (
        locations.withColumn(
            "cell_row", F.explode(_cells_around("latitude", math.degrees(angle)))
        )
        .filter(
            F.col("cell_row").between(
                -_CELLS_PER_180_DEGREES // 2, _CELLS_PER_180_DEGREES // 2 - 1
            )
        )
        .withColumn(
            "cell_col",
            F.explode(
                F.when(cos_lat > math.sin(angle), bbox_columns).otherwise(all_columns)
            ),
        )
        .withColumn(
            "cell_col",
            F.pmod(
                F.col("cell_col") + _CELLS_PER_180_DEGREES, 2 * _CELLS_PER_180_DEGREES
            )
            - _CELLS_PER_180_DEGREES,
        )
        .withColumn("km", distance_km(position(*_LOCATION_KEYS), centre))
        .filter(F.col("km") <= radius_km)
        .select(
            *_LOCATION_KEYS,
            "cell_row",
            "cell_col",
            (1 / F.greatest("km", F.lit(MIN_DISTANCE_KM)) ** 2).alias("weight")
        )
    )


def interpolate(
    hourly_aqi: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Compute the weighted AQI per hour and cell. Co-located stations are pre-aggregated before the join to cells."""
    locations = drop_null_coordinates(stations).select("sensor_id", *_LOCATION_KEYS)
    weight = F.col("weight")
    sensor_count = F.col("sensors")
    return (
        hourly_aqi.join(locations, "sensor_id")
        .groupBy("hour_start", *_LOCATION_KEYS)
        .agg(F.count("*").alias("sensors"), F.sum("aqi").alias("aqi_sum"))
        .join(
            cell_weights(locations.select(*_LOCATION_KEYS).distinct(), radius_km),
            _LOCATION_KEYS,
        )
        .groupBy("hour_start", "cell_row", "cell_col")
        .agg(
            F.sum(sensor_count).cast("int").alias("sensors"),
            (F.sum(weight * F.col("aqi_sum")) / F.sum(weight * sensor_count)).alias(
                "aqi"
            ),
        )
    )


def aqi_map_grid(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Interpolate the hourly AQI onto a 0.01-degree grid from the stations within ``radius_km`` of each cell."""
    dataset = Dataset(spark, data_dir)
    return interpolate(
        compute_hourly_aqi(dataset.readings, dataset.scheme()),
        dataset.stations,
        radius_km,
    )
