"""Pollution events: connected components of unhealthy sensor-hours adjacent in time or, within an hour, in space."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.operators.components import connected_components
from airgauge.operators.scoring import compute_hourly_aqi, find_unhealthy_hours
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize
from airgauge.spatial.neighborhood import NEIGHBOR_RADIUS_KM, Neighborhood


def _build_edges(sensor_hours: DataFrame, neighborhood: Neighborhood) -> DataFrame:
    """Build a sparse edge list that preserves connectivity between spells (runs of consecutive unhealthy hours).

    For each hour, one spell in each patch is chosen as its representative. A spell gets an edge to a patch's
    representative if any unhealthy station in that patch is its neighbour, so the edge count is linear rather
    than quadratic in the number of sensor-hours.
    """
    join_keys = ["hour_start", "other_patch"]
    member_hours = sensor_hours.join(neighborhood.members, "sensor_id")
    locations = materialize(
        member_hours.groupBy(*join_keys, "other_position").agg(F.min("node").alias("b"))
    )
    representatives = locations.groupBy(*join_keys).agg(F.min("b").alias("b"))
    count = locations.count()
    candidates = lookup_join(
        sensor_hours.join(neighborhood.reach, "sensor_id"),
        representatives,
        join_keys,
        at_most=count,
    )

    guaranteed_edges = candidates.filter("whole").select(F.col("node").alias("a"), "b")
    unverified = (
        candidates.filter(~F.col("whole"))
        .groupBy(*join_keys, "b", "position")
        .agg(F.min("node").alias("a"))
    )
    verified = lookup_join(
        unverified,
        locations.drop("b"),
        join_keys,
        "left_semi",
        count,
        neighborhood.is_near(),
    )
    return guaranteed_edges.union(verified.select("a", "b"))


def find_events(hourly_aqi: DataFrame, neighborhood: Neighborhood) -> DataFrame:
    """Return one row per event. A sensor's consecutive unhealthy hours are first collapsed into one graph node."""
    with_row_ids = find_unhealthy_hours(hourly_aqi).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    node_id = F.min("row_id").over(Window.partitionBy("sensor_id", "spell"))
    sensor_hours = materialize(
        with_row_ids.select("sensor_id", "hour_start", "aqi", node_id.alias("node"))
    )
    sensor_stats = (
        sensor_hours.join(
            connected_components(_build_edges(sensor_hours, neighborhood)),
            "node",
            "left",
        )
        .groupBy(F.coalesce("component", "node").alias("event"), "sensor_id")
        .agg(
            F.min("hour_start").alias("since"),
            F.max("hour_start").alias("until"),
            F.count("*").alias("hours"),
            F.max("aqi").alias("peak"),
        )
    )
    events = sensor_stats.groupBy("event").agg(
        F.min("since").alias("first_hour"),
        F.min_by("sensor_id", F.struct("since", "sensor_id")).alias("first_sensor"),
        F.max("until").alias("last_hour"),
        F.count("*").alias("sensors"),
        F.sum("hours").alias("sensor_hours"),
        F.max("peak").alias("peak_aqi"),
    )
    return events.drop("event")


def pollution_events(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Group unhealthy sensor-hours that are consecutive or within ``radius_km`` into area-wide events."""
    dataset = Dataset(spark, data_dir)
    return find_events(
        compute_hourly_aqi(dataset.readings, dataset.scheme()),
        Neighborhood(dataset.stations, radius_km),
    )
