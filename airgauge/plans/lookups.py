"""Reading-level queries: per-reading scores, latest readings and recent history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.aqi import SCORE_COLUMNS, range_of
from airgauge.functions.clock import HOUR, period_index, wall_time
from airgauge.operators.readings import (
    READING_KEYS,
    group_by_sensor_hour,
    first_row_per_key,
    drop_null_sensor_ids,
)
from airgauge.operators.scoring import score_readings
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize


def get_recent_history(readings: DataFrame, hours: int = 8) -> DataFrame:
    """Return each sensor's readings in the ``hours`` up to and including the start of its latest clock hour.

    A sensor with no readings in that range gets one row with only ``sensor_id`` and ``latest_hour`` set.
    """

    def in_lookback(time_column: str) -> Column:
        return F.col(time_column).between(
            F.col("latest_hour") - hours * HOUR, F.col("latest_hour")
        )

    readings = drop_null_sensor_ids(readings)
    sensors = materialize(
        group_by_sensor_hour(readings)
        .agg(F.min("date_time").alias("first_time"))
        .withColumn(
            "latest_hour", F.max("hour_start").over(Window.partitionBy("sensor_id"))
        )
        .groupBy("sensor_id", "latest_hour")
        .agg(F.bool_or(in_lookback("first_time")).alias("has_history"))
    )
    history = lookup_join(readings, sensors, ["sensor_id"]).filter(
        in_lookback("date_time")
    )
    return history.unionByName(
        sensors.filter(~F.col("has_history")), allowMissingColumns=True
    ).drop("has_history")


def reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four pollutant scores, overall AQI and AQI range for each individual reading."""
    dataset = Dataset(spark, data_dir)
    return score_readings(dataset.readings, dataset.scheme()).select(
        *READING_KEYS,
        *SCORE_COLUMNS.values(),
        "general_aqi",
        range_of("general_aqi").alias("aqi_range")
    )


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored reading for each sensor, breaking ties by the highest ``entry_uid``."""
    return first_row_per_key(
        Dataset(spark, data_dir).readings,
        ["sensor_id"],
        F.desc("date_time"),
        F.desc("entry_uid"),
    )


def station_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's first and last reading times and its lag behind the network in clock hours."""
    dataset = Dataset(spark, data_dir)
    network_last_seen = wall_time(dataset.latest_time)
    last_seen = F.max("date_time")
    return (
        drop_null_sensor_ids(dataset.readings)
        .groupBy("sensor_id")
        .agg(
            F.min("date_time").alias("first_seen"),
            last_seen.alias("last_seen"),
            F.count("*").alias("readings"),
            network_last_seen.alias("network_last_seen"),
            (period_index(network_last_seen, HOUR) - period_index(last_seen, HOUR))
            .cast("int")
            .alias("hours_behind"),
        )
    )


def recent_history_join(
    spark: SparkSession, data_dir: str, hours: int = 8
) -> DataFrame:
    """Return each sensor's CO and O3 readings from the ``hours`` before its own latest hour."""
    history = get_recent_history(
        Dataset(spark, data_dir).readings.select(*READING_KEYS, "data_co", "data_o3"),
        hours,
    )
    return history.select(
        "sensor_id", "latest_hour", "entry_uid", "date_time", "data_co", "data_o3"
    )
