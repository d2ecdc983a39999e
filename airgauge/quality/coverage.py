"""Coverage checks: station completeness, outages and registry reconciliation."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.clock import HOUR, to_date, seconds_between, wall_time
from airgauge.functions.columns import alias_columns
from airgauge.functions.measures import POLLUTANTS, MeasurementLimits
from airgauge.operators.readings import (
    group_by_sensor_day,
    group_by_sensor_hour,
    count_hours_where,
    select_valid_values,
    drop_null_sensor_ids,
)
from airgauge.sources.dataset import Dataset

MIN_COMPLETE_HOURS = 18


def compute_completeness(
    stations: DataFrame, readings: DataFrame, limits: MeasurementLimits
) -> DataFrame:
    """Count hours with data per registered station and date since installation, including days with no readings."""
    min_date, max_date = (
        to_date(wall_time(timestamp))
        for timestamp in readings.agg(F.min("date_time"), F.max("date_time")).first()
    )
    start_date = F.greatest(min_date, to_date("installed_at"))
    dates = F.explode(F.sequence(start_date, max_date)).alias("reading_date")
    date_spine = stations.filter(start_date <= max_date).select("sensor_id", dates)

    valid_hour_aggs = {
        f"{name.lower()}_hours": count_hours_where(F.isnotnull(column))
        for name, column in POLLUTANTS.items()
    }
    count_aggs = {"hours_reported": count_hours_where(F.lit(True)), **valid_hour_aggs}
    daily_counts = group_by_sensor_day(
        select_valid_values(readings, limits, POLLUTANTS), "date_time"
    ).agg(*alias_columns(count_aggs))
    return (
        date_spine.join(daily_counts, ["sensor_id", "reading_date"], "left")
        .fillna(0, list(count_aggs))
        .withColumn("complete", F.least(*valid_hour_aggs) >= MIN_COMPLETE_HOURS)
    )


def find_outages(readings: DataFrame, hours: int) -> DataFrame:
    """Find gaps longer than ``hours`` between a sensor's readings, or from its last reading to the network's latest.

    Such a gap cannot fit within a clock hour, so only the first and last reading of each hour are compared.
    """
    if hours < 1:
        raise ValueError("an outage must last at least an hour")
    network_last_seen = wall_time(readings.agg(F.max("date_time")).first()[0])
    next_reading_time = F.lead("first_time").over(
        Window.partitionBy("sensor_id").orderBy("hour_start")
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return (
        group_by_sensor_hour(drop_null_sensor_ids(readings))
        .agg(
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("gap_start"),
        )
        .withColumns(
            {
                "gap_end": F.coalesce(next_reading_time, network_last_seen),
                "ongoing": next_reading_time.isNull(),
            }
        )
        .filter(F.col("gap_end") > F.col("gap_start") + hours * HOUR)
        .select(
            "sensor_id",
            "gap_start",
            "gap_end",
            gap_seconds.alias("gap_seconds"),
            "ongoing",
        )
    )


def with_suggested_id(sensor_ids: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the smallest registered ID that matches ``sensor_id``, ignoring ASCII case and surrounding spaces."""
    normalized_id = F.translate(
        F.trim("sensor_id"), string.ascii_uppercase, string.ascii_lowercase
    )
    suggestions = stations.groupBy(normalized_id.alias("folded")).agg(
        F.min("sensor_id").alias("suggested_id")
    )
    return (
        sensor_ids.withColumn("folded", normalized_id)
        .join(suggestions, "folded", "left")
        .drop("folded")
    )


def reconcile_ids(
    stations: DataFrame, readings: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the status of every ID in the registry, readings or hub, with suggested matches for unregistered IDs."""
    registered_ids = stations.select("sensor_id", F.lit(True).alias("registered"))
    reading_counts = (
        drop_null_sensor_ids(readings)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("stored_rows"))
    )
    message_counts = (
        drop_null_sensor_ids(messages.withColumnRenamed("device_id", "sensor_id"))
        .groupBy("sensor_id")
        .agg(F.count_distinct("message_id").alias("messages"))
    )
    is_unregistered = F.isnull("registered")
    status = (
        F.when(is_unregistered, "unregistered")
        .when(F.col("messages") > 0, "active")
        .when(F.col("stored_rows") > 0, "stopped")
        .otherwise("never_seen")
    )
    suggested_id = F.when(is_unregistered, F.col("suggested_id")).alias("suggested_id")
    sensor_ids = registered_ids.join(reading_counts, "sensor_id", "full").join(
        message_counts, "sensor_id", "full"
    )
    sensor_ids = with_suggested_id(
        sensor_ids.fillna(0, ["stored_rows", "messages"]), stations
    )
    return sensor_ids.select(
        "sensor_id", "stored_rows", "messages", status.alias("status"), suggested_id
    )


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily completeness per registered station. A complete day has at least 18 valid hours per pollutant."""
    dataset = Dataset(spark, data_dir)
    return compute_completeness(dataset.stations, dataset.readings, dataset.limits)


def reporting_gaps(spark: SparkSession, data_dir: str, hours: int = 2) -> DataFrame:
    """List sensor outages longer than ``hours``, including ongoing ones."""
    return find_outages(Dataset(spark, data_dir).readings, hours)


def registry_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registry with the reporting sensor IDs and suggest matches for mistyped ones."""
    dataset = Dataset(spark, data_dir)
    return reconcile_ids(dataset.stations, dataset.readings, dataset.messages)
