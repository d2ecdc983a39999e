"""Recompute hourly scores affected by late-arriving readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.aqi import AqiScheme
from airgauge.functions.clock import HOUR, to_date, wall_time
from airgauge.operators.decode import decode
from airgauge.operators.readings import group_by_sensor_hour
from airgauge.operators.scoring import (
    LOOKBACK_HOURS,
    PEAK_TOTALS_SCHEMA,
    SCORED_MAX_COLUMNS,
    aggregate_hourly_peaks,
    compute_hourly_aqi,
    is_after_hour_start,
    hour_range_window,
    peak_aggs,
    with_lookback,
)
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import VALUES_SCHEMA
from airgauge.sources.scratch import materialize, work_folder
from airgauge.sources.tables import VersionedTable, new_commit_id

KEY_COLUMNS = ["sensor_id", "hour_start"]
HOURLY_AQI_SCHEMA = {"sensor_id": "string", "hour_start": "timestamp_ntz", "aqi": "int"}


def get_hourly_aqi_table(base_dir: Folder) -> VersionedTable:
    """Return the table under ``base_dir`` that stores the overall AQI per sensor-hour."""
    return VersionedTable(
        base_dir / "hourly_aqi", HOURLY_AQI_SCHEMA, by_day="hour_start"
    )


def _get_stored_peaks_within_lookback(
    stored_readings: DataFrame, late_hours: DataFrame
) -> DataFrame:
    """Return each sensor's stored hourly peaks, limited to days within one lookback period of its ``late_hours``."""
    lookback = LOOKBACK_HOURS * HOUR
    event_time = F.col("date_time")
    hour_start = F.col("hour_start")
    min_hour, max_hour = map(
        wall_time, late_hours.agg(F.min(hour_start), F.max(hour_start)).first()
    )
    sensor_days = late_hours.select(
        "sensor_id",
        F.explode(
            F.array(to_date(hour_start - lookback), to_date(hour_start + lookback))
        ).alias("day"),
    )
    hourly_peaks = aggregate_hourly_peaks(
        stored_readings.filter(
            (event_time > min_hour - lookback)
            & (event_time < max_hour + lookback + HOUR)
        )
    )
    return (
        hourly_peaks.withColumn("day", to_date(hour_start))
        .join(sensor_days.distinct(), ["sensor_id", "day"], "left_semi")
        .drop("day")
    )


def get_affected_hours(
    stored_readings: DataFrame, late_readings: DataFrame, scheme: AqiScheme
) -> DataFrame:
    """Return the old and new AQI of each stored sensor-hour with a late reading in its lookback window."""
    count_aggs = (
        F.count("*").alias("arrivals"),
        F.count_if(is_after_hour_start()).alias("inner_arrivals"),
    )
    late_hours = materialize(
        group_by_sensor_hour(late_readings).agg(
            F.struct(*peak_aggs()).alias("new"), *count_aggs
        )
    )
    joined = (
        _get_stored_peaks_within_lookback(stored_readings, late_hours)
        .withColumn("is_stored", F.lit(True))
        .join(late_hours, KEY_COLUMNS, "full")
    )

    baseline = with_lookback(joined).withColumn(
        "old_aqi", scheme.aqi(SCORED_MAX_COLUMNS)
    )
    updated = with_lookback(
        baseline.withColumns(
            {name: F.greatest(name, f"new.{name}") for name in PEAK_TOTALS_SCHEMA}
        )
    )
    later_hours_count = F.sum("arrivals").over(hour_range_window(1 - LOOKBACK_HOURS, 0))
    oldest_hour_count = F.sum("inner_arrivals").over(
        hour_range_window(-LOOKBACK_HOURS, -LOOKBACK_HOURS)
    )
    return (
        updated.withColumn(
            "new_readings",
            F.zeroifnull(later_hours_count) + F.zeroifnull(oldest_hour_count),
        )
        .filter(F.col("is_stored") & (F.col("new_readings") > 0))
        .select(
            *KEY_COLUMNS,
            "new_readings",
            "old_aqi",
            scheme.aqi(SCORED_MAX_COLUMNS).alias("new_aqi"),
        )
    )


def rescore_affected_hours(
    table: VersionedTable,
    stored_readings: DataFrame,
    late_readings: DataFrame,
    scheme: AqiScheme,
) -> DataFrame:
    """Upsert only the hours from :func:`get_affected_hours` into the hourly AQI table and return the changes."""
    changes = materialize(get_affected_hours(stored_readings, late_readings, scheme))
    table.upsert(
        changes.select(*KEY_COLUMNS, F.col("new_aqi").alias("aqi")),
        KEY_COLUMNS,
        new_commit_id(),
    )
    return changes


def late_arrival_rescore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore only the stored hours affected by the hub's messages, using device time as the event time."""
    dataset = Dataset(spark, data_dir)
    table = get_hourly_aqi_table(work_folder(spark, output))
    if not table.exists():
        table.replace(
            compute_hourly_aqi(dataset.readings, dataset.scheme()), new_commit_id()
        )
    late_readings = decode(dataset.messages_to_decode, clock="device").select(
        "message_id", "sensor_id", "date_time", *VALUES_SCHEMA
    )
    return rescore_affected_hours(
        table, dataset.readings, late_readings.distinct(), dataset.scheme()
    )
