"""Views of each ingestion and scoring stage, for tracing unexpected values back to their source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.aqi import SCORE_COLUMNS, range_of
from airgauge.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    truncate_to_hour,
    to_local,
    wall_time,
)
from airgauge.functions.columns import is_missing
from airgauge.functions.measures import MEASURES
from airgauge.operators.decode import (
    Clock,
    decode,
    parse_bodies,
    to_stored_values,
    with_entry_uid,
)
from airgauge.operators.readings import READING_KEYS
from airgauge.operators.scoring import (
    LOOKBACK_HOURS,
    SCORED_MAX_COLUMNS,
    aggregate_hourly_peaks,
    compute_hourly_aqi,
    compute_hourly_scores,
    filter_to_lookback,
    with_lookback,
)
from airgauge.plans.scoring_runs import roll_up
from airgauge.sources.dataset import Dataset
from airgauge.sources.schemas import READINGS_SCHEMA


def decode_readings(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE, clock: Clock = "arrival"
) -> DataFrame:
    """Decode the stored hub messages into readings in one batch, using either arrival time or device time."""
    readings = decode(Dataset(spark, data_dir).messages_to_decode, zone, clock)
    return with_entry_uid(readings).select("message_id", *READINGS_SCHEMA)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that ingestion stores for each message and the names of the zero-filled measures."""
    filled_measures = F.concat_ws(
        ",", *(F.when(is_missing(name), name) for name in MEASURES)
    )
    parsed = parse_bodies(
        Dataset(spark, data_dir).messages_to_decode, device_time=False
    )
    return to_stored_values(
        parsed.select(
            "message_id", "sensor_id", filled_measures.alias("filled"), *MEASURES
        )
    )


def local_time(spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each message's arrival and device timestamps in local time, along with its hourly bucket."""
    local_arrival_time = to_local("enqueued_time", zone)
    return parse_bodies(
        Dataset(spark, data_dir).messages_to_decode, measures=False
    ).select(
        "message_id",
        "enqueued_time",
        local_arrival_time.alias("date_time"),
        truncate_to_hour(local_arrival_time).alias("hour_start"),
        to_local("device_time", zone).alias("device_local_time"),
    )


def reading_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored reading's hash to detect rows modified after ingestion."""
    stored_readings = Dataset(spark, data_dir).readings.withColumnRenamed(
        "entry_uid", "stored_uid"
    )
    uid_matches = F.col("entry_uid") == F.col("stored_uid")
    return with_entry_uid(stored_readings).select(
        *READING_KEYS, "stored_uid", uid_matches.alias("intact")
    )


def lookback_filter(
    spark: SparkSession,
    data_dir: str,
    hour: datetime | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Return the stored readings in the lookback window of the scoring run for ``hour``."""
    dataset = Dataset(spark, data_dir)
    hour = dataset.current_hour(hour)
    return filter_to_lookback(
        dataset.readings_up_to(hour, lookback_hours), hour, lookback_hours
    )


def latest_hour(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return the latest reading time for each sensor that reported in the current hour."""
    dataset = Dataset(spark, data_dir)
    hour = dataset.current_hour(hour)
    start = wall_time(hour)
    reading_time = F.col("date_time")
    return (
        dataset.readings_up_to(hour, 0)
        .groupBy("sensor_id")
        .agg(
            start.alias("window_start"),
            (start + HOUR).alias("window_end"),
            F.max(reading_time).alias("max_date_time"),
        )
    )


def station_window_max(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return hourly CO and O3 maxima along with each sensor's maxima over the entire current lookback window."""
    dataset = Dataset(spark, data_dir)
    hour = dataset.current_hour(hour)
    hourly_stats = roll_up(dataset.readings_up_to(hour, LOOKBACK_HOURS), hour)
    return hourly_stats.select(
        "sensor_id", "hour_start", "max_co", "max_o3", "max_co_8hrs", "max_o3_8hrs"
    )


def trailing_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly and rolling lookback maxima of CO and O3 for every stored sensor-hour."""
    hourly_peaks = with_lookback(
        aggregate_hourly_peaks(Dataset(spark, data_dir).readings)
    )
    return hourly_peaks.select(
        "sensor_id", "hour_start", "max_co", "max_o3", "lookback_co", "lookback_o3"
    )


def _pollutant_series(dataset: Dataset, pollutant: str) -> DataFrame:
    concentration = F.col(SCORED_MAX_COLUMNS[pollutant]).alias("concentration")
    hourly_scores = compute_hourly_scores(dataset.readings, dataset.scheme())
    return hourly_scores.select(
        "sensor_id", "hour_start", concentration, SCORE_COLUMNS[pollutant]
    )


def no2_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NO2 score and the underlying hourly maximum (ppb) for each sensor-hour."""
    return _pollutant_series(Dataset(spark, data_dir), "NO2")


def so2_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SO2 score and the underlying hourly maximum (ppb) for each sensor-hour."""
    return _pollutant_series(Dataset(spark, data_dir), "SO2")


def co_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CO score and the underlying lookback maximum (ppm) for each sensor-hour."""
    return _pollutant_series(Dataset(spark, data_dir), "CO")


def o3_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the O3 score and the underlying lookback maximum (ppm) for each sensor-hour."""
    return _pollutant_series(Dataset(spark, data_dir), "O3")


def aqi_scores(spark: SparkSession, data_dir: str, scheme: str = "legacy") -> DataFrame:
    """Return the four pollutant scores for each sensor-hour under the given scheme."""
    dataset = Dataset(spark, data_dir)
    return compute_hourly_scores(dataset.readings, dataset.scheme(scheme)).select(
        "sensor_id", "hour_start", *SCORE_COLUMNS.values()
    )


def general_aqi(
    spark: SparkSession, data_dir: str, scheme: str = "legacy"
) -> DataFrame:
    """Return the overall AQI for each sensor-hour, the series used by downstream reports."""
    dataset = Dataset(spark, data_dir)
    return (
        compute_hourly_aqi(dataset.readings, dataset.scheme(scheme))
        .drop("hour_no")
        .withColumnRenamed("aqi", "general_aqi")
    )


def aqi_range(spark: SparkSession, data_dir: str, scheme: str = "legacy") -> DataFrame:
    """Classify each sensor-hour into an AQI range from 1 to 6."""
    return general_aqi(spark, data_dir, scheme).withColumn(
        "aqi_range", range_of("general_aqi")
    )
