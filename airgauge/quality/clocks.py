"""Device clock offset estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.clock import truncate_to_hour, to_date, seconds_between
from airgauge.operators.decode import parse_bodies
from airgauge.sources.dataset import Dataset

CLOCK_TOLERANCE_SECONDS = 60

_SECONDS_PER_HOUR = 3600
_MAX_UTC_OFFSET_HOURS = 14


def estimate_clock_offsets(parsed_messages: DataFrame) -> DataFrame:
    """Estimate and classify the clock offset in seconds (``ahead_s``) per device and UTC day.

    Delivery latency can only make a clock appear slow, so each hour's lowest-latency message gives the best
    estimate. The daily median of those estimates is robust to backlogs and isolated jumps. An offset of whole
    hours suggests an incorrect time zone (``wrong_zone``), and one of more than a day means the clock was never set.
    """
    abs_offset = F.abs("ahead_s")
    offset_hours = F.round(abs_offset / _SECONDS_PER_HOUR)
    is_whole_hours = (
        F.abs(abs_offset - offset_hours * _SECONDS_PER_HOUR) <= CLOCK_TOLERANCE_SECONDS
    )
    status = (
        F.when(abs_offset <= CLOCK_TOLERANCE_SECONDS, "on_time")
        .when(is_whole_hours & (offset_hours <= _MAX_UTC_OFFSET_HOURS), "wrong_zone")
        .when(abs_offset > 24 * _SECONDS_PER_HOUR, "unset")
        .otherwise("drifted")
    )
    return (
        parsed_messages.dropna(subset=["device_id", "device_time"])
        .groupBy("device_id", truncate_to_hour("enqueued_time").alias("arrival_hour"))
        .agg(F.max(seconds_between("enqueued_time", "device_time")).alias("ahead_s"))
        .groupBy("device_id", to_date("arrival_hour").alias("arrival_date"))
        .agg(F.count("*").alias("hours"), F.median("ahead_s").alias("ahead_s"))
        .withColumn("status", status)
    )


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's daily clock offset, excluding delivery latency, so that it can be corrected."""
    return estimate_clock_offsets(
        parse_bodies(Dataset(spark, data_dir).messages_to_decode, measures=False)
    )
