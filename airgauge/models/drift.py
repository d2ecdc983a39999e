"""Drift estimation for each NO2 sensor relative to the other stations in its district."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.measures import MeasurementLimits
from airgauge.operators.groups import apply_by_group_size, nearest_rank
from airgauge.operators.readings import group_by_sensor_day, station_districts
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

MIN_STATIONS = 3
MIN_DAYS = 3

_DISTRICT_DAY_KEYS = ["district", "reading_date"]
_STATION_KEYS = ["sensor_id", "district"]


def _group_medians(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Return each group's value count (``total``) and ``median``, averaging the middle two values for even counts."""
    middle_ranks = {
        "low": nearest_rank(50),
        "high": lambda count: F.shiftright(count, 1) + 1,
    }
    stats_df = apply_by_group_size(
        df,
        keys,
        lambda subset_df, group_ops: group_ops.order_statistics(
            subset_df, [column], **middle_ranks
        ),
    )
    stats = F.col(column)
    return stats_df.select(
        *keys, f"{column}.total", ((stats["low"] + stats["high"]) / 2).alias("median")
    )


def _pairwise_slopes(excess_df: DataFrame) -> DataFrame:
    """Return the slope for each pair of dates per station. The self-join is bounded by days, not reading volume."""
    later_df = excess_df.withColumnsRenamed(
        {"day": "later_day", "excess": "later_excess"}
    )
    slope = (F.col("later_excess") - F.col("excess")) / (
        F.col("later_day") - F.col("day")
    )
    return (
        excess_df.join(later_df, _STATION_KEYS)
        .filter("later_day > day")
        .select(*_STATION_KEYS, slope.alias("slope"))
    )


def estimate_drift(
    readings: DataFrame, stations: DataFrame, limits: MeasurementLimits
) -> DataFrame:
    """Compute the Theil-Sen slope of each station's daily excess over its district median."""
    daily_means_df = group_by_sensor_day(readings, "date_time").agg(
        F.avg(limits.valid("NO2")).alias("level")
    )
    levels_df = materialize(
        daily_means_df.dropna().join(station_districts(stations), "sensor_id")
    )
    district_medians_df = materialize(
        _group_medians(levels_df, _DISTRICT_DAY_KEYS, "level").filter(
            F.col("total") >= MIN_STATIONS
        )
    )
    excess_columns = F.unix_date("reading_date").alias("day"), (
        F.col("level") - F.col("median")
    ).alias("excess")
    excess_df = materialize(
        lookup_join(levels_df, district_medians_df, _DISTRICT_DAY_KEYS).select(
            *_STATION_KEYS, *excess_columns
        )
    )
    offsets_df = _group_medians(excess_df, _STATION_KEYS, "excess").filter(
        F.col("total") >= MIN_DAYS
    )
    offsets_df = offsets_df.selectExpr(
        *_STATION_KEYS, "int(total) AS days", "median AS median_excess"
    )
    drift_df = _group_medians(
        _pairwise_slopes(excess_df), _STATION_KEYS, "slope"
    ).select(*_STATION_KEYS, F.col("median").alias("drift_per_day"))
    return offsets_df.join(drift_df, _STATION_KEYS)


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each NO2 sensor's offset from its district median and its drift in ppb per day."""
    dataset = Dataset(spark, data_dir)
    return estimate_drift(dataset.readings, dataset.stations, dataset.limits)
