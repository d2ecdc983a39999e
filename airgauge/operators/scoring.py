"""Compute hourly AQI scores from readings.

A sensor's score for clock hour H uses its NO2 and SO2 maxima in H, and its CO and O3 maxima over the
*lookback window*: the open interval from ten hours before H to the end of H.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airgauge.functions.aqi import (
    SCORE_COLUMNS,
    UNHEALTHY_AQI_THRESHOLD,
    AqiScheme,
    overall_aqi,
)
from airgauge.functions.clock import HOUR, period_index, wall_time
from airgauge.functions.identity import score_hash
from airgauge.functions.measures import POLLUTANTS
from airgauge.operators.readings import group_by_sensor_hour, drop_null_sensor_ids
from airgauge.sources.schemas import SCORES_SCHEMA

LOOKBACK_HOURS = 10

# Per pollutant, the hourly maximum column and the column used to compute its hourly score.
MAX_COLUMNS = {"NO2": "max_no2", "SO2": "max_so2", "CO": "max_co", "O3": "max_o3"}
SCORED_MAX_COLUMNS = {**MAX_COLUMNS, "CO": "lookback_co", "O3": "lookback_o3"}

WEATHER_COLUMNS = ("temp", "humidity")

# Hourly totals, stored as partial aggregates that can be merged later. The "inner" maxima exclude
# readings exactly on the hour, because the lookback window's lower bound is exclusive.
PEAK_TOTALS_SCHEMA = dict.fromkeys(
    (*MAX_COLUMNS.values(), "inner_co", "inner_o3"), "float"
)
ADDITIVE_TOTALS_SCHEMA = {
    "temp_sum": "double",
    "temp_count": "bigint",
    "humidity_sum": "double",
    "humidity_count": "bigint",
}
HOUR_TOTALS_SCHEMA = {
    "sensor_id": "string",
    "hour_start": "timestamp_ntz",
    **PEAK_TOTALS_SCHEMA,
    **ADDITIVE_TOTALS_SCHEMA,
}


def _masked_column(name: str, condition: Column | None) -> Column:
    return F.col(name) if condition is None else F.when(condition, F.col(name))


def pollutant_max_aggs(condition: Column | None = None) -> list[Column]:
    """Return aggregates for :data:`MAX_COLUMNS`, optionally filtered by ``condition``."""
    return [
        F.max(_masked_column(POLLUTANTS[name], condition)).alias(column)
        for name, column in MAX_COLUMNS.items()
    ]


def weather_mean_aggs(condition: Column | None = None) -> list[Column]:
    """Return aggregates for ``temp_avg`` and ``humidity_avg``, optionally filtered by ``condition``."""
    return [
        F.avg(_masked_column(name, condition)).alias(f"{name}_avg")
        for name in WEATHER_COLUMNS
    ]


def is_after_hour_start() -> Column:
    """Check whether a reading is strictly after its ``hour_start``."""
    return F.col("date_time") > F.col("hour_start")


def peak_aggs() -> list[Column]:
    """Return aggregates for :data:`PEAK_TOTALS_SCHEMA`, the only ones required for scoring."""
    after_start = is_after_hour_start()
    return [
        *pollutant_max_aggs(),
        *(
            F.max(_masked_column(f"data_{name}", after_start)).alias(f"inner_{name}")
            for name in ("co", "o3")
        ),
    ]


def hour_total_aggs() -> list[Column]:
    """Return aggregates for :data:`HOUR_TOTALS_SCHEMA`."""
    sums = (F.sum(name).alias(f"{name}_sum") for name in WEATHER_COLUMNS)
    return [
        *peak_aggs(),
        *sums,
        *(F.count(name).alias(f"{name}_count") for name in WEATHER_COLUMNS),
    ]


def merge_total_aggs() -> dict[str, Column]:
    """Return aggregates that merge partial hourly totals, keyed by column name."""
    return {name: F.max(name) for name in PEAK_TOTALS_SCHEMA} | {
        name: F.sum(name) for name in ADDITIVE_TOTALS_SCHEMA
    }


def aggregate_hourly_peaks(readings: DataFrame) -> DataFrame:
    """Compute the :data:`PEAK_TOTALS_SCHEMA` columns per non-null sensor ID and clock hour."""
    return group_by_sensor_hour(drop_null_sensor_ids(readings)).agg(*peak_aggs())


def aggregate_hourly_totals(readings: DataFrame) -> DataFrame:
    """Compute the :data:`HOUR_TOTALS_SCHEMA` columns per non-null sensor ID and clock hour."""
    return group_by_sensor_hour(drop_null_sensor_ids(readings)).agg(*hour_total_aggs())


def filter_to_lookback(
    readings: DataFrame, hour: datetime | None, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Filter readings to the lookback window of ``hour``. Both bounds are constants, allowing predicate pushdown."""
    hour_start = wall_time(hour)
    reading_time = F.col("date_time")
    return readings.filter(
        (reading_time > hour_start - lookback_hours * HOUR)
        & (reading_time < hour_start + HOUR)
    )


def with_hour_no(hourly: DataFrame) -> DataFrame:
    """Add ``hour_no``, the sequential index of ``hour_start`` that :func:`hour_range_window` orders by."""
    return hourly.withColumn("hour_no", period_index("hour_start", HOUR))


def sensor_hour_window() -> WindowSpec:
    """Return a window partitioned by sensor and ordered by ascending hour."""
    return Window.partitionBy("sensor_id").orderBy("hour_no")


def hour_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-sensor range window from ``start`` to ``end`` hours relative to the current row's ``hour_no``."""
    return sensor_hour_window().rangeBetween(start, end)


def peak_before_hour(pollutant: str) -> Column:
    """Return the maximum of "co" or "o3" over the lookback window, excluding the current row's ``hour_no``."""
    full_hours = hour_range_window(1 - LOOKBACK_HOURS, -1)
    oldest_hour = hour_range_window(-LOOKBACK_HOURS, -LOOKBACK_HOURS)
    return F.greatest(
        F.max(f"max_{pollutant}").over(full_hours),
        F.max(f"inner_{pollutant}").over(oldest_hour),
    )


def with_lookback(totals: DataFrame) -> DataFrame:
    """Add ``hour_no`` and the CO and O3 lookback maxima to hourly totals."""
    peaks = {
        f"lookback_{name}": F.greatest(f"max_{name}", peak_before_hour(name))
        for name in ("co", "o3")
    }
    return with_hour_no(totals).withColumns(peaks)


def with_scores(
    df: DataFrame, scheme: AqiScheme, concentration_cols: dict[str, str]
) -> DataFrame:
    """Add the four pollutant scores and ``general_aqi``, given each pollutant's concentration column."""
    return df.withColumns(scheme.scores(concentration_cols)).withColumn(
        "general_aqi", overall_aqi()
    )


def score_readings(readings: DataFrame, scheme: AqiScheme) -> DataFrame:
    """Add AQI scores computed from each individual reading."""
    return with_scores(readings, scheme, POLLUTANTS)


def score_totals(totals: DataFrame, scheme: AqiScheme) -> DataFrame:
    """Add lookback maxima, scores and weather means to hourly totals."""
    means = {
        f"{name}_avg": F.try_divide(f"{name}_sum", f"{name}_count")
        for name in WEATHER_COLUMNS
    }
    return with_scores(
        with_lookback(totals).withColumns(means), scheme, SCORED_MAX_COLUMNS
    )


def compute_hourly_scores(readings: DataFrame, scheme: AqiScheme) -> DataFrame:
    """Score every sensor-hour in one pass, using an hourly aggregation followed by a window."""
    return score_totals(aggregate_hourly_totals(readings), scheme)


def compute_hourly_aqi(readings: DataFrame, scheme: AqiScheme) -> DataFrame:
    """Return ``sensor_id``, ``hour_start``, ``hour_no`` and the overall ``aqi`` for every sensor-hour."""
    hourly_peaks = with_lookback(aggregate_hourly_peaks(readings))
    return hourly_peaks.select(
        "sensor_id",
        "hour_start",
        "hour_no",
        scheme.aqi(SCORED_MAX_COLUMNS).alias("aqi"),
    )


def find_unhealthy_hours(hourly: DataFrame) -> DataFrame:
    """Filter :func:`compute_hourly_aqi` output to unhealthy hours; a sensor's consecutive hours share a ``spell`` ID."""
    spell_id = F.col("hour_no") - F.row_number().over(sensor_hour_window())
    return hourly.filter(F.col("aqi") > UNHEALTHY_AQI_THRESHOLD).withColumn(
        "spell", spell_id
    )


def score_hour(
    readings: DataFrame, hour: datetime | None, scheme: AqiScheme
) -> DataFrame:
    """Score one hour for the sensors that reported in it, with a single aggregation and no join."""
    in_hour = F.col("date_time") >= wall_time(hour)
    sensor_stats = (
        filter_to_lookback(readings, hour)
        .groupBy("sensor_id")
        .agg(
            wall_time(hour).alias("hour_start"),
            F.bool_or(in_hour).alias("reported"),
            *pollutant_max_aggs(in_hour),
            *weather_mean_aggs(in_hour),
            F.max("data_co").alias("lookback_co"),
            F.max("data_o3").alias("lookback_o3"),
        )
    )
    return with_scores(sensor_stats.filter("reported"), scheme, SCORED_MAX_COLUMNS)


def window_labels(hour: Column) -> dict[str, Column]:
    """Return a scored hour's three window timestamps. Despite its name, ``measure_window_end`` is the hour's start."""
    return {
        "measure_window_start_1hr": hour - HOUR,
        "measure_window_start_8hr": hour - 8 * HOUR,
        "measure_window_end": hour,
    }


def as_score_rows(scored: DataFrame, *leading_cols: str) -> DataFrame:
    """Convert scored hours to the scores table schema, preceded by any ``leading_cols``.

    Readings without a sensor ID cannot be scored: their row is kept, with null values and an AQI of 0.
    """
    has_sensor_id = F.isnotnull("sensor_id")
    columns = {
        **window_labels(_masked_column("hour_start", has_sensor_id)),
        **{
            name: _masked_column(name, has_sensor_id).cast("float")
            for name in SCORE_COLUMNS.values()
        },
        **{
            f"{name}_avg": _masked_column(f"{name}_avg", has_sensor_id)
            for name in WEATHER_COLUMNS
        },
        "general_aqi": F.zeroifnull(_masked_column("general_aqi", has_sensor_id)),
    }
    return (
        scored.withColumns(columns)
        .withColumn("entry_uid", score_hash())
        .select(*leading_cols, *SCORES_SCHEMA)
    )
