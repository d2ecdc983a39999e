"""Shared transformations for cleaning and reshaping stored readings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from airgauge.functions.clock import to_date
from airgauge.functions.columns import ColumnOrName, stack_columns
from airgauge.functions.measures import MEASURES, MeasurementLimits

READING_KEYS = ("sensor_id", "entry_uid", "date_time")


def drop_null_sensor_ids(readings: DataFrame) -> DataFrame:
    """Drop rows with a null ``sensor_id``."""
    return readings.filter(F.isnotnull("sensor_id"))


def station_districts(stations: DataFrame) -> DataFrame:
    """Return ``sensor_id`` and ``district`` for stations with a non-null district."""
    return stations.filter(F.isnotnull("district")).select("sensor_id", "district")


def analyzer_levels(analyzer_hours: DataFrame, pollutants: Iterable[str]) -> DataFrame:
    """Average the distinct analyzer values flagged "ok" into a ``true_level`` per station, hour and ``pollutant``."""
    keys = ["sensor_id", "hour_start"]
    valid_hours = analyzer_hours.filter(F.col("quality_flag") == "ok")
    unpivoted = valid_hours.select(
        *keys,
        stack_columns(
            {name: f"ref_{name.lower()}" for name in pollutants}, "pollutant"
        ),
    )
    return (
        unpivoted.dropna()
        .distinct()
        .groupBy(*keys, "pollutant")
        .agg(F.avg("value").alias("true_level"))
    )


def select_valid_values(
    readings: DataFrame, limits: MeasurementLimits, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Select the keys and given measures of readings with a sensor ID, replacing invalid values with null."""
    return drop_null_sensor_ids(readings).select(
        *READING_KEYS, *(limits.valid(name).alias(MEASURES[name]) for name in measures)
    )


def with_hashed_uid(readings: DataFrame) -> DataFrame:
    """Replace ``entry_uid`` with its 64-bit hash, which more than halves the shuffle size when deduplicating replays.

    The hash only needs to distinguish rows with the same sensor, timestamp and values.
    """
    return readings.withColumn("entry_uid", F.xxhash64("entry_uid"))


def unpivot_measures(
    df: DataFrame, id_cols: Iterable[str], measures: Iterable[str], label_col: str
) -> DataFrame:
    """Unpivot measure columns into ``label_col`` and ``value``, dropping null values."""
    return df.select(
        *id_cols, stack_columns({name: MEASURES[name] for name in measures}, label_col)
    ).filter(F.isnotnull("value"))


def group_by_sensor_hour(readings: DataFrame, *extra_keys: ColumnOrName) -> GroupedData:
    """Group readings by ``sensor_id`` and ``hour_start``.

    Spark partially aggregates each input split before the shuffle, and even a high-volume sensor reduces to
    one row per hour. The size of a window over a sensor's hours is therefore bounded by the time span.
    """
    # A tumbling window needs only integer arithmetic, so it is twice as fast as truncating every timestamp.
    hour_start = F.window("date_time", "1 hour")["start"]
    return readings.withColumn("hour_start", hour_start).groupBy(
        "sensor_id", "hour_start", *extra_keys
    )


def group_by_sensor_day(df: DataFrame, time_col: str) -> GroupedData:
    """Group rows by ``sensor_id`` and the ``reading_date`` derived from ``time_col``."""
    return df.groupBy("sensor_id", to_date(time_col).alias("reading_date"))


def count_hours_where(condition: Column) -> Column:
    """Return an aggregate counting the distinct clock hours of one day in which any reading meets ``condition``.

    A bitmask with one bit per hour avoids the second shuffle that a distinct count would need.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("date_time"))
    return F.bit_count(F.bit_or(F.when(condition, hour_bit).otherwise(0)))


def hourly_means(
    readings: DataFrame, limits: MeasurementLimits, measures: Iterable[str]
) -> DataFrame:
    """Average the valid values per sensor and hour, keeping the readings table's column names."""
    means = (F.avg(limits.valid(name)).alias(MEASURES[name]) for name in measures)
    return group_by_sensor_hour(drop_null_sensor_ids(readings)).agg(*means)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``place``.

    Spark applies the limit within each task before the shuffle, so a hot key costs no more than any other.
    This optimisation applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("place") <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key in the given order, keeping all columns."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")
