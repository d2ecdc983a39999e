"""Fault detection for individual sensor channels: stuck values and spikes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.clock import HOUR, to_date
from airgauge.functions.columns import (
    any_of,
    next_non_null,
    previous_non_null,
    stack_columns,
)
from airgauge.functions.measures import MEASURES, POLLUTANTS, MeasurementLimits
from airgauge.operators.groups import GroupOperations, apply_by_group_size
from airgauge.operators.readings import (
    READING_KEYS,
    select_valid_values,
    drop_null_sensor_ids,
)
from airgauge.sources.dataset import Dataset


def _runs_in_chunks(
    chunks: DataFrame, measures: Mapping[str, str], min_readings: int
) -> DataFrame:
    """Find runs of equal values in each chunk of a sensor's series. ``at_edge`` flags a chunk's first and last runs.

    All channels share one sort, and each run is emitted on its last row. Runs shorter than ``min_readings``
    may be omitted unless they touch a chunk boundary.
    """
    chunk_window = Window.partitionBy("sensor_id", "chunk").orderBy(
        "date_time", "entry_uid"
    )
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_neighbor_struct(name: str) -> Column:
        return F.struct(
            F.col(name).alias("value"),
            F.count(name).over(cumulative_window).alias("position"),
            previous_non_null(name, chunk_window).alias("before"),
            next_non_null(name, chunk_window).alias("after"),
        )

    def is_run_boundary(name: str) -> Column:
        """Check whether the value is the first or last in its chunk, or starts or ends a run of two or more."""
        value, prev_value, next_value = (
            F.col(name)[field] for field in ("value", "before", "after")
        )
        return value.isNotNull() & (
            prev_value.isNull()
            | next_value.isNull()
            | ((value == prev_value) != (value == next_value))
        )

    def summarize_run_at_end(name: str) -> Column:
        value, position, prev_value, next_value = (
            F.col(name)[field] for field in ("value", "position", "before", "after")
        )
        is_start, is_end = (
            value.isNotNull() & ~value.eqNullSafe(neighbor)
            for neighbor in (prev_value, next_value)
        )
        first_position = F.max(F.when(is_start, position)).over(cumulative_window)
        run = F.struct(
            value.alias("stuck_value"),
            F.max(F.when(is_start, F.col("date_time")))
            .over(cumulative_window)
            .alias("first_time"),
            F.last(F.when(is_start, F.col("entry_uid")), ignorenulls=True)
            .over(cumulative_window)
            .alias("first_uid"),
            (position - first_position + 1).alias("readings"),
            position.alias("position"),
            next_value.isNull().alias("is_last"),
        )
        return F.when(is_end, run)

    key_columns = ["sensor_id", "chunk", "date_time", "entry_uid"]
    boundary_rows = chunks.withColumns(
        {name: build_neighbor_struct(name) for name in measures.values()}
    )
    if min_readings > 1:
        boundary_rows = boundary_rows.filter(
            any_of(map(is_run_boundary, measures.values()))
        )
    return (
        boundary_rows.withColumns(
            {name: summarize_run_at_end(name) for name in measures.values()}
        )
        .select(*key_columns, stack_columns(measures, "measure"))
        .select(*key_columns, "measure", "value.*")
        .withColumn(
            "at_edge", (F.col("readings") == F.col("position")) | F.col("is_last")
        )
        .withColumnsRenamed({"date_time": "last_time", "entry_uid": "last_uid"})
    )


def find_frozen_runs(
    readings: DataFrame,
    limits: MeasurementLimits,
    measures: Mapping[str, str] = MEASURES,
    min_readings: int = 6,
    min_hours: int = 3,
    sensor_counts: DataFrame | None = None,
) -> DataFrame:
    """Find long runs of identical values per channel. Invalid values and outages neither extend nor break a run.

    A run can span chunks. To merge its segments, each channel's long runs (whose number is bounded by the time
    range) are grouped with the first and last run of every chunk. Pass ``sensor_counts`` so that
    :func:`apply_by_group_size` can skip counting each sensor's readings.
    """
    is_long_run = (F.col("readings") >= min_readings) & (
        F.col("last_time") >= F.col("first_time") + min_hours * HOUR
    )
    channel_window = Window.partitionBy("sensor_id", "measure").orderBy(
        "chunk", "position"
    )
    is_continuation = (F.col("chunk") != F.lag("chunk").over(channel_window)) & (
        F.col("stuck_value") == F.lag("stuck_value").over(channel_window)
    )

    def find_candidate_runs(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        chunks = group_ops.in_chunks(
            group_ops.gather(df).distinct(), "date_time", "entry_uid"
        )
        return _runs_in_chunks(chunks, measures, min_readings).filter(
            F.col("at_edge") | is_long_run
        )

    return (
        apply_by_group_size(
            select_valid_values(readings, limits, measures),
            ["sensor_id"],
            find_candidate_runs,
            counts=sensor_counts,
        )
        .withColumn("is_new", ~is_continuation)
        .withColumn("run", F.count_if("is_new").over(channel_window))
        .groupBy("sensor_id", "measure", "run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.max("stuck_value").alias("stuck_value"),
            F.sum("readings").alias("readings"),
            F.min_by("first_uid", "chunk").alias("first_uid"),
            F.max_by("last_uid", "chunk").alias("last_uid"),
        )
        .filter(is_long_run)
        .drop("run")
    )


def with_sensor_day(readings: DataFrame) -> DataFrame:
    """Drop readings with a null sensor ID and add a ``day`` column."""
    return drop_null_sensor_ids(readings).withColumn("day", to_date("date_time"))


def with_daily_stats(
    readings: DataFrame, min_values: int = 10, day_counts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate readings, drop null sensor IDs and add sensor-day statistics for each pollutant.

    ``<column>_median`` is the daily median, ``<column>_off`` the value's absolute deviation from it, and
    ``<column>_mad`` the median absolute deviation. Nulls and zeros are ignored, but error codes are kept because
    they distort scores the most. Pass ``day_counts`` so that :func:`apply_by_group_size` can skip counting each
    sensor's readings per day.
    """
    columns = POLLUTANTS.values()

    def add_median_and_mad(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        deduplicated = (
            group_ops.gather(df)
            .distinct()
            .withColumns({f"{name}_sent": F.nullifzero(name) for name in columns})
        )
        with_medians = group_ops.with_lower_medians(
            deduplicated,
            {f"{name}_median": f"{name}_sent" for name in columns},
            min_values,
        )
        deviations = {
            f"{name}_off": F.abs(F.col(f"{name}_sent") - F.col(f"{name}_median"))
            for name in columns
        }
        with_deviations = with_medians.withColumns(deviations)
        return group_ops.with_lower_medians(
            with_deviations, {f"{name}_mad": f"{name}_off" for name in columns}
        )

    return apply_by_group_size(
        with_sensor_day(readings),
        ["sensor_id", "day"],
        add_median_and_mad,
        counts=day_counts,
    )


def is_spike(column: str, mad_threshold: float = 10) -> Column:
    """Check whether a value is more than ``mad_threshold`` median absolute deviations from the daily median.

    Requires the columns added by :func:`with_daily_stats`.
    """
    return (F.col(f"{column}_mad") > 0) & (
        F.col(f"{column}_off") > mad_threshold * F.col(f"{column}_mad")
    )


def find_spikes(
    readings: DataFrame, mad_threshold: float = 10, min_values: int = 10
) -> DataFrame:
    """Return one row per reading and pollutant flagged by :func:`is_spike`."""
    columns = POLLUTANTS.values()

    def build_spike_struct(name: str) -> Column:
        fields = {
            "observed": name,
            "day_median": f"{name}_median",
            "day_mad": f"{name}_mad",
        }
        spike_details = F.struct(
            *(F.col(column).alias(field) for field, column in fields.items())
        )
        return F.when(is_spike(name, mad_threshold), spike_details)

    return (
        with_daily_stats(readings.select(*READING_KEYS, *columns), min_values)
        .filter(any_of(is_spike(name, mad_threshold) for name in columns))
        .select(
            *READING_KEYS,
            stack_columns(
                {
                    name: build_spike_struct(column)
                    for name, column in POLLUTANTS.items()
                },
                "pollutant",
            ),
        )
        .filter(F.isnotnull("value"))
        .select(*READING_KEYS, "pollutant", "value.*")
    )


def stuck_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels stuck at one value for at least six readings and three hours."""
    dataset = Dataset(spark, data_dir)
    return find_frozen_runs(dataset.readings, dataset.limits).drop(
        "first_uid", "last_uid"
    )


def spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pollutant values far from the sensor's daily median. A single spike can determine an hour's score."""
    return find_spikes(Dataset(spark, data_dir).readings)
