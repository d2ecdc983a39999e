"""Statistics on measured concentrations, computed from valid values only."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.columns import correlation, stack_columns
from airgauge.functions.measures import MEASURES, POLLUTANTS, MeasurementLimits
from airgauge.operators.groups import (
    GroupOperations,
    apply_by_group_size,
    distinct_by_group,
    nearest_rank,
)
from airgauge.operators.readings import (
    group_by_sensor_day,
    hourly_means,
    count_hours_where,
    unpivot_measures,
    select_valid_values,
    with_hashed_uid,
)
from airgauge.sources.dataset import Dataset

# The concentration at which each pollutant's AQI reaches 100.
COMPLIANCE_LIMITS = {"CO": 9.4, "O3": 0.07, "NO2": 100.0, "SO2": 75.0}

_SATURDAY = 5


def summarize_exceedances(readings: DataFrame, limits: MeasurementLimits) -> DataFrame:
    """Count hours and days over the compliance limit, and find the highest and fourth-highest daily maximum."""

    def build_daily_stats(pollutant: str) -> Column:
        value = F.col(POLLUTANTS[pollutant])
        return F.struct(
            count_hours_where(value.isNotNull()).alias("hours"),
            count_hours_where(value > COMPLIANCE_LIMITS[pollutant]).alias("hours_over"),
            F.max(value).alias("peak"),
        )

    sorted_peaks = F.sort_array(F.collect_list("value.peak"), asc=False)
    return (
        group_by_sensor_day(
            select_valid_values(readings, limits, POLLUTANTS), "date_time"
        )
        .agg(*(build_daily_stats(name).alias(name) for name in POLLUTANTS))
        .select(
            "sensor_id", stack_columns({name: name for name in POLLUTANTS}, "pollutant")
        )
        .filter(F.col("value.hours") > 0)
        .groupBy("sensor_id", "pollutant")
        .agg(
            F.sum("value.hours").alias("hours_measured"),
            F.sum("value.hours_over").alias("hours_over"),
            F.count_if(F.col("value.hours_over") > 0).alias("days_over"),
            F.get(sorted_peaks, 0).alias("highest"),
            F.get(sorted_peaks, 3).alias("fourth_highest"),
        )
    )


def summarize_daily_cycle(
    readings: DataFrame, stations: DataFrame, limits: MeasurementLimits
) -> DataFrame:
    """Aggregate concentrations by site type, weekend flag and hour of day, weighting sensor-hours equally."""
    site_types = stations.select("sensor_id", "site_type")
    hourly = hourly_means(readings, limits, POLLUTANTS).join(
        site_types, "sensor_id", "left"
    )
    is_weekend = F.weekday("hour_start") >= _SATURDAY
    return (
        unpivot_measures(hourly, ["site_type", "hour_start"], POLLUTANTS, "pollutant")
        .groupBy(
            "site_type",
            is_weekend.alias("weekend"),
            F.hour("hour_start").alias("hour_of_day"),
            "pollutant",
        )
        .agg(
            F.count("*").alias("sensor_hours"),
            F.avg("value").alias("mean_level"),
            F.max("value").alias("max_level"),
        )
    )


def compute_exact_percentiles(
    readings: DataFrame,
    limits: MeasurementLimits,
    percents: Sequence[int] = (50, 90, 98),
) -> DataFrame:
    """Compute exact nearest-rank percentiles per sensor and pollutant, regardless of group size."""
    ranks = {f"p{percent}": nearest_rank(percent) for percent in percents}

    def compute_order_stats(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.order_statistics(
            group_ops.gather(df).distinct(), list(POLLUTANTS.values()), **ranks
        )

    stats = apply_by_group_size(
        with_hashed_uid(select_valid_values(readings, limits, POLLUTANTS)),
        ["sensor_id"],
        compute_order_stats,
    )
    return (
        unpivot_measures(stats, ["sensor_id"], POLLUTANTS, "pollutant")
        .select("sensor_id", "pollutant", "value.*")
        .withColumnRenamed("total", "readings")
    )


def compute_correlations(
    readings: DataFrame, limits: MeasurementLimits, min_readings: int = 3
) -> DataFrame:
    """Correlate all fifteen pairs of measures per sensor, using the readings where both values are present."""
    pairs = list(combinations(MEASURES, 2))
    stack_args = (
        column
        for i, (a, b) in enumerate(pairs)
        for column in (F.lit(i), MEASURES[a], MEASURES[b])
    )
    measure_a, measure_b = (F.lit(list(names))[F.col("pair")] for names in zip(*pairs))
    return (
        distinct_by_group(
            with_hashed_uid(select_valid_values(readings, limits)), ["sensor_id"]
        )
        .select(
            "sensor_id", F.stack(F.lit(len(pairs)), *stack_args).alias("pair", "a", "b")
        )
        .dropna()
        .groupBy("sensor_id", "pair")
        .agg(F.count("*").alias("readings"), correlation("a", "b").alias("correlation"))
        .filter(F.col("readings") >= min_readings)
        .select(
            "sensor_id",
            measure_a.alias("measure_a"),
            measure_b.alias("measure_b"),
            "readings",
            "correlation",
        )
    )


def exceedance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each sensor exceeded each pollutant's limit, for compliance reporting."""
    dataset = Dataset(spark, data_dir)
    return summarize_exceedances(dataset.readings, dataset.limits)


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pollutant's typical daily cycle by site type, for weekdays and weekends."""
    dataset = Dataset(spark, data_dir)
    return summarize_daily_cycle(dataset.readings, dataset.stations, dataset.limits)


def pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 50th, 90th and 98th percentiles of every pollutant per sensor."""
    dataset = Dataset(spark, data_dir)
    return compute_exact_percentiles(dataset.readings, dataset.limits)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each sensor's measures with one another, to reveal shared sources and cross-sensitivity."""
    dataset = Dataset(spark, data_dir)
    return compute_correlations(dataset.readings, dataset.limits)
