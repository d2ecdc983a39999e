"""Pairwise comparison of time series from neighbouring stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.clock import HOUR, period_index
from airgauge.functions.columns import correlation
from airgauge.operators.readings import hourly_means
from airgauge.session import shuffle_partitions
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize
from airgauge.spatial.neighborhood import NEIGHBOR_RADIUS_KM, Neighborhood

MIN_SHARED_HOURS = 24


def _day_arrays(hourly: DataFrame) -> DataFrame:
    """Aggregate each sensor and ``day`` into a count of ``hours`` and 24 ``levels``, with nulls for missing hours."""
    by_hour = F.map_from_entries(
        F.collect_list(F.struct(F.hour("hour_start"), "value"))
    )
    daily = hourly.groupBy(
        "sensor_id", period_index("hour_start", 24 * HOUR).alias("day")
    ).agg(by_hour.alias("by_hour"))
    levels = F.transform(
        F.sequence(F.lit(0), F.lit(23)), lambda hour: F.try_element_at("by_hour", hour)
    )
    return daily.select(
        "sensor_id", "day", F.size("by_hour").alias("hours"), levels.alias("levels")
    )


def compare_neighbors(
    hourly: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Compute the correlation and mean absolute difference of ``value`` for neighbour pairs with enough shared hours.

    Hourly values are packed into daily arrays, so each pair shuffles one row per day rather than one per hour.
    Stations with too few hours to qualify are filtered out before pairing.
    """
    daily = materialize(_day_arrays(hourly))
    eligible = (
        daily.groupBy("sensor_id")
        .agg((F.sum("hours") >= MIN_SHARED_HOURS).alias("enough"))
        .filter("enough")
    )
    pairs = Neighborhood(
        stations.join(eligible, "sensor_id", "left_semi"), radius_km
    ).pairs()
    # Pairs are small but expensive to process, so repartition them by the next join key regardless of their size.
    partitioned_pairs = pairs.repartition(
        shuffle_partitions(hourly.sparkSession), "sensor_a"
    )
    return (
        partitioned_pairs.join(
            daily.drop("hours").toDF("sensor_a", "day", "a"), "sensor_a"
        )
        .join(daily.drop("hours").toDF("sensor_b", "day", "b"), ["sensor_b", "day"])
        .select(*pairs.columns, F.inline(F.arrays_zip("a", "b")))
        .dropna(subset=["a", "b"])
        .groupBy(*pairs.columns)
        .agg(
            F.count("*").alias("shared_hours"),
            correlation("a", "b").alias("correlation"),
            F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_difference"),
        )
        .filter(F.col("shared_hours") >= MIN_SHARED_HOURS)
    )


def neighbor_correlation(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Compare hourly NO2 between stations within ``radius_km`` to find redundant or inconsistent stations."""
    dataset = Dataset(spark, data_dir)
    hourly_no2 = hourly_means(
        dataset.readings, dataset.limits, ["NO2"]
    ).withColumnRenamed("data_no2", "value")
    return compare_neighbors(hourly_no2.dropna(), dataset.stations, radius_km)
