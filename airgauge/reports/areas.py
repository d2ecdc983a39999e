"""Reports that compare the stations of a district or region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.aqi import UNHEALTHY_AQI_THRESHOLD
from airgauge.operators.readings import top_n_per_key
from airgauge.operators.scoring import compute_hourly_aqi
from airgauge.reports.sensors import aggregate_sensor_days
from airgauge.sources.dataset import Dataset


def rank_worst_stations(
    hourly: DataFrame, stations: DataFrame, places: int
) -> DataFrame:
    """Return the top ``places`` registered stations by unhealthy hours for each region and date."""
    daily = (
        aggregate_sensor_days(hourly)
        .filter(F.col("bad_hours") > 0)
        .join(stations.select("sensor_id", "region"), "sensor_id")
    )
    ranked = top_n_per_key(
        daily,
        ["region", "reading_date"],
        [F.desc("bad_hours"), F.desc("max_aqi"), "sensor_id"],
        places,
    )
    return ranked.select(
        "region", "reading_date", "place", "sensor_id", "bad_hours", "max_aqi"
    )


def summarize_areas(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute hourly sensor counts, median AQI and worst sensor at district, region and network level.

    Sensors are pre-aggregated into counts per AQI value, so the exact median needs only that histogram,
    even at network level.
    """
    area_level = F.when(F.grouping("region") == 1, "network").when(
        F.grouping("district") == 1, "region"
    )
    histogram_keys = ["hour_start", "aqi", "region", "district"]
    histogram = (
        hourly.join(
            stations.select("sensor_id", "region", "district"), "sensor_id", "left"
        )
        .groupingSets(
            [histogram_keys, histogram_keys[:3], histogram_keys[:2]], *histogram_keys
        )
        .agg(
            area_level.otherwise("district").alias("area_level"),
            F.count("*").alias("sensors"),
            F.min("sensor_id").alias("first_sensor"),
        )
    )
    area_keys = ["hour_start", "area_level", "region", "district"]
    area_window = Window.partitionBy(*area_keys)
    sensor_count = F.col("sensors")
    aqi = F.col("aqi")
    reaches_median = 2 * F.sum(sensor_count).over(area_window.orderBy(aqi)) >= F.sum(
        sensor_count
    ).over(area_window)
    return (
        histogram.withColumn("upper_half", F.when(reaches_median, aqi))
        .groupBy(*area_keys)
        .agg(
            F.sum(sensor_count).alias("sensors"),
            F.sum(
                F.when(aqi > UNHEALTHY_AQI_THRESHOLD, sensor_count).otherwise(0)
            ).alias("sensors_over_100"),
            F.min("upper_half").alias("median_aqi"),
            F.max(aqi).alias("max_aqi"),
            F.max_by("first_sensor", aqi).alias("worst_sensor"),
        )
    )


def worst_stations_daily(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the ten stations with the most unhealthy hours in each region on each day."""
    dataset = Dataset(spark, data_dir)
    return rank_worst_stations(
        compute_hourly_aqi(dataset.readings, dataset.scheme()), dataset.stations, places
    )


def area_aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly AQI of every district, every region and the whole network."""
    dataset = Dataset(spark, data_dir)
    return summarize_areas(
        compute_hourly_aqi(dataset.readings, dataset.scheme()), dataset.stations
    )
