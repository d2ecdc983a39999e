"""Reports on each sensor's hourly AQI. They reuse the partitioning by sensor from the scoring step."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.aqi import (
    SCORE_COLUMNS,
    UNHEALTHY_AQI_THRESHOLD,
    AqiScheme,
    range_of,
)
from airgauge.functions.columns import case_when
from airgauge.operators.readings import (
    group_by_sensor_day,
    group_by_sensor_hour,
    drop_null_sensor_ids,
)
from airgauge.operators.scoring import (
    SCORED_MAX_COLUMNS,
    aggregate_hourly_peaks,
    compute_hourly_aqi,
    compute_hourly_scores,
    pollutant_max_aggs,
    hour_range_window,
    find_unhealthy_hours,
    with_hour_no,
    with_lookback,
)
from airgauge.sources.dataset import Dataset

MIN_HOURS_FOR_MEAN = 6


def _earliest_peak() -> Column:
    """Return the earliest hour with the maximum AQI.

    AQI and hour are packed into one numeric key, because ordering by a struct would prevent hash aggregation.
    """
    return F.max_by("hour_start", F.col("aqi") * 2**31 - F.col("hour_no"))


def aggregate_sensor_days(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly AQI by sensor and local date."""
    return group_by_sensor_day(hourly, "hour_start").agg(
        F.count("*").cast("int").alias("hours"),
        F.count_if(F.col("aqi") > UNHEALTHY_AQI_THRESHOLD)
        .cast("int")
        .alias("bad_hours"),
        F.max("aqi").alias("max_aqi"),
        F.avg("aqi").alias("mean_aqi"),
        _earliest_peak().alias("peak_hour"),
    )


def build_daily_report(hourly: DataFrame) -> DataFrame:
    """Add the day-over-day change in peak AQI to :func:`aggregate_sensor_days` (null if the previous day is missing)."""
    window = Window.partitionBy("sensor_id").orderBy("reading_date")
    has_previous_day = F.lag("reading_date").over(window) == F.date_sub(
        "reading_date", 1
    )
    aqi_change = F.col("max_aqi").cast("bigint") - F.lag("max_aqi").over(window)
    return (
        aggregate_sensor_days(hourly)
        .drop("bad_hours")
        .withColumn("aqi_change", F.when(has_previous_day, aqi_change))
    )


def count_hours_by_aqi_range(scored: DataFrame) -> DataFrame:
    """Compute the count and share of each sensor's hours by AQI range and dominant pollutant."""
    dominant_pollutant = case_when(
        (F.zeroifnull(score) == F.col("general_aqi"), name)
        for name, score in SCORE_COLUMNS.items()
    )
    return (
        scored.groupBy(
            "sensor_id",
            range_of("general_aqi").alias("aqi_range"),
            dominant_pollutant.alias("pollutant"),
        )
        .agg(F.count("*").alias("hours"))
        .withColumn(
            "share",
            F.col("hours") / F.sum("hours").over(Window.partitionBy("sensor_id")),
        )
    )


def find_episodes(hourly: DataFrame, min_hours: int) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive unhealthy hours per sensor. An hour without readings ends a run."""
    grouped = find_unhealthy_hours(hourly).groupBy("sensor_id", "spell")
    episodes = grouped.agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.count("*").cast("int").alias("hours"),
        F.max("aqi").alias("peak_aqi"),
        F.avg("aqi").alias("mean_aqi"),
        _earliest_peak().alias("peak_hour"),
    )
    return episodes.filter(F.col("hours") >= min_hours).drop("spell")


def compute_eight_hour_scores(readings: DataFrame, scheme: AqiScheme) -> DataFrame:
    """Compute rolling CO and O3 statistics and scores over each sensor-hour and the seven preceding clock hours."""
    window = hour_range_window(-7, 0)

    def rolling_mean(column: str) -> Column:
        return F.when(
            F.count(column).over(window) >= MIN_HOURS_FOR_MEAN,
            F.avg(column).over(window),
        )

    mean_aggs = (F.avg("data_co").alias("mean_co"), F.avg("data_o3").alias("mean_o3"))
    rolling = with_hour_no(
        group_by_sensor_hour(drop_null_sensor_ids(readings)).agg(
            *pollutant_max_aggs(), *mean_aggs
        )
    ).select(
        "sensor_id",
        "hour_start",
        F.count("*").over(window).cast("int").alias("hours_covered"),
        F.max("max_co").over(window).alias("max_co_8h"),
        F.max("max_o3").over(window).alias("max_o3_8h"),
        rolling_mean("mean_co").alias("mean_co_8h"),
        rolling_mean("mean_o3").alias("mean_o3_8h"),
    )
    return rolling.withColumns(
        {
            "co_aqi": scheme.score("CO", "max_co_8h"),
            "o3_aqi": scheme.score("O3", "max_o3_8h"),
        }
    )


def compare_schemes(
    readings: DataFrame, current: AqiScheme, proposed: AqiScheme
) -> DataFrame:
    """Compare each sensor's hourly AQI under two schemes, in a single pass over the readings."""
    legacy = F.col("legacy")
    revised = F.col("revised")
    return (
        with_lookback(aggregate_hourly_peaks(readings))
        .withColumns(
            {
                "legacy": current.aqi(SCORED_MAX_COLUMNS),
                "revised": proposed.aqi(SCORED_MAX_COLUMNS),
            }
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("hours"),
            F.count_if(revised > legacy).alias("raised"),
            F.count_if(revised < legacy).alias("lowered"),
            F.count_if(legacy > UNHEALTHY_AQI_THRESHOLD).alias("legacy_over_100"),
            F.count_if(revised > UNHEALTHY_AQI_THRESHOLD).alias("revised_over_100"),
            F.max(legacy).alias("legacy_peak"),
            F.max(revised).alias("revised_peak"),
        )
    )


def daily_station_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's daily peak and mean AQI, peak hour and day-over-day change in peak AQI."""
    dataset = Dataset(spark, data_dir)
    return build_daily_report(compute_hourly_aqi(dataset.readings, dataset.scheme()))


def aqi_range_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours that each sensor spent in each AQI range, by dominant pollutant."""
    dataset = Dataset(spark, data_dir)
    return count_hours_by_aqi_range(
        compute_hourly_scores(dataset.readings, dataset.scheme())
    )


def pollution_episodes(
    spark: SparkSession, data_dir: str, min_hours: int = 3
) -> DataFrame:
    """List each sensor's episodes of three or more consecutive unhealthy hours."""
    dataset = Dataset(spark, data_dir)
    return find_episodes(
        compute_hourly_aqi(dataset.readings, dataset.scheme()), min_hours
    )


def eight_hour_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling eight-hour CO and O3 maxima, scores and means; a mean requires six hours with data."""
    dataset = Dataset(spark, data_dir)
    return compute_eight_hour_scores(dataset.readings, dataset.scheme())


def band_revision_impact(
    spark: SparkSession, data_dir: str, proposed: str = "revised"
) -> DataFrame:
    """Score historical readings under both the legacy and revised bands, and compare the results per sensor."""
    dataset = Dataset(spark, data_dir)
    return compare_schemes(dataset.readings, dataset.scheme(), dataset.scheme(proposed))
