"""Accuracy of the low-cost sensors against co-located reference analyzers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.columns import correlation
from airgauge.functions.measures import POLLUTANTS, MeasurementLimits
from airgauge.operators.readings import analyzer_levels, hourly_means, unpivot_measures
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize


def compute_analyzer_agreement(
    readings: DataFrame,
    analyzer_hours: DataFrame,
    limits: MeasurementLimits,
    min_hours: int,
) -> DataFrame:
    """Compute error metrics and a linear fit of hourly sensor means against the analyzer, per station and pollutant.

    A well-calibrated sensor has a ``gain`` near 1 and a ``zero_offset`` near 0. Both are null if the analyzer's
    level is constant. Stations without an analyzer are filtered out before aggregation.
    """
    colocated_ids = materialize(analyzer_hours.select("sensor_id").distinct())
    sensor_means = hourly_means(
        lookup_join(readings, colocated_ids, ["sensor_id"]), limits, POLLUTANTS
    )
    error = F.col("value") - F.col("true_level")
    return (
        unpivot_measures(
            sensor_means, ["sensor_id", "hour_start"], POLLUTANTS, "pollutant"
        )
        .join(
            analyzer_levels(analyzer_hours, POLLUTANTS),
            ["sensor_id", "hour_start", "pollutant"],
        )
        .groupBy("sensor_id", "pollutant")
        .agg(
            F.count("*").alias("hours"),
            F.avg(error).alias("mean_error"),
            F.sqrt(F.avg(error**2)).alias("rmse"),
            F.regr_slope("value", "true_level").alias("gain"),
            F.regr_intercept("value", "true_level").alias("zero_offset"),
            correlation("value", "true_level").alias("correlation"),
        )
        .filter(F.col("hours") >= min_hours)
    )


def analyzer_agreement(
    spark: SparkSession, data_dir: str, min_hours: int = 24
) -> DataFrame:
    """Measure each sensor's error, gain and offset against its co-located analyzer for all four pollutants."""
    dataset = Dataset(spark, data_dir)
    return compute_analyzer_agreement(
        dataset.readings, dataset.analyzer_hours, dataset.limits, min_hours
    )
