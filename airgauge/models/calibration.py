"""Calibration of low-cost NO2 sensors against co-located reference analyzers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.clock import HOUR, wall_time
from airgauge.functions.measures import MeasurementLimits
from airgauge.models.linear import fit_regression
from airgauge.operators.readings import (
    analyzer_levels,
    group_by_sensor_hour,
    select_valid_values,
)
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

HOLDOUT_HOURS = 24

# Shrink each device model's offset and gain toward 0, like zero-residual pseudo-observations of this total weight.
_PRIOR_WEIGHT = 1.0
_TYPICAL_LEVEL_PPB = 20.0

_IRLS_ITERATIONS = 3
_SMALL_ERROR_PPB = 3.0
_COVARIATES = ("temp", "humidity", "data_o3")


def _aggregate_sensor_hours(
    readings: DataFrame, limits: MeasurementLimits
) -> DataFrame:
    """Compute hourly means and an NO2 ``level`` that excludes the maximum if it exceeds twice the mean of the rest."""
    mean_no2 = F.avg("data_no2")
    max_no2 = F.max("data_no2")
    trimmed_mean = F.try_divide(F.sum("data_no2") - max_no2, F.count("data_no2") - 1)
    level = F.when(max_no2 > 2 * trimmed_mean, trimmed_mean).otherwise(mean_no2)
    imputed_covariates = {
        name: F.coalesce(name, F.avg(name).over(Window.partitionBy("sensor_id")))
        for name in _COVARIATES
    }
    return (
        group_by_sensor_hour(select_valid_values(readings, limits))
        .agg(
            mean_no2.alias("raw_no2"),
            level.alias("level"),
            *(F.avg(name).alias(name) for name in _COVARIATES)
        )
        .filter(F.isnotnull("raw_no2"))
        .withColumns(imputed_covariates)
    )


def _fit_hardware_corrections(train_df: DataFrame, residual: Column) -> DataFrame:
    """Fit an ``offset`` and ``gain`` to the residual for each device model by weighted least squares."""
    weight, level = F.col("weight"), F.col("level")
    sum_w = F.sum(weight) + _PRIOR_WEIGHT
    sum_wx = F.sum(weight * level)
    sum_wxx = F.sum(weight * level**2) + _PRIOR_WEIGHT * _TYPICAL_LEVEL_PPB**2
    sum_wy = F.sum(weight * residual)
    sum_wxy = F.sum(weight * level * residual)
    gain = (sum_w * sum_wxy - sum_wx * sum_wy) / (sum_w * sum_wxx - sum_wx**2)
    by_device_model = train_df.dropna(subset="device_model").groupBy("device_model")
    return materialize(
        by_device_model.agg(
            ((sum_wy - gain * sum_wx) / sum_w).alias("offset"), gain.alias("gain")
        )
    )


def _with_hardware_correction(
    hourly_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Add the device model's correction as ``hardware``, defaulting to 0 for models without labels."""
    joined_df = lookup_join(hourly_df, corrections_df, ["device_model"], "left")
    return joined_df.withColumn(
        "hardware", F.zeroifnull(F.col("offset") + F.col("gain") * F.col("level"))
    )


def calibrate(
    readings: DataFrame,
    analyzer_hours: DataFrame,
    stations: DataFrame,
    limits: MeasurementLimits,
    latest_hour: datetime | None,
) -> DataFrame:
    """Return calibrated NO2 per sensor-hour, holding out labels from the day up to ``latest_hour`` for testing.

    The correction is linear in the level, weather and ozone, plus an offset and a gain per device model. The two
    parts are fitted alternately by iteratively reweighted least squares (IRLS). Each hour is downweighted by its
    error under the previous fit, which limits the influence of remaining spikes and bad labels.
    """
    labels_df = (
        analyzer_levels(analyzer_hours, ["NO2"])
        .drop("pollutant")
        .withColumnRenamed("true_level", "label_no2")
    )
    hourly_df = materialize(
        _aggregate_sensor_hours(readings, limits)
        .join(stations.select("sensor_id", "device_model"), "sensor_id", "left")
        .join(labels_df, ["sensor_id", "hour_start"], "left")
        .withColumn(
            "held_out",
            F.col("hour_start") > wall_time(latest_hour) - HOLDOUT_HOURS * HOUR,
        )
    )
    train_df = hourly_df.filter(F.isnotnull("label_no2") & ~F.col("held_out"))
    features = ["level", *map(F.zeroifnull, _COVARIATES), *map(F.isnull, _COVARIATES)]
    target = F.col("label_no2") - F.col("level")
    hardware_correction = F.col("hardware")
    global_correction = F.lit(0.0)
    fitted_df = train_df.withColumn("hardware", F.lit(0.0))
    for _ in range(_IRLS_ITERATIONS):
        error = F.abs(target - global_correction - hardware_correction)
        weighted_df = fitted_df.withColumn(
            "weight", 1 / F.greatest(error, F.lit(_SMALL_ERROR_PPB))
        )
        global_correction = fit_regression(
            weighted_df, features, target - hardware_correction, F.col("weight")
        ).value()
        corrections_df = _fit_hardware_corrections(
            weighted_df, target - global_correction
        )
        fitted_df = _with_hardware_correction(train_df, corrections_df)
    calibrated = limits.clip(
        "NO2", F.col("level") + global_correction + hardware_correction
    ).alias("calibrated_no2")
    return _with_hardware_correction(hourly_df, corrections_df).select(
        "sensor_id", "hour_start", "raw_no2", "label_no2", "held_out", calibrated
    )


def no2_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weather, ozone and hardware corrections for NO2 against the analyzers and apply them to all sensors."""
    dataset = Dataset(spark, data_dir)
    return calibrate(
        dataset.readings,
        dataset.analyzer_hours,
        dataset.stations,
        dataset.limits,
        dataset.current_hour(),
    )
