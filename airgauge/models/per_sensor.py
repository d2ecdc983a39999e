"""Per-sensor statistical models, solved in closed form from moments that Spark aggregates in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.columns import alias_columns, sum_columns
from airgauge.functions.measures import POLLUTANTS, MeasurementLimits
from airgauge.operators.groups import distinct_by_group
from airgauge.operators.readings import (
    READING_KEYS,
    select_valid_values,
    with_hashed_uid,
)
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

COLLINEARITY_THRESHOLD = 0.999999
COVARIANCE_RIDGE = 1e-9

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

_POLLUTANT_COLUMNS = list(POLLUTANTS.values())


def fit_ozone_response(
    readings: DataFrame, limits: MeasurementLimits, min_readings: int = 30
) -> DataFrame:
    """Regress O3 on temperature and humidity per sensor (OLS); coefficients are null for collinear predictors."""
    t, h, o = "temp", "humidity", "data_o3"
    tt, hh, oo, th, ot, oh = (
        F.covar_pop(a, b) for a, b in ((t, t), (h, h), (o, o), (t, h), (o, t), (o, h))
    )
    determinant = F.when(
        (tt > 0) & (hh > 0) & (th * th <= COLLINEARITY_THRESHOLD * tt * hh),
        tt * hh - th * th,
    )
    temp_slope = (ot * hh - oh * th) / determinant
    humidity_slope = (oh * tt - ot * th) / determinant
    fit_aggs = {
        "readings": F.count("*"),
        "intercept": F.avg(o) - temp_slope * F.avg(t) - humidity_slope * F.avg(h),
        "temp_slope": temp_slope,
        "humidity_slope": humidity_slope,
        # Rounding can make the residual variance of a perfect fit slightly negative.
        "rmse": F.sqrt(F.abs(oo - temp_slope * ot - humidity_slope * oh)),
    }
    complete_readings = select_valid_values(
        readings, limits, ["O3", "temperature", "humidity"]
    ).dropna()
    deduplicated = distinct_by_group(with_hashed_uid(complete_readings), ["sensor_id"])
    return (
        deduplicated.groupBy("sensor_id")
        .agg(*alias_columns(fit_aggs))
        .filter(F.col("readings") >= min_readings)
    )


def _fit_covariance_models(readings: DataFrame, min_readings: int) -> DataFrame:
    """Compute each sensor's pollutant means (``mean_i``) and their covariance's Cholesky factor (``factor_i_j``)."""
    dim = len(_POLLUTANT_COLUMNS)
    means = {f"mean_{i}": F.avg(name) for i, name in enumerate(_POLLUTANT_COLUMNS)}
    covariances = {
        f"factor_{i}_{j}": F.covar_samp(_POLLUTANT_COLUMNS[i], _POLLUTANT_COLUMNS[j])
        for i in range(dim)
        for j in range(i + 1)
    }
    models = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"), *alias_columns(means | covariances)
    )
    for j in range(dim):
        residual_cov = {
            i: F.col(f"factor_{i}_{j}")
            - sum(F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}") for k in range(j))
            for i in range(j, dim)
        }
        pivot = F.sqrt(F.greatest(residual_cov[j], F.lit(0)) + COVARIANCE_RIDGE)
        models = models.withColumns(
            {
                f"factor_{i}_{j}": pivot if i == j else residual_cov[i] / pivot
                for i in residual_cov
            }
        )
    return models.filter(F.col("readings") >= min_readings)


def compute_anomaly_scores(
    readings: DataFrame, limits: MeasurementLimits, min_readings: int = 50
) -> DataFrame:
    """Compute each complete reading's squared Mahalanobis distance from its sensor's mean pollutant vector.

    The covariance matrix is factored once per sensor, so each distance is a sum of four squares and is
    guaranteed to be non-negative.
    """
    complete_readings = materialize(
        distinct_by_group(
            select_valid_values(readings, limits, POLLUTANTS).dropna(), ["sensor_id"]
        )
    )
    joined = lookup_join(
        complete_readings,
        materialize(_fit_covariance_models(complete_readings, min_readings)),
        ["sensor_id"],
    )
    for i, name in enumerate(_POLLUTANT_COLUMNS):
        conditional_mean = F.col(f"mean_{i}") + sum(
            F.col(f"factor_{i}_{k}") * F.col(f"surprise_{k}") for k in range(i)
        )
        joined = joined.withColumn(
            f"surprise_{i}", (F.col(name) - conditional_mean) / F.col(f"factor_{i}_{i}")
        )
    score = sum_columns(
        F.col(f"surprise_{i}") ** 2 for i in range(len(_POLLUTANT_COLUMNS))
    )
    scored = joined.select(*READING_KEYS, score.alias("anomaly_score"))
    return scored.withColumn("anomalous", F.col("anomaly_score") > ANOMALY_THRESHOLD)


def weather_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's ozone response to temperature and humidity."""
    dataset = Dataset(spark, data_dir)
    return fit_ozone_response(dataset.readings, dataset.limits)


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sensor's pollutant distribution and compute anomaly scores for its readings."""
    dataset = Dataset(spark, data_dir)
    return compute_anomaly_scores(dataset.readings, dataset.limits)
