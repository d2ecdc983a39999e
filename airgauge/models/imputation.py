"""CO imputation from a reading's other channels and the same sensor's neighbouring readings.

A gateway interleaves readings from many probes, so the nearest reading in time may not have sampled the same
air. Neighbours are therefore weighted by similarity in the other pollutants. A regression on the remaining
differences then corrects their weighted mean CO. All levels are natural logarithms.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.columns import array_sum, clip, sum_columns
from airgauge.functions.measures import POLLUTANTS, MeasurementLimits
from airgauge.models.linear import fit_regression
from airgauge.operators.groups import GroupOperations, apply_by_group_size
from airgauge.operators.readings import READING_KEYS, select_valid_values
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

NEIGHBORS_PER_SIDE = 3

_PREDICTOR_COLUMNS = ("data_no2", "data_so2", "data_o3")

# Noise floor: the expected squared distance between two readings of the same air.
_NOISE = 0.02

# Clip differences to this magnitude to limit the effect of spikes on training and prediction.
_MAX_DIFFERENCE = 0.5


def _compare_to_neighbor(neighbor: Column, step: Column) -> Column:
    """Return a struct of the neighbour's weight, its CO and the predictor differences (reading minus neighbour)."""
    differences = [
        F.zeroifnull(F.col("levels")[name] - neighbor[name]).alias(name)
        for name in _PREDICTOR_COLUMNS
    ]
    squared_distance = _NOISE + sum_columns(difference**2 for difference in differences)
    weight = 1 / (squared_distance**2 * F.abs(step))
    return F.struct(
        weight.alias("weight"), neighbor["data_co"].alias("data_co"), *differences
    )


def _weighted_mean(field: str) -> Column:
    weighted_sum = F.aggregate(
        "neighbors",
        F.lit(0.0),
        lambda acc, neighbor: acc + neighbor.weight * neighbor[field],
    )
    return F.try_divide(weighted_sum, "weights")


def _with_neighbor_features(readings: DataFrame, sensors: GroupOperations) -> DataFrame:
    """Deduplicate readings and add the neighbours' weighted mean log CO (``co_around``) and predictor differences.

    Readings at either end of a series have neighbours on one side only.
    """
    chunk_window = Window.partitionBy("sensor_id", "chunk").orderBy(
        "date_time", "entry_uid"
    )
    steps = [
        step for step in range(-NEIGHBORS_PER_SIDE, NEIGHBORS_PER_SIDE + 1) if step
    ]
    weighted_neighbors = F.zip_with("neighbors", F.lit(steps), _compare_to_neighbor)
    differences = (
        _weighted_mean(name).alias(f"{name}_difference") for name in _PREDICTOR_COLUMNS
    )
    return (
        sensors.in_overlapping_chunks(
            sensors.gather(readings).distinct(),
            NEIGHBORS_PER_SIDE,
            "date_time",
            "entry_uid",
        )
        .withColumn(
            "levels",
            F.struct(*(F.log(name).alias(name) for name in POLLUTANTS.values())),
        )
        .withColumn(
            "neighbors",
            F.array(*(F.lead("levels", step).over(chunk_window) for step in steps)),
        )
        .filter("own")
        .withColumn(
            "neighbors",
            F.filter(weighted_neighbors, lambda neighbor: neighbor.data_co.isNotNull()),
        )
        .withColumn("weights", array_sum("neighbors.weight"))
        .select(
            *READING_KEYS,
            "data_co",
            "data_no2",
            _weighted_mean("data_co").alias("co_around"),
            *differences,
        )
    )


def _fit_co_estimator(train_df: DataFrame) -> Column:
    """Regress CO's deviation from its neighbours on the predictor differences and return the CO estimate.

    Without neighbouring CO values, fall back to scaled NO2, then to the geometric mean of CO.
    """
    neighbor_log_co = F.col("co_around")
    bounds = (-_MAX_DIFFERENCE, _MAX_DIFFERENCE)
    features = [clip(f"{name}_difference", *bounds) for name in _PREDICTOR_COLUMNS]
    delta_model = fit_regression(
        train_df.filter(neighbor_log_co.isNotNull()),
        features,
        clip(F.log("data_co") - neighbor_log_co, *bounds),
    )
    geometric_means = (
        F.exp(F.avg(F.log(column)))
        for column in (F.try_divide("data_co", "data_no2"), "data_co")
    )
    co_no2_ratio, mean_co = train_df.agg(*geometric_means).first()
    return F.coalesce(
        F.exp(neighbor_log_co + delta_model.value()),
        F.col("data_no2") * co_no2_ratio,
        F.lit(mean_co),
    )


def impute_co(readings: DataFrame, limits: MeasurementLimits) -> DataFrame:
    """Return the observed, estimated and filled CO for each distinct reading.

    Sensors are split into two folds, each predicted by a model trained on the other. A reading's own CO therefore
    cannot leak into its estimate, and the error on observed readings is out-of-sample.
    """
    features_df = materialize(
        apply_by_group_size(
            select_valid_values(readings, limits, POLLUTANTS),
            ["sensor_id"],
            _with_neighbor_features,
        )
    )
    labeled_df = features_df.filter(F.isnotnull("data_co"))
    in_first_fold = F.xxhash64("sensor_id") < 0
    first_fold_fit = _fit_co_estimator(labeled_df.filter(in_first_fold))
    second_fold_fit = _fit_co_estimator(labeled_df.filter(~in_first_fold))
    estimate = limits.clip(
        "CO", F.when(in_first_fold, second_fold_fit).otherwise(first_fold_fit)
    )
    estimates_df = features_df.select(
        *READING_KEYS,
        F.col("data_co").alias("observed_co"),
        estimate.alias("estimated_co"),
    )
    return estimates_df.withColumn(
        "filled_co", F.coalesce("observed_co", "estimated_co")
    )


def channel_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CO for every reading and impute values that are invalid or were stored as 0 during ingestion."""
    dataset = Dataset(spark, data_dir)
    return impute_co(dataset.readings, dataset.limits)
