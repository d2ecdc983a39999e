"""Estimate each station's constant NO2 bias relative to its district's time-varying level.

Levels and biases minimise ``sum((y - level - bias)**2) + sum(bias**2)``. Each level is the mean of
``y - bias`` over the stations reporting in that hour, which reduces to one linear system per district::

    (hours + 1) * bias - sum over the station's hours of the hour's mean bias
        = sum over the station's hours of (y - the hour's mean y)

The matrix is diagonally dominant by exactly 1, so the largest absolute residual bounds the error of every
bias. The conjugate gradient solver iterates until that residual is within tolerance. It runs in a single
task for districts within the row limit, and as distributed joins and aggregations for larger ones.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.columns import alias_columns
from airgauge.operators.groups import GroupOperations, apply_by_group_size
from airgauge.operators.readings import hourly_means, station_districts
from airgauge.operators.skew import lookup_join
from airgauge.session import MAX_GROUP_ROWS
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

TOLERANCE_PPB = 0.002

# Multiplier for the group row limit: the single-task solver needs no sort, so it can handle more rows.
_GROUP_ROWS_FACTOR = 5

_BIASES_SCHEMA = "sensor_id string, district string, hours bigint, bias double"
_STATION_KEYS = ["sensor_id", "district"]


def _solve_in_task(observed: pd.DataFrame) -> pd.DataFrame:
    station_idx, sensor_ids = pd.factorize(observed["sensor_id"])
    hour_idx, _ = pd.factorize(observed["hour_start"])
    hours_per_station = np.bincount(station_idx)
    stations_per_hour = np.bincount(hour_idx)

    def sum_deviations(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            station_idx,
            values - (np.bincount(hour_idx, values) / stations_per_hour)[hour_idx],
        )

    bias = np.zeros(len(sensor_ids))
    direction = 0.0
    prev_norm_sq = 1.0
    residual = sum_deviations(observed["y"].to_numpy())
    while np.abs(residual).max() > TOLERANCE_PPB:
        norm_sq = residual @ (residual / (hours_per_station + 1))
        direction = (
            residual / (hours_per_station + 1) + norm_sq / prev_norm_sq * direction
        )
        matvec = direction + sum_deviations(direction[station_idx])
        step = norm_sq / (direction @ matvec)
        prev_norm_sq = norm_sq
        bias = bias + step * direction
        residual = residual - step * matvec
    return pd.DataFrame(
        {
            "sensor_id": sensor_ids,
            "district": observed["district"].iat[0],
            "hours": hours_per_station,
            "bias": bias,
        }
    )


def _with_totals(df: DataFrame, keys: list[str], **aggs: Column) -> DataFrame:
    return lookup_join(
        df, materialize(df.groupBy(*keys).agg(*alias_columns(aggs))), keys
    )


def _sum_station_excess(observed: DataFrame, value_col: str) -> DataFrame:
    """Count each station's ``hours`` and sum the deviations of ``value_col`` from the hourly district mean."""
    by_station = _with_totals(
        observed, ["district", "hour_start"], mean=F.avg(value_col)
    ).groupBy(*_STATION_KEYS)
    return by_station.agg(
        F.count("*").alias("hours"),
        F.sum(F.col(value_col) - F.col("mean")).alias("excess"),
    )


def _solve_distributed(observed: DataFrame) -> DataFrame:
    """Solve for the biases with a distributed conjugate gradient method.

    Search directions are mean-centred per district, like the solution, which removes the slowest-converging
    error component.
    """
    bias, residual, direction, matvec, step = map(
        F.col, ("bias", "residual", "direction", "effect", "step")
    )
    preconditioned = residual / (F.col("hours") + 1)
    initial_values = dict.fromkeys(("bias", "direction", "previous_size"), F.lit(0.0))
    state = materialize(
        _sum_station_excess(observed, "y")
        .withColumnRenamed("excess", "residual")
        .withColumns(initial_values)
    )
    while not state.where(F.abs(residual) > TOLERANCE_PPB).isEmpty():
        with_direction = _with_totals(
            state,
            ["district"],
            size=F.sum(residual * preconditioned),
            centre=F.avg(preconditioned),
        ).withColumn(
            "direction",
            preconditioned
            - F.col("centre")
            + F.zeroifnull(F.try_divide("size", "previous_size")) * direction,
        )
        deviations = _sum_station_excess(
            observed.join(with_direction.select("sensor_id", direction), "sensor_id"),
            "direction",
        ).drop("hours")
        with_matvec = materialize(
            with_direction.join(deviations, _STATION_KEYS).withColumn(
                "effect", direction + F.col("excess")
            )
        )
        optimal_step = F.zeroifnull(
            F.try_divide(F.max("size"), F.sum(direction * matvec))
        )
        state = _with_totals(with_matvec, ["district"], step=optimal_step).select(
            *_STATION_KEYS,
            "hours",
            direction,
            F.col("size").alias("previous_size"),
            (bias + step * direction).alias("bias"),
            (residual - step * matvec).alias("residual"),
        )
    return state.select(*_STATION_KEYS, "hours", "bias")


def _solve(observed: DataFrame, districts: GroupOperations) -> DataFrame:
    if districts.are_split:
        return _solve_distributed(observed)
    return observed.groupBy("district").applyInPandas(_solve_in_task, _BIASES_SCHEMA)


def fit_biases(observed: DataFrame) -> DataFrame:
    """Fit each station's ``bias``, given one ``y`` per ``district``, ``sensor_id`` and ``hour_start``."""
    max_rows = _GROUP_ROWS_FACTOR * MAX_GROUP_ROWS.of(observed.sparkSession)
    return apply_by_group_size(materialize(observed), ["district"], _solve, max_rows)


def station_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's constant NO2 bias, accounting for stations reporting in different hours."""
    dataset = Dataset(spark, data_dir)
    hourly_no2 = hourly_means(
        dataset.readings, dataset.limits, ["NO2"]
    ).withColumnRenamed("data_no2", "y")
    return fit_biases(
        hourly_no2.dropna().join(station_districts(dataset.stations), "sensor_id")
    )
