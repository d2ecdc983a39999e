"""Fault evidence derived from each sensor channel's history.

Real pollution affects several of a sensor's channels, and often its neighbours too; a fault affects a single channel.
A channel's *anomaly* is its log level relative to the sensor's baseline for that hour of day, minus the district
median. Correlations between channel anomalies are estimated across the whole network, and only the residual left
*unexplained* by the sensor's other channels is attributed to the instrument. Humidity and temperature are
checked only for dropouts and frozen values.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgauge.functions.clock import to_date
from airgauge.functions.columns import alias_columns, stack_columns, sum_columns
from airgauge.functions.measures import MEASURES, POLLUTANTS, MeasurementLimits
from airgauge.operators.groups import apply_by_group_size, nearest_rank
from airgauge.operators.readings import group_by_sensor_hour, drop_null_sensor_ids
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize

MIN_BROKEN_HOURS = 6

# With fewer stations, it is impossible to identify which one is the outlier.
MIN_STATIONS = 3

# Minimum calm hours for a valid daily level, and minimum valid days for a change to be detected.
CALM_HOURS_PER_DAY = 6
MIN_CHANGE_DAYS = 4

# Natural log scale. An hour is calm if the district is below about 1.5 times its baseline; plumes affect
# stations too unevenly to compare them. Local pollution is about twice the expected level, and hourly
# anomalies are clipped at a factor of e.
MAX_CALM_LEVEL = 0.4
MIN_POLLUTED_LEVEL = 0.7
MAX_ANOMALY = 1.0

_CHANNEL_KEYS = ("sensor_id", "measure")


def _aggregate_sensor_hours(
    readings: DataFrame, stations: DataFrame, limits: MeasurementLimits
) -> DataFrame:
    """Compute hourly pollutant log levels relative to baseline. ``<measure>_only`` holds the hour's value if constant."""
    hour_of_day_window = Window.partitionBy("sensor_id", F.hour("hour_start"))
    aggregations = {}
    for name in MEASURES:
        value = limits.valid(name)
        level = F.avg(F.log(value) if name in POLLUTANTS else value)
        aggregations |= {
            name: level,
            f"{name}_only": F.when(F.min(value) == F.max(value), F.min(value)),
        }
    return (
        group_by_sensor_hour(drop_null_sensor_ids(readings))
        .agg(*alias_columns(aggregations))
        .withColumns(
            {
                name: F.col(name) - F.median(name).over(hour_of_day_window)
                for name in POLLUTANTS
            }
        )
        .join(stations.select("sensor_id", "district"), "sensor_id", "left")
    )


def _with_district_medians(hourly_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each column's district-hour median as ``<column>_around``, or 0 if the district has too few stations."""
    district_hour_keys = ["district", "hour_start"]
    middle_ranks = {
        "low": nearest_rank(50),
        "high": lambda count: F.shiftright(count, 1) + 1,
    }

    def median(name: str) -> Column:
        stats = F.col(name)
        return F.when(
            stats["total"] >= MIN_STATIONS, (stats["low"] + stats["high"]) / 2
        ).alias(f"{name}_around")

    with_district_df = hourly_df.dropna(subset="district")
    stats_df = apply_by_group_size(
        with_district_df,
        district_hour_keys,
        lambda df, group_ops: group_ops.order_statistics(df, columns, **middle_ranks),
    )
    medians_df = materialize(
        stats_df.select(*district_hour_keys, *map(median, columns))
    )
    return lookup_join(hourly_df, medians_df, district_hour_keys, "left").fillna(
        0, [f"{name}_around" for name in columns]
    )


def _subtract_district_medians(hourly_df: DataFrame) -> DataFrame:
    """Subtract the district median from each sensor's level. Unlike the mean, it is robust to one drifting sensor."""
    columns = {}
    for name in POLLUTANTS:
        district_median = F.col(f"{name}_around")
        anomaly = F.col(name) - district_median
        columns[name] = F.sign(anomaly) * F.least(F.abs(anomaly), F.lit(MAX_ANOMALY))
        columns[f"{name}_calm"] = district_median <= MAX_CALM_LEVEL
    return _with_district_medians(hourly_df, list(POLLUTANTS)).withColumns(columns)


def _residual_weights(anomalies_df: DataFrame) -> dict[str, list[float]]:
    """Return the weights that give each channel's residual when regressed on the other three."""
    products = (
        F.zeroifnull(F.col(a) * F.col(b)) for a in POLLUTANTS for b in POLLUTANTS
    )
    moments = anomalies_df.agg(
        *(F.zeroifnull(F.avg(product)) for product in products)
    ).first()
    precision = np.linalg.inv(
        np.reshape(moments, (len(POLLUTANTS), -1)) + 1e-6 * np.eye(len(POLLUTANTS))
    )
    return dict(zip(POLLUTANTS, (precision / precision.diagonal()[:, None]).tolist()))


def _hourly_channel_residuals(anomalies_df: DataFrame) -> DataFrame:
    """Return one row per sensor, measure and hour with its anomaly and residual.

    Residuals are re-centred on their district median, since in a small district a drifting sensor may itself be the median.
    """
    weights = _residual_weights(anomalies_df)

    def residual(name: str) -> Column:
        other_terms = (
            weight * F.zeroifnull(other)
            for other, weight in zip(POLLUTANTS, weights[name])
            if other != name
        )
        return sum_columns([name, *other_terms])

    def channel_struct(name: str) -> Column:
        null_double = F.lit(None).cast("double")
        is_pollutant = name in POLLUTANTS
        residual_name = f"{name}_rest"
        return F.struct(
            F.isnotnull(name).alias("works"),
            F.col(f"{name}_only").alias("only_value"),
            (F.col(name) if is_pollutant else null_double).alias("anomaly"),
            (
                F.col(residual_name) - F.col(f"{residual_name}_around")
                if is_pollutant
                else null_double
            ).alias("unexplained"),
            (F.col(f"{name}_calm") if is_pollutant else F.lit(False)).alias("calm"),
        )

    stacked_channels = stack_columns(
        {name: channel_struct(name) for name in MEASURES}, "measure"
    )
    residual_columns = {f"{name}_rest": residual(name) for name in POLLUTANTS}
    residuals_df = _with_district_medians(
        anomalies_df.withColumns(residual_columns), list(residual_columns)
    )
    unpivoted_df = residuals_df.repartition("sensor_id").select(
        "sensor_id", "hour_start", stacked_channels
    )
    return unpivoted_df.select(*_CHANNEL_KEYS, "hour_start", "value.*")


def _with_broken_runs(channel_hours_df: DataFrame) -> DataFrame:
    """Add ``broken``, which is set once a run of dropouts or of one frozen value reaches ``MIN_BROKEN_HOURS``."""
    channel_window = Window.partitionBy(*_CHANNEL_KEYS).orderBy("hour_start")
    has_worked = F.bool_or("works").over(channel_window)
    symptom = F.when(~F.col("works") & has_worked, "dropout").when(
        F.isnotnull("only_value"), "frozen"
    )
    continues_run = (F.col("symptom") == F.lag("symptom").over(channel_window)) & (
        F.col("only_value").eqNullSafe(F.lag("only_value").over(channel_window))
    )

    def value_at_run_start(name: str) -> Column:
        return F.max(F.when(continues_run, None).otherwise(F.col(name))).over(
            channel_window
        )

    is_last = F.lead("hour_start").over(channel_window).isNull()
    run_length = F.col("position") - value_at_run_start("position") + 1
    is_broken = F.isnotnull("symptom") & (F.col("hours") >= MIN_BROKEN_HOURS)
    return (
        channel_hours_df.withColumns(
            {
                "symptom": symptom,
                "position": F.row_number().over(channel_window),
                "ongoing": is_last,
            }
        )
        .withColumns({"hours": run_length, "onset": value_at_run_start("hour_start")})
        .withColumn(
            "broken",
            F.when(is_broken, F.struct("ongoing", "hours", "onset", "symptom")),
        )
    )


def _aggregate_channel_days(channel_hours_df: DataFrame) -> DataFrame:
    """Aggregate hourly evidence per channel and day. ``level`` is the median residual over calm hours."""
    calm_residual = F.when(F.col("calm"), F.col("unexplained"))
    is_polluted = (F.col("anomaly") > MIN_POLLUTED_LEVEL) & (
        F.col("unexplained") < F.col("anomaly") / 2
    )
    return channel_hours_df.groupBy(
        *_CHANNEL_KEYS, to_date("hour_start").alias("day")
    ).agg(
        F.when(
            F.count(calm_residual) >= CALM_HOURS_PER_DAY, F.median(calm_residual)
        ).alias("level"),
        F.max("broken").alias("broken"),
        F.count_if(is_polluted).alias("polluted_hours"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
    )


def _with_change_points(channel_days_df: DataFrame) -> DataFrame:
    """Add ``change``: the better least-squares fit of a step or a linear ramp in the level, starting on that day.

    ``fit`` is the fraction of variance explained (R-squared), and ``size`` is the magnitude as of the latest day.
    """
    channel_window = Window.partitionBy(*_CHANNEL_KEYS)
    post_onset_window = channel_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    level, age = F.col("level"), F.col("age")
    total_days, mean, variance = (
        agg_func(level).over(channel_window) for agg_func in (F.count, F.avg, F.var_pop)
    )
    change_days = F.count(age).over(post_onset_window)
    sum_age = F.sum(age).over(post_onset_window)
    sum_age_sq = F.sum(age * age).over(post_onset_window)
    sum_level = F.sum(level).over(post_onset_window)
    sum_age_level = F.sum(age * level).over(post_onset_window)

    def fit_change(
        sum_x: Column, sum_xx: Column, sum_xy: Column, final_x: Column
    ) -> Column:
        centered_sum_xy = sum_xy - sum_x * mean
        slope = F.try_divide(centered_sum_xy, sum_xx - sum_x**2 / total_days)
        return F.struct(
            F.try_divide(slope * centered_sum_xy, variance * total_days).alias("fit"),
            F.abs(slope * final_x).alias("size"),
            F.col("first_hour").alias("onset"),
        )

    step = F.when(
        total_days - change_days >= MIN_CHANGE_DAYS,
        fit_change(change_days, change_days, sum_level, F.lit(1)),
    )
    ramp = fit_change(
        change_days * age - sum_age,
        change_days * age**2 - 2 * age * sum_age + sum_age_sq,
        age * sum_level - sum_age_level,
        age,
    )
    is_candidate = (
        level.isNotNull()
        & (change_days >= MIN_CHANGE_DAYS)
        & (total_days >= 2 * MIN_CHANGE_DAYS)
    )
    with_age_df = channel_days_df.withColumn(
        "age",
        F.when(level.isNotNull(), F.datediff(F.max("day").over(channel_window), "day")),
    )
    return with_age_df.withColumn(
        "change", F.when(is_candidate, F.greatest(step, ramp))
    )


def compute_channel_evidence(
    readings: DataFrame, stations: DataFrame, limits: MeasurementLimits
) -> DataFrame:
    """Return one row of fault evidence per sensor and ``measure``.

    Each row holds the worst ``broken`` run, the daily level's best-fitting ``change`` and standard deviation
    (``scatter``), the ``polluted_hours`` corroborated by other channels, and the first and last hour with readings.
    """
    channel_hours_df = _hourly_channel_residuals(
        _subtract_district_medians(
            materialize(_aggregate_sensor_hours(readings, stations, limits))
        )
    )
    channel_days_df = _with_change_points(
        _aggregate_channel_days(_with_broken_runs(channel_hours_df))
    )
    return channel_days_df.groupBy(*_CHANNEL_KEYS).agg(
        F.max("broken").alias("broken"),
        F.max("change").alias("change"),
        F.stddev("level").alias("scatter"),
        F.sum("polluted_hours").alias("polluted_hours"),
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
    )
