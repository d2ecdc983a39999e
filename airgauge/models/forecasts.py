"""AQI and exceedance risk forecasts with a six-hour horizon.

Both models train only on data, including labels, from at least 30 hours before the latest hour, and are tested on
the hours after that cutoff. Every feature window ends at or before the hour the forecast is issued.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.aqi import UNHEALTHY_AQI_THRESHOLD, AqiScheme, overall_aqi
from airgauge.functions.columns import clip
from airgauge.models.linear import daily_cycle_features, fit_classifier, fit_regression
from airgauge.operators.scoring import (
    LOOKBACK_HOURS,
    compute_hourly_scores,
    hour_range_window,
    sensor_hour_window,
)
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

HORIZON_HOURS = 6
TEST_HOURS = 30
MAX_AQI = 500
SITE_TYPES = ("traffic", "urban", "industrial", "rural")

# The risk model caps levels just above the unhealthy threshold so that error codes cannot dominate the fit.
# Levels just below the threshold get a separate slope through hinge features.
_MAX_RISK_LEVEL = UNHEALTHY_AQI_THRESHOLD + 20
_NEAR_UNHEALTHY_THRESHOLD = UNHEALTHY_AQI_THRESHOLD - 30


def _scored_hours(readings: DataFrame, scheme: AqiScheme) -> DataFrame:
    """Return hourly AQI with its same-hour (``passing``) and lookback-persistent (``lingering``) components."""
    persistent_aqi = overall_aqi(
        [scheme.score("CO", "max_co"), scheme.score("O3", "max_o3")]
    )
    return compute_hourly_scores(readings, scheme).select(
        "sensor_id",
        "hour_start",
        "hour_no",
        clip("general_aqi", 0, MAX_AQI).alias("aqi"),
        clip(overall_aqi(["no2_aqi", "so2_aqi"]), 0, MAX_AQI).alias("passing"),
        clip(persistent_aqi, 0, MAX_AQI).alias("lingering"),
    )


def _with_age(hourly_df: DataFrame) -> DataFrame:
    """Materialize the features and add ``age``, the number of hours before the latest row."""
    hourly_df = materialize(hourly_df)
    return hourly_df.withColumn(
        "age", F.lit(hourly_df.agg(F.max("hour_no")).first()[0]) - F.col("hour_no")
    )


def forecast_aqi(readings: DataFrame, scheme: AqiScheme) -> DataFrame:
    """Forecast AQI by regressing its change on the sensor's recent levels and daily cycle.

    CO and O3 maxima that will still be in the lookback window in six hours set a lower bound on the forecast.
    """
    aqi = F.col("aqi")
    age = F.col("age")
    baseline = F.col("usual")
    seasonal_lag_window = hour_range_window(HORIZON_HOURS - 25, HORIZON_HOURS - 23)
    level_features = {
        "aqi_floor": F.max("lingering").over(
            hour_range_window(HORIZON_HOURS - LOOKBACK_HOURS, 0)
        ),
        "yesterday": F.coalesce(F.avg(aqi).over(seasonal_lag_window), aqi),
        "day_mean": F.avg(aqi).over(hour_range_window(-23, 0)),
        "usual": F.avg(aqi).over(sensor_hour_window()),
    }
    actual_aqi = F.max(aqi).over(hour_range_window(HORIZON_HOURS, HORIZON_HOURS))
    hourly_df = _with_age(
        _scored_hours(readings, scheme).withColumns(
            {**level_features, "actual_aqi": actual_aqi}
        )
    )

    floor_above_baseline = F.greatest(F.col("aqi_floor") - baseline, F.lit(0))
    features = [
        "aqi",
        "passing",
        *level_features,
        floor_above_baseline,
        *(baseline * term for term in daily_cycle_features("hour_start")),
    ]
    train_df = hourly_df.filter(
        (age >= TEST_HOURS + HORIZON_HOURS) & F.isnotnull("actual_aqi")
    )
    delta_model = fit_regression(train_df, features, F.col("actual_aqi") - aqi)
    return hourly_df.filter(age < TEST_HOURS).select(
        "sensor_id",
        F.col("hour_start").alias("issued_hour"),
        aqi.alias("current_aqi"),
        "actual_aqi",
        clip(F.greatest(aqi + delta_model.value(), "aqi_floor"), 0, MAX_AQI).alias(
            "forecast_aqi"
        ),
    )


def _with_forecast_features(hourly_df: DataFrame) -> DataFrame:
    """Add the current ``level``, its recent ``rise``, and the level ``projected`` from the sensor's daily cycle."""
    level = F.col("level")
    hour_of_day_window = Window.partitionBy("sensor_id", F.hour("hour_start")).orderBy(
        "hour_no"
    )
    horizon_baseline_peak = F.max("usual").over(
        hour_range_window(-23, HORIZON_HOURS - 24)
    )
    projected = F.coalesce(level * F.try_divide(horizon_baseline_peak, "usual"), level)
    rise = F.zeroifnull(level - F.avg(level).over(hour_range_window(-2, -1)))
    return (
        hourly_df.withColumn(
            "level", clip(F.greatest("passing", "lingering"), 0, _MAX_RISK_LEVEL)
        )
        .withColumn("usual", F.avg(level).over(hour_of_day_window))
        .withColumns({"rise": rise, "projected": clip(projected, 0, _MAX_RISK_LEVEL)})
    )


def risk_of_exceedance(
    readings: DataFrame, stations: DataFrame, scheme: AqiScheme
) -> DataFrame:
    """Predict exceedance risk for hours with acceptable AQI from sensor, district, site type and time features."""
    age = F.col("age")
    district_hour_keys = ["district", "hour_no"]
    hourly_df = _with_age(
        _with_forecast_features(_scored_hours(readings, scheme))
        .withColumn(
            "exceeded",
            F.max("aqi").over(hour_range_window(1, HORIZON_HOURS))
            > UNHEALTHY_AQI_THRESHOLD,
        )
        .join(
            stations.select("sensor_id", "district", "site_type"), "sensor_id", "left"
        )
    )
    district_stats_df = hourly_df.groupBy(*district_hour_keys).agg(
        F.avg("rise").alias("district_rise"),
        F.avg((F.col("level") > UNHEALTHY_AQI_THRESHOLD).cast("int")).alias(
            "district_unhealthy"
        ),
    )
    acceptable_df = hourly_df.filter(
        (F.col("aqi") <= UNHEALTHY_AQI_THRESHOLD) & F.isnotnull("exceeded")
    )
    examples_df = lookup_join(
        acceptable_df, materialize(district_stats_df), district_hour_keys, "left"
    )
    features = [
        "aqi",
        "level",
        "rise",
        "projected",
        *(
            F.greatest(name, F.lit(_NEAR_UNHEALTHY_THRESHOLD))
            for name in ("level", "projected")
        ),
        F.coalesce("district_rise", "rise"),
        F.zeroifnull("district_unhealthy"),
        *(F.col("site_type").eqNullSafe(site_type) for site_type in SITE_TYPES),
        *daily_cycle_features("hour_start"),
    ]
    model = fit_classifier(
        examples_df.filter(age >= TEST_HOURS + HORIZON_HOURS), features, "exceeded"
    )
    test_df = examples_df.filter((age < TEST_HOURS) & (age >= HORIZON_HOURS))
    return test_df.select(
        "sensor_id", "hour_start", "exceeded", model.probability().alias("risk")
    )


def aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a six-hour-ahead AQI model and return each sensor's forecast and actual values for the test period."""
    dataset = Dataset(spark, data_dir)
    return forecast_aqi(dataset.readings, dataset.scheme())


def exceedance_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability that an acceptable AQI becomes unhealthy within six hours, and score the test period."""
    dataset = Dataset(spark, data_dir)
    return risk_of_exceedance(dataset.readings, dataset.stations, dataset.scheme())
