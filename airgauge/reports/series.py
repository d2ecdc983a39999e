"""Resampling of irregular readings into regular hourly series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.clock import HOUR
from airgauge.functions.measures import MEASURES, MeasurementLimits
from airgauge.operators.readings import hourly_means, unpivot_measures
from airgauge.operators.scoring import with_hour_no
from airgauge.sources.dataset import Dataset


def fill_gaps(
    readings: DataFrame, limits: MeasurementLimits, max_gap_hours: int
) -> DataFrame:
    """Return one row per hour of each series, linearly interpolating gaps of up to ``max_gap_hours``.

    Each measured hour is exploded to cover the gap that follows it, which avoids joining a calendar table.
    """
    hourly = with_hour_no(hourly_means(readings, limits, MEASURES)).repartition(
        "sensor_id"
    )
    window = Window.partitionBy("sensor_id", "measure").orderBy("hour_no")
    value = F.col("value")
    span = F.col("span")
    step = F.col("step")
    is_measured = step == 0
    is_short_gap = span <= max_gap_hours + 1
    interpolated = value + (F.col("next_value") - value) * step / span
    return (
        unpivot_measures(
            hourly, ["sensor_id", "hour_start", "hour_no"], MEASURES, "measure"
        )
        .withColumn(
            "span",
            F.coalesce(F.lead("hour_no").over(window) - F.col("hour_no"), F.lit(1)),
        )
        .withColumn("next_value", F.lead(value).over(window))
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "sensor_id",
            "measure",
            (F.col("hour_start") + step * F.lit(HOUR)).alias("hour_start"),
            F.when(is_measured, value)
            .when(is_short_gap, interpolated)
            .alias("hourly_value"),
            F.when(is_measured, "measured")
            .when(is_short_gap, "interpolated")
            .otherwise("missing")
            .alias("origin"),
        )
    )


def hourly_gap_fill(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 3
) -> DataFrame:
    """Resample readings to hourly series, interpolating gaps of up to three hours and marking longer ones as missing."""
    dataset = Dataset(spark, data_dir)
    return fill_gaps(dataset.readings, dataset.limits, max_gap_hours)
