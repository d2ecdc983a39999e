"""Stratified samples of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.clock import to_date
from airgauge.operators.groups import distinct_by_group
from airgauge.operators.readings import top_n_per_key, drop_null_sensor_ids
from airgauge.sources.dataset import Dataset
from airgauge.sources.schemas import READINGS_SCHEMA


def sample_days(readings: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` distinct readings per sensor and date, each with its sampling ``weight``.

    The readings with the smallest hashes are selected, so the sample is unbiased and independent of row order.
    """
    stratum_keys = ["sensor_id", "day"]
    id_cols = ["entry_uid", "date_time"]
    deduplicated = distinct_by_group(
        drop_null_sensor_ids(readings).withColumn("day", to_date("date_time")),
        stratum_keys,
    )
    weights = deduplicated.groupBy(*stratum_keys).agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    sampled = top_n_per_key(
        deduplicated, stratum_keys, [F.xxhash64(F.lit(seed), *id_cols), *id_cols], size
    )
    return sampled.join(weights, stratum_keys).select(*READINGS_SCHEMA, "weight")


def station_day_sample(
    spark: SparkSession, data_dir: str, size: int = 12, seed: int = 0
) -> DataFrame:
    """Sample up to twelve weighted readings per sensor and day, for plots and manual checks."""
    return sample_days(Dataset(spark, data_dir).readings, size, seed)
