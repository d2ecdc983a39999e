"""K-means clustering of sites by each sensor's normalised daily NO2 profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.columns import array_sum
from airgauge.functions.measures import MeasurementLimits
from airgauge.operators.readings import drop_null_sensor_ids
from airgauge.sources.dataset import Dataset
from airgauge.sources.scratch import materialize

_HOURS_PER_DAY = 24
_MAX_ATTEMPTS = 20


def build_daily_profiles(readings: DataFrame, limits: MeasurementLimits) -> DataFrame:
    """Build a ``profile`` for each sensor covering all 24 hours: mean NO2 by hour of day, scaled to a mean of 1."""
    return (
        drop_null_sensor_ids(readings)
        .groupBy("sensor_id", F.hour("date_time").alias("hour"))
        .agg(F.avg(limits.valid("NO2")).alias("level"))
        .filter(F.isnotnull("level"))
        .groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "level")))["level"].alias(
                "levels"
            )
        )
        .withColumn("mean", array_sum("levels") / _HOURS_PER_DAY)
        .filter((F.size("levels") == _HOURS_PER_DAY) & (F.col("mean") > 0))
        .select(
            "sensor_id",
            F.transform("levels", lambda level: level / F.col("mean")).alias("profile"),
        )
    )


def _assign_clusters(features: DataFrame, clusters: int) -> DataFrame:
    """Assign clusters with k-means, retrying with a different initialisation if any cluster is empty."""
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=clusters, seed=attempt, initSteps=2 + attempt, maxIter=300, tol=1e-6
        ).fit(features)
        if all(model.summary.clusterSizes):
            return model.setPredictionCol("cluster_no").transform(features)
    raise RuntimeError(
        f"k-means left one of {clusters} clusters empty in all of {_MAX_ATTEMPTS} attempts"
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Return each sensor's ``cluster_no`` and its Euclidean ``distance`` from the cluster centroid."""
    profiles = materialize(profiles)
    clusters = min(clusters, profiles.select(F.xxhash64("profile")).distinct().count())
    if clusters < 2:
        return profiles.select(
            "sensor_id", F.lit(0).alias("cluster_no"), F.lit(0.0).alias("distance")
        )
    assigned = _assign_clusters(
        profiles.withColumn("features", array_to_vector("profile")), clusters
    )
    centroids = assigned.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    distance = F.sqrt(
        array_sum(
            F.zip_with("profile", "mean", lambda value, mean: (value - mean) ** 2)
        )
    )
    # Safe to broadcast: there is only one row per cluster.
    return assigned.join(F.broadcast(centroids), "cluster_no").select(
        "sensor_id", "cluster_no", distance.alias("distance")
    )


def station_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster sensors by their normalised daily NO2 profiles."""
    if clusters < 2:
        raise ValueError("there must be at least two clusters")
    dataset = Dataset(spark, data_dir)
    return cluster_profiles(
        build_daily_profiles(dataset.readings, dataset.limits), clusters
    )
