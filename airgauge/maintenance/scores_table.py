"""Scores table maintenance: handle the duplicate and missing hours left by scheduled runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.operators.scoring import (
    as_score_rows,
    compute_hourly_aqi,
    compute_hourly_scores,
)
from airgauge.plans.scoring_runs import hourly_scores_table
from airgauge.sources.dataset import Dataset
from airgauge.sources.schemas import (
    SCORE_HISTORY_SCHEMA,
    SCORES_SCHEMA,
    conform_to_schema,
)
from airgauge.sources.scratch import materialize, work_folder
from airgauge.sources.tables import VersionedTable, new_commit_id

KEY_COLUMNS = ["sensor_id", "measure_window_end"]
COMPACTED_SCHEMA = {**SCORES_SCHEMA, "stored_rows": "bigint", "versions": "bigint"}


def _has_key() -> Column:
    return F.isnotnull("sensor_id") & F.isnotnull("measure_window_end")


def compact_score_history(history: DataFrame) -> DataFrame:
    """Deduplicate scores by sensor and hour, keeping the highest-AQI version and adding row and version counts.

    Run order is not recorded, but an hour's score usually increases as more of its readings arrive.
    """
    aqi_desc = F.struct(-F.col("general_aqi").cast("bigint"), "entry_uid")
    versions = (
        conform_to_schema(history.filter(_has_key()), SCORES_SCHEMA)
        .groupBy(*SCORES_SCHEMA)
        .count()
    )
    compacted = versions.groupBy(*KEY_COLUMNS).agg(
        F.min_by(F.struct(*SCORES_SCHEMA), aqi_desc).alias("kept"),
        F.sum("count").alias("stored_rows"),
        F.count("*").alias("versions"),
    )
    return compacted.select("kept.*", "stored_rows", "versions")


def upsert_scores(table: VersionedTable, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` by sensor and hour, and return the full table with each row's ``outcome``."""
    updates = materialize(updates)
    existing_scores = table.read()
    table.upsert(updates, KEY_COLUMNS, new_commit_id())
    outcome = (
        F.when(F.isnull("is_fresh"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        table.read()
        .join(
            updates.select(*KEY_COLUMNS, F.lit(True).alias("is_fresh")),
            KEY_COLUMNS,
            "left",
        )
        .join(
            existing_scores.select(*KEY_COLUMNS, F.lit(True).alias("was_stored")),
            KEY_COLUMNS,
            "left",
        )
        .select(*SCORES_SCHEMA, outcome.alias("outcome"))
    )


def reconcile_scores(history: DataFrame, hourly_aqi: DataFrame) -> DataFrame:
    """Compare the highest stored AQI of each sensor-hour with the AQI recomputed from its readings."""
    stored_scores = (
        history.filter(_has_key())
        .groupBy("sensor_id", F.col("measure_window_end").alias("hour_start"))
        .agg(
            F.count("*").alias("stored_rows"),
            F.max(F.col("general_aqi").cast("int")).alias("stored_aqi"),
        )
    )
    recomputed_scores = hourly_aqi.select(
        "sensor_id", "hour_start", F.col("aqi").alias("fresh_aqi")
    )
    status = (
        F.when(F.isnull("stored_rows"), "unscored")
        .when(F.isnull("fresh_aqi"), "no_readings")
        .when(F.col("stored_aqi") == F.col("fresh_aqi"), "match")
        .otherwise("differs")
    )
    return (
        stored_scores.join(recomputed_scores, ["sensor_id", "hour_start"], "full")
        .withColumn("status", status)
        .fillna(0, "stored_rows")
    )


def scores_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the scores to one row per sensor and hour, and quarantine rows with a null key column."""
    history = Dataset(spark, data_dir).score_history
    base_dir = work_folder(spark, output)
    VersionedTable(base_dir / "empty_scores", SCORE_HISTORY_SCHEMA).replace(
        history.filter(~_has_key()), new_commit_id()
    )
    compacted_table = VersionedTable(
        base_dir / "compact_scores", COMPACTED_SCHEMA, by_day="measure_window_end"
    )
    compacted_table.replace(compact_score_history(history), new_commit_id())
    return compacted_table.read()


def scores_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute and upsert scores, preserving stored hours that predate the readings."""
    dataset = Dataset(spark, data_dir)
    table = hourly_scores_table(work_folder(spark, output))
    if not table.exists():
        table.replace(compact_score_history(dataset.score_history), new_commit_id())
    return upsert_scores(
        table, as_score_rows(compute_hourly_scores(dataset.readings, dataset.scheme()))
    )


def scores_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored scores for hours with a missing score, a mismatched score or no readings."""
    dataset = Dataset(spark, data_dir)
    return reconcile_scores(
        dataset.score_history, compute_hourly_aqi(dataset.readings, dataset.scheme())
    )
