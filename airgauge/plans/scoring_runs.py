"""Batch scoring: the current-hour run, its underlying rollup and the full historical backfill."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.aqi import SCORE_COLUMNS, AqiScheme
from airgauge.functions.clock import HOUR, wall_time
from airgauge.operators.readings import group_by_sensor_hour
from airgauge.operators.scoring import (
    LOOKBACK_HOURS,
    MAX_COLUMNS,
    as_score_rows,
    compute_hourly_scores,
    filter_to_lookback,
    pollutant_max_aggs,
    score_hour,
    weather_mean_aggs,
    window_labels,
)
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import SCORES_SCHEMA, conform_to_schema
from airgauge.sources.scratch import work_folder
from airgauge.sources.tables import AppendTable, Table, VersionedTable, new_commit_id

ROLLUP_SCHEMA = {
    "sensor_id": "string",
    "ms_time": "timestamp_ntz",
    "measure_window_end": "timestamp_ntz",
    **dict.fromkeys(MAX_COLUMNS.values(), "float"),
    "temp_avg": "double",
    "humidity_avg": "double",
    "measure_window_start_1hr": "timestamp_ntz",
    "measure_window_start_8hr": "timestamp_ntz",
    "max_co_8hrs": "float",
    "max_o3_8hrs": "float",
    **dict.fromkeys(SCORE_COLUMNS.values(), "float"),
}


def hourly_scores_table(base_dir: Folder) -> VersionedTable:
    """Return the scores table under ``base_dir``, which has one row per sensor and hour."""
    return VersionedTable(
        base_dir / "hourly_scores", SCORES_SCHEMA, by_day="measure_window_end"
    )


def run_scoring(
    readings: DataFrame,
    hour: datetime | None,
    scheme: AqiScheme,
    scores_table: Table,
    commit_id: str,
) -> None:
    """Score ``hour`` and append the rows to ``scores_table``. Retries with the same ``commit_id`` are idempotent."""
    scores_table.append(as_score_rows(score_hour(readings, hour, scheme)), commit_id)


def roll_up(
    readings: DataFrame, hour: datetime | None, lookback_hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Aggregate maxima and means per sensor and hour in the lookback window, which starts after ``ms_time``.

    Despite their names, ``max_co_8hrs`` and ``max_o3_8hrs`` cover the sensor's entire lookback window.
    """
    hourly_stats = group_by_sensor_hour(
        filter_to_lookback(readings, hour, lookback_hours)
    ).agg(*pollutant_max_aggs(), *weather_mean_aggs())
    sensor_window = Window.partitionBy("sensor_id")
    return hourly_stats.withColumns(
        {
            "ms_time": wall_time(hour) - lookback_hours * HOUR,
            **window_labels(F.col("hour_start")),
            "max_co_8hrs": F.max("max_co").over(sensor_window),
            "max_o3_8hrs": F.max("max_o3").over(sensor_window),
        }
    )


def processed_data(
    spark: SparkSession,
    data_dir: str,
    hour: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score one hour (the latest by default) for every sensor that reported in it and append the results."""
    dataset = Dataset(spark, data_dir)
    scores_table = AppendTable(work_folder(spark, output) / "scores", SCORES_SCHEMA)
    commit_id = new_commit_id()
    hour = dataset.current_hour(hour)
    run_scoring(
        dataset.readings_up_to(hour, LOOKBACK_HOURS),
        hour,
        dataset.scheme(),
        scores_table,
        commit_id,
    )
    return scores_table.read_commit(commit_id)


def hourly_rollup(
    spark: SparkSession,
    data_dir: str,
    hour: datetime | None = None,
    lookback_hours: int = LOOKBACK_HOURS,
    newest_first: bool = True,
) -> DataFrame:
    """Return the maxima, means and scores for each sensor-hour in a scoring run's lookback window."""
    dataset = Dataset(spark, data_dir)
    score_exprs = dataset.scheme().scores(
        {**MAX_COLUMNS, "CO": "max_co_8hrs", "O3": "max_o3_8hrs"}
    )
    hour = dataset.current_hour(hour)
    hourly_stats = roll_up(
        dataset.readings_up_to(hour, lookback_hours), hour, lookback_hours
    )
    rollup = conform_to_schema(hourly_stats.withColumns(score_exprs), ROLLUP_SCHEMA)
    return (
        rollup.orderBy(F.desc("measure_window_end"), "sensor_id")
        if newest_first
        else rollup
    )


def aqi_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every stored sensor-hour as of the end of that hour and overwrite the hourly scores table."""
    dataset = Dataset(spark, data_dir)
    scores_table = hourly_scores_table(work_folder(spark, output))
    scores_table.replace(
        as_score_rows(compute_hourly_scores(dataset.readings, dataset.scheme())),
        new_commit_id(),
    )
    return scores_table.read()
