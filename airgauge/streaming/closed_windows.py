"""Hourly and daily AQI scores, written once after the watermark passes the end of their window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.aqi import UNHEALTHY_AQI_THRESHOLD, AqiScheme
from airgauge.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    as_wall_time,
    truncate_to_hour,
    to_date,
    wall_time,
)
from airgauge.functions.columns import alias_columns
from airgauge.operators.decode import decode
from airgauge.operators.readings import drop_null_sensor_ids
from airgauge.operators.scoring import (
    HOUR_TOTALS_SCHEMA,
    LOOKBACK_HOURS,
    MAX_COLUMNS,
    hour_total_aggs,
    merge_total_aggs,
    aggregate_hourly_totals,
    pollutant_max_aggs,
    score_totals,
)
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.scratch import work_folder
from airgauge.sources.tables import AppendTable, Table, VersionedTable
from airgauge.streaming.job import FlushableJob, replay_log, with_watermark

FINAL_SCORES_SCHEMA = {
    "sensor_id": "string",
    "measure_window_end": "timestamp_ntz",
    **dict.fromkeys(("co_aqi", "so2_aqi", "no2_aqi", "o3_aqi", "general_aqi"), "int"),
    "temp_avg": "double",
    "humidity_avg": "double",
}
DAILY_SCORES_SCHEMA = {
    "sensor_id": "string",
    "reading_date": "date",
    "hours": "int",
    "hours_over_100": "int",
    "max_aqi": "int",
    "mean_aqi": "double",
}


def _closed_hours(
    messages: DataFrame, zone: str, watermark_delay: str, aggregations: list[Column]
) -> DataFrame:
    """Aggregate readings by sensor and one-hour tumbling ``window``.

    Rows with a null sensor id are retained because Spark would push the filter down below the watermark,
    preventing malformed messages and the end-of-input sentinel from advancing it.
    """
    readings = decode(messages, zone).withColumn(
        "hour_start", truncate_to_hour("date_time")
    )
    grouped = with_watermark(readings, "date_time", watermark_delay).groupBy(
        "sensor_id", F.window("event_time", "1 hour")
    )
    return grouped.agg(*aggregations)


class FinalScores(FlushableJob):
    """Scores each sensor-hour once, after a ten-minute watermark delay.

    Lookback data comes from ``history_table``, which must not contain this stream's messages, and from the
    totals of the last ten closed hours, which the job keeps in a state table.
    """

    keeps_batch = True

    def __init__(
        self,
        home: Folder,
        history_table: Table,
        scheme: AqiScheme,
        zone: str = LOCAL_ZONE,
    ):
        super().__init__(home)
        self.scores = AppendTable(home / "final_scores", FINAL_SCORES_SCHEMA)
        self.stored = history_table
        self.scheme = scheme
        self.zone = zone
        self._carried = VersionedTable(home / "recent_totals", HOUR_TOTALS_SCHEMA)

    def plan(self, messages: DataFrame) -> DataFrame:
        hourly_totals = _closed_hours(
            messages, self.zone, "10 minutes", hour_total_aggs()
        )
        return hourly_totals.withColumn(
            "hour_start", as_wall_time("window.start")
        ).select(*HOUR_TOTALS_SCHEMA)

    def write(self, batch: DataFrame, commit_id: str) -> None:
        min_hour, max_hour = batch.agg(F.min("hour_start"), F.max("hour_start")).first()
        lookback = LOOKBACK_HOURS * HOUR
        batch_totals = drop_null_sensor_ids(batch)
        recent_totals = self._carried.read()
        totals = (
            recent_totals.unionByName(
                aggregate_hourly_totals(
                    self.stored.read_between(
                        "date_time", min_hour - lookback, max_hour + HOUR
                    )
                )
            )
            .unionByName(
                batch_totals.withColumn("due", F.lit(True)), allowMissingColumns=True
            )
            .repartition("sensor_id")
            .groupBy("sensor_id", "hour_start")
            .agg(*alias_columns(merge_total_aggs()), F.bool_or("due").alias("due"))
        )
        scored = score_totals(totals, self.scheme).filter("due")
        self.scores.append(
            scored.withColumnRenamed("hour_start", "measure_window_end"), commit_id
        )
        in_lookback = F.col("hour_start") > wall_time(max_hour - lookback)
        self._carried.replace(
            recent_totals.unionByName(batch_totals).filter(in_lookback), commit_id
        )


class DailyScores(FlushableJob):
    """Chains two window aggregations: scores each closed hour from its own maxima, then aggregates by local day."""

    keeps_batch = True

    def __init__(self, home: Folder, scheme: AqiScheme, zone: str = LOCAL_ZONE):
        super().__init__(home)
        self.days = AppendTable(home / "daily_scores", DAILY_SCORES_SCHEMA)
        self.scheme = scheme
        self.zone = zone

    def plan(self, messages: DataFrame) -> DataFrame:
        return (
            _closed_hours(messages, self.zone, "59 minutes", pollutant_max_aggs())
            .withColumn("aqi", self.scheme.aqi(MAX_COLUMNS))
            .groupBy("sensor_id", F.window("window", "1 day"))
            .agg(
                F.count("*").alias("hours"),
                F.count_if(F.col("aqi") > UNHEALTHY_AQI_THRESHOLD).alias(
                    "hours_over_100"
                ),
                F.max("aqi").alias("max_aqi"),
                F.avg("aqi").alias("mean_aqi"),
            )
            .withColumn("reading_date", to_date(as_wall_time("window.start")))
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        self.days.append(drop_null_sensor_ids(batch), commit_id)


def stream_final_aqi(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Score every sensor-hour of the stream exactly once, when its window closes."""
    dataset = Dataset(spark, data_dir)
    job = FinalScores(
        work_folder(spark, output), dataset.readings_table, dataset.scheme()
    )
    replay_log(dataset, job, slices, input_ended)
    return job.scores.read()


def stream_daily_aqi(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Aggregate the stream's hourly scores into one row per sensor and completed day."""
    dataset = Dataset(spark, data_dir)
    job = DailyScores(work_folder(spark, output), dataset.scheme())
    replay_log(dataset, job, slices, input_ended)
    return job.days.read()
