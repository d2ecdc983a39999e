"""Live views over arrival-time windows. They run in update mode, so open windows are visible immediately."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.aqi import AqiScheme
from airgauge.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    as_wall_time,
    to_local,
    datetime_to_utc,
    wall_time,
)
from airgauge.functions.measures import MeasurementLimits
from airgauge.operators.decode import decode, parse_bodies
from airgauge.operators.readings import station_districts
from airgauge.operators.scoring import LOOKBACK_HOURS, as_score_rows, score_hour
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import SCORES_SCHEMA
from airgauge.sources.scratch import materialize, work_folder
from airgauge.sources.tables import VersionedTable
from airgauge.streaming.job import StreamJob, replay_log, with_watermark

WATERMARK_DELAY = "1 minute"

_WINDOW_SCHEMA = {"window_start": "timestamp_ntz", "window_end": "timestamp_ntz"}

LAST_SEEN_SCHEMA = {
    **_WINDOW_SCHEMA,
    "sensor_id": "string",
    "max_date_time": "timestamp_ntz",
    "max_timestamp_trunc": "timestamp_ntz",
}
DISTRICT_MAXIMA_SCHEMA = {
    "district": "string",
    **_WINDOW_SCHEMA,
    "readings": "bigint",
    "max_co": "float",
    "max_o3": "float",
}


class _LiveView(StreamJob):
    """Upserts every changed row into ``view``. A window's state is evicted once the watermark passes its end."""

    output_mode = "update"
    keeps_batch = True

    def __init__(self, home: Folder, view: VersionedTable, keys: list[str], zone: str):
        super().__init__(home)
        self.view = view
        self.zone = zone
        self._keys = keys

    def arrivals(self, messages: DataFrame) -> DataFrame:
        """Return the messages with a watermark on their local arrival time."""
        return with_watermark(
            messages, to_local("enqueued_time", self.zone), WATERMARK_DELAY
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        self.view.upsert(batch, self._keys, commit_id)


def _with_window_bounds(df: DataFrame) -> DataFrame:
    bounds = {
        "window_start": as_wall_time("window.start"),
        "window_end": as_wall_time("window.end"),
    }
    return df.withColumns(bounds).drop("window")


def _aggregate_last_seen(messages: DataFrame) -> DataFrame:
    parsed = parse_bodies(messages, device_time=False, measures=False)
    last_seen = as_wall_time(F.max("event_time")).alias("max_date_time")
    hourly_df = _with_window_bounds(
        parsed.groupBy(F.window("event_time", "1 hour"), "sensor_id").agg(last_seen)
    )
    return hourly_df.withColumn("max_timestamp_trunc", F.col("window_start"))


class LastSeen(_LiveView):
    """Tracks each sensor's latest arrival time in each hourly window."""

    def __init__(self, home: Folder, zone: str = LOCAL_ZONE):
        view = VersionedTable(
            home / "last_heard", LAST_SEEN_SCHEMA, by_day="window_start"
        )
        super().__init__(home, view, ["window_start", "sensor_id"], zone)

    def plan(self, messages: DataFrame) -> DataFrame:
        return _aggregate_last_seen(self.arrivals(messages))


class LiveScores(_LiveView):
    """Joins the sensors that reported in ``hour`` to their scores from a snapshot of the stored readings.

    For a view that rolls over to each new hour, see :class:`~airgauge.streaming.score_changes.ScoreChanges`.
    """

    def __init__(
        self,
        home: Folder,
        readings: DataFrame,
        hour: datetime | None,
        scheme: AqiScheme,
        zone: str = LOCAL_ZONE,
    ):
        super().__init__(
            home,
            VersionedTable(home / "live_scores", SCORES_SCHEMA),
            ["sensor_id"],
            zone,
        )
        self.hour = hour
        self._snapshot = materialize(score_hour(readings, hour, scheme))

    def plan(self, messages: DataFrame) -> DataFrame:
        start, end = (
            wall_time(self.hour and datetime_to_utc(self.hour + n * HOUR, self.zone))
            for n in (0, 1)
        )
        hour_messages = self.arrivals(
            messages.filter(
                (F.col("enqueued_time") >= start) & (F.col("enqueued_time") < end)
            )
        )
        return _aggregate_last_seen(hour_messages).join(
            self._snapshot, "sensor_id", "left"
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        super().write(as_score_rows(batch), commit_id)


class DistrictMaxima(_LiveView):
    """Tracks the maximum valid CO and O3 values per district over eight-hour windows that slide hourly."""

    def __init__(
        self,
        home: Folder,
        stations: DataFrame,
        limits: MeasurementLimits,
        zone: str = LOCAL_ZONE,
    ):
        view = VersionedTable(
            home / "district_maxima", DISTRICT_MAXIMA_SCHEMA, by_day="window_start"
        )
        super().__init__(home, view, ["district", "window_start"], zone)
        self.districts = station_districts(stations)
        self.limits = limits

    def plan(self, messages: DataFrame) -> DataFrame:
        valid_cols = (
            self.limits.valid("CO").alias("co"),
            self.limits.valid("O3").alias("o3"),
        )
        readings = decode(self.arrivals(messages), self.zone).select(
            "message_id", "sensor_id", "event_time", *valid_cols
        )
        return _with_window_bounds(
            lookup_join(readings, self.districts, ["sensor_id"])
            .groupBy("district", F.window("event_time", "8 hours", "1 hour"))
            .agg(
                F.count("*").alias("readings"),
                F.max("co").alias("max_co"),
                F.max("o3").alias("max_o3"),
            )
        )


def stream_latest_hour(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Maintain a live view of each sensor's latest arrival time per hour."""
    job = LastSeen(work_folder(spark, output))
    replay_log(Dataset(spark, data_dir), job, slices)
    return job.view.read()


def stream_static_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
    hour: datetime | None = None,
) -> DataFrame:
    """Maintain a live view of scores from stored readings for sensors seen on the stream in the current hour."""
    dataset = Dataset(spark, data_dir)
    hour = dataset.current_hour(hour)
    job = LiveScores(
        work_folder(spark, output),
        dataset.readings_up_to(hour, LOOKBACK_HOURS),
        hour,
        dataset.scheme(),
    )
    replay_log(dataset, job, slices)
    return job.view.read()


def stream_sliding_maxima(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Maintain a live view of each district's eight-hour CO and O3 maxima."""
    dataset = Dataset(spark, data_dir)
    job = DistrictMaxima(work_folder(spark, output), dataset.stations, dataset.limits)
    replay_log(dataset, job, slices)
    return job.view.read()
