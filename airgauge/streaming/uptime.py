"""Sessionize device messages to track uptime."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.clock import MINUTE, period_index, wall_time
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.scratch import cached, work_folder
from airgauge.sources.tables import AppendTable, VersionedTable
from airgauge.streaming.deliveries import DeduplicatingJob
from airgauge.streaming.job import replay_log

SESSION_GAP = 90 * MINUTE

SESSIONS_SCHEMA = {
    "device_id": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "messages": "bigint",
    "went_silent": "boolean",
}


def update_sessions(
    open_sessions: DataFrame, messages: DataFrame, clock: datetime, gap: timedelta
) -> DataFrame:
    """Merge ``messages`` into the open sessions and flag the sessions that have timed out as of ``clock``.

    A time bucket of length ``gap`` cannot contain a session break, so messages are pre-aggregated to one row per
    device and bucket. Only those rows are sorted, regardless of how many messages a device sends.
    """
    enqueued_time = F.col("enqueued_time")
    start = F.col("session_start")
    end = F.col("session_end")
    buckets = (
        messages.filter(F.isnotnull("device_id"))
        .groupBy("device_id", period_index(enqueued_time, gap).alias("slot"))
        .agg(
            F.min(enqueued_time).alias("session_start"),
            F.max(enqueued_time).alias("session_end"),
            F.count("*").alias("messages"),
        )
    )
    device_window = Window.partitionBy("device_id").orderBy(start, end)
    previous_end = F.max(end).over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        open_sessions.drop("went_silent")
        .unionByName(buckets.drop("slot"))
        .withColumn("after_gap", start > previous_end + gap)
        .withColumn("session", F.count_if("after_gap").over(device_window))
        .groupBy("device_id", "session")
        .agg(
            F.min(start).alias("session_start"),
            F.max(end).alias("session_end"),
            F.sum("messages").alias("messages"),
        )
        .withColumn("went_silent", wall_time(clock) > end + gap)
        .drop("session")
    )


class Uptime(DeduplicatingJob):
    """Appends a session to ``silences`` as soon as any hub message advances the clock past its inactivity timeout.

    Spark's session windows would not expose open sessions; this job keeps them queryable in ``online``.
    """

    def __init__(self, home: Folder, gap: timedelta = SESSION_GAP):
        super().__init__(home)
        self.silences = AppendTable(home / "ended_sessions", SESSIONS_SCHEMA)
        self.online = VersionedTable(home / "open_sessions", SESSIONS_SCHEMA)
        self.gap = gap

    def plan(self, messages: DataFrame) -> DataFrame:
        return messages.select("message_id", "device_id", "enqueued_time")

    def advance(self, messages: DataFrame, clock: datetime, commit: str) -> None:
        with cached(
            update_sessions(self.online.read(), messages, clock, self.gap)
        ) as sessions:
            self.silences.append(sessions.filter("went_silent"), commit)
            self.online.replace(sessions.filter(~F.col("went_silent")), commit)

    def read(self) -> DataFrame:
        """Return all sessions, both closed and open."""
        return self.silences.read().unionByName(self.online.read())


def stream_uptime_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Track uptime sessions per device, closing each after 90 minutes of inactivity."""
    job = Uptime(work_folder(spark, output))
    replay_log(Dataset(spark, data_dir), job, slices)
    return job.read()
