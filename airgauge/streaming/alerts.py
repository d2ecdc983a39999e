"""Alerts with hysteresis: raised when a sensor's AQI exceeds 150, cleared only at 100 or less."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.aqi import UNHEALTHY_AQI_THRESHOLD, AqiScheme
from airgauge.functions.clock import LOCAL_ZONE
from airgauge.functions.measures import POLLUTANTS
from airgauge.operators.decode import decode
from airgauge.operators.groups import compute_running_totals
from airgauge.operators.readings import drop_null_sensor_ids
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.scratch import cached, work_folder
from airgauge.sources.tables import AppendTable, VersionedTable
from airgauge.streaming.deliveries import DeduplicatingJob
from airgauge.streaming.job import replay_log

ALERT_THRESHOLD = 150

ALERTS_SCHEMA = {
    "sensor_id": "string",
    "raised_by": "bigint",
    "raised_at": "timestamp_ntz",
    "cleared_at": "timestamp_ntz",
    "readings": "bigint",
    "peak_aqi": "int",
}


def update_alerts(open_alerts: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply ``messages`` and return the updated state of previously open and newly raised alerts.

    Each sensor's messages are split into sessions that end at a clearing message. An alert spans from the first
    message above the alert threshold to the end of its session. Running totals locate both boundaries, so no task
    has to iterate over a high-volume sensor's messages. An open alert is included as a synthetic message weighted
    by its reading count, which sorts first because its arrival time is null.
    """
    column_mapping = {
        "raised_by": "message_id",
        "raised_at": "date_time",
        "peak_aqi": "aqi",
        "readings": "weight",
    }
    previous_state = open_alerts.drop("cleared_at").withColumnsRenamed(column_mapping)
    combined = previous_state.unionByName(
        messages.withColumn("weight", F.lit(1)), allowMissingColumns=True
    )

    weight = F.col("weight")
    running_count = F.col("counted")
    raises_alert = F.col("aqi") > ALERT_THRESHOLD
    clears_alert = F.col("aqi") <= UNHEALTHY_AQI_THRESHOLD
    running_totals = compute_running_totals(
        combined,
        ["sensor_id"],
        ["enqueued_time", "message_id"],
        counted=weight,
        clearings=clears_alert.cast("int"),
    )
    count_before_raise = F.when(raises_alert, running_count - weight)
    sessions = running_totals.groupBy(
        "sensor_id", (F.col("clearings") - clears_alert.cast("int")).alias("spell")
    ).agg(
        F.min_by("message_id", count_before_raise).alias("raised_by"),
        F.min_by("date_time", count_before_raise).alias("raised_at"),
        F.max(F.when(clears_alert, F.col("date_time"))).alias("cleared_at"),
        (F.max(F.when(~clears_alert, running_count)) - F.min(count_before_raise)).alias(
            "readings"
        ),
        F.max("aqi").alias("peak_aqi"),
        F.bool_and(F.isnotnull("enqueued_time")).alias("is_new"),
    )
    return sessions.filter(F.col("peak_aqi") > ALERT_THRESHOLD).drop("spell")


class Alerts(DeduplicatingJob):
    """Appends ``raised`` and ``cleared`` events for each alert and tracks open alerts in a state table."""

    def __init__(self, home: Folder, scheme: AqiScheme, zone: str = LOCAL_ZONE):
        super().__init__(home)
        self.events = AppendTable(
            home / "alert_events", {"event": "string", **ALERTS_SCHEMA}
        )
        self.open_alerts = VersionedTable(home / "open_alerts", ALERTS_SCHEMA)
        self.scheme = scheme
        self.zone = zone

    def plan(self, messages: DataFrame) -> DataFrame:
        scored = drop_null_sensor_ids(decode(messages, self.zone)).withColumn(
            "aqi", self.scheme.aqi(POLLUTANTS)
        )
        return scored.select(
            "sensor_id", "enqueued_time", "message_id", "date_time", "aqi"
        )

    def advance(
        self, messages: DataFrame, stream_time: datetime, commit_id: str
    ) -> None:
        event_types = F.array(
            F.when(F.col("is_new"), "raised"),
            F.when(F.isnotnull("cleared_at"), "cleared"),
        )
        with cached(update_alerts(self.open_alerts.read(), messages)) as alerts:
            self.events.append(
                alerts.withColumn("event", F.explode(F.array_compact(event_types))),
                commit_id,
            )
            self.open_alerts.replace(alerts.filter(F.isnull("cleared_at")), commit_id)

    def read(self) -> DataFrame:
        """Return the latest state of every alert, open or cleared."""
        return (
            self.events.read()
            .filter(F.col("event") == "cleared")
            .drop("event")
            .unionByName(self.open_alerts.read())
        )


def stream_aqi_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Raise an alert when a sensor's AQI exceeds 150, and clear it when the AQI drops to 100 or less."""
    dataset = Dataset(spark, data_dir)
    job = Alerts(work_folder(spark, output), dataset.scheme())
    replay_log(dataset, job, slices)
    return job.read()
