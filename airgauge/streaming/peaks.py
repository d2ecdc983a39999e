"""Distinguish real NO2 peaks from sensor faults by checking for peaks at other stations in the same district."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgauge.functions.clock import (
    LOCAL_ZONE,
    MICROSECOND,
    MINUTE,
    period_index,
    wall_time,
)
from airgauge.functions.measures import MeasurementLimits
from airgauge.operators.decode import decode
from airgauge.operators.groups import GroupOperations, apply_by_group_size
from airgauge.operators.readings import station_districts
from airgauge.operators.skew import lookup_join
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.scratch import cached, work_folder
from airgauge.sources.tables import AppendTable, VersionedTable
from airgauge.streaming.job import FlushableJob, replay_log

PEAK_THRESHOLD_PPB = 100
CONFIRMATION_WINDOW = 30 * MINUTE

_PEAK_SCHEMA = {
    "message_id": "bigint",
    "sensor_id": "string",
    "district": "string",
    "date_time": "timestamp_ntz",
    "data_no2": "float",
}
_TIMED_PEAK_SCHEMA = {**_PEAK_SCHEMA, "enqueued_time": "timestamp_ntz"}
VERDICTS_SCHEMA = {**_PEAK_SCHEMA, "witnesses": "int", "confirmed": "boolean"}


def _with_confirming_sensors(peaks: DataFrame, districts: GroupOperations) -> DataFrame:
    peaks = districts.gather(peaks)
    time_col = F.col("enqueued_time")
    previous_end = F.lag("ends").over(
        Window.partitionBy("district", "sensor_id").orderBy("ends")
    )
    deltas = F.stack(F.lit(2), "starts", F.lit(1), "ends", F.lit(-1)).alias(
        "enqueued_time", "change"
    )
    boundary_events = (
        peaks.groupBy(
            "district",
            "sensor_id",
            period_index(time_col, 2 * CONFIRMATION_WINDOW).alias("slot"),
        )
        .agg(
            (F.min(time_col) - CONFIRMATION_WINDOW).alias("starts"),
            (F.max(time_col) + (CONFIRMATION_WINDOW + MICROSECOND)).alias("ends"),
        )
        .withColumn("starts", F.greatest("starts", previous_end))
        .select("district", "sensor_id", deltas)
    )
    # Boundary events have a null message id, so they sort before peaks with the same timestamp.
    timeline = peaks.withColumn("change", F.lit(0)).unionByName(
        boundary_events, allowMissingColumns=True
    )
    running_totals = districts.with_running_totals(
        timeline, [time_col, "message_id", "sensor_id"], vouching=F.col("change")
    )
    return running_totals.filter(F.isnotnull("message_id")).drop("change")


def with_confirmation_counts(peaks: DataFrame) -> DataFrame:
    """For each peak, count the other sensors in its district that have a peak within 30 minutes.

    Uses a sweep line to avoid a self-join. Each peak covers 30 minutes on either side, so a sensor's peaks in a
    one-hour bucket form one contiguous interval. Each interval emits +1 at its start and -1 at its end, and a
    running total per district gives the number of sensors covering any timestamp, including the peak's own.
    """
    other_sensor_count = (F.col("vouching") - 1).cast("int")
    peaks_with_counts = apply_by_group_size(
        peaks, ["district"], _with_confirming_sensors
    )
    return peaks_with_counts.withColumns(
        {"witnesses": other_sensor_count, "confirmed": other_sensor_count > 0}
    ).drop("vouching")


class PeakConfirmation(FlushableJob):
    """Appends each peak's confirmation result after 30 minutes, and evicts peaks from state after an hour."""

    def __init__(
        self,
        home: Folder,
        stations: DataFrame,
        limits: MeasurementLimits,
        zone: str = LOCAL_ZONE,
    ):
        super().__init__(home)
        self.verdicts = AppendTable(home / "verdicts", VERDICTS_SCHEMA)
        self.recent_peaks = VersionedTable(
            home / "recent_peaks", {**_TIMED_PEAK_SCHEMA, "judged": "boolean"}
        )
        self.districts = station_districts(stations)
        self.limits = limits
        self.zone = zone

    def plan(self, messages: DataFrame) -> DataFrame:
        return messages.select("message_id", "enqueued_time", "body")

    def write(self, batch: DataFrame, commit_id: str) -> None:
        time_col = F.col("enqueued_time")
        is_emitted = F.col("judged")
        stream_time = wall_time(batch.agg(F.max(time_col)).first()[0])
        is_due = time_col < stream_time - CONFIRMATION_WINDOW
        exceedances = decode(batch, self.zone).filter(
            self.limits.valid("NO2") > PEAK_THRESHOLD_PPB
        )
        new_peaks = lookup_join(exceedances, self.districts, ["sensor_id"]).select(
            *_TIMED_PEAK_SCHEMA, F.lit(False).alias("judged")
        )
        # A redelivered message arrives while the original is still in recent_peaks, so grouping deduplicates it.
        grouped_peaks = (
            self.recent_peaks.read().unionByName(new_peaks).groupBy(*_TIMED_PEAK_SCHEMA)
        )
        with cached(grouped_peaks.agg(F.bool_or(is_emitted).alias("judged"))) as peaks:
            self.verdicts.append(
                with_confirmation_counts(peaks).filter(is_due & ~is_emitted), commit_id
            )
            retained_peaks = peaks.filter(
                time_col >= stream_time - 2 * CONFIRMATION_WINDOW
            )
            self.recent_peaks.replace(
                retained_peaks.withColumn("judged", is_emitted | is_due), commit_id
            )


def stream_confirmed_exceedance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
    input_ended: bool = True,
) -> DataFrame:
    """Confirm each NO2 peak on the stream if another station in its district reports a peak within 30 minutes."""
    dataset = Dataset(spark, data_dir)
    job = PeakConfirmation(work_folder(spark, output), dataset.stations, dataset.limits)
    replay_log(dataset, job, slices, input_ended)
    return job.verdicts.read()
