"""Streaming ingestion jobs that append, deduplicate, validate or archive readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airgauge.functions.clock import LOCAL_ZONE, to_date
from airgauge.functions.columns import any_of, is_finite
from airgauge.functions.measures import MEASURES, POLLUTANTS, MeasurementLimits
from airgauge.operators.decode import as_readings, decode, parse_bodies, with_entry_uid
from airgauge.operators.readings import first_row_per_key
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import (
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    conform_to_schema,
    to_ddl,
)
from airgauge.sources.scratch import work_folder
from airgauge.sources.tables import AppendTable, Table
from airgauge.sources.targets import Settings, open_table
from airgauge.streaming.job import Job, StreamJob, replay_log, consume_messages

TRACED_READINGS_SCHEMA = {**READINGS_SCHEMA, "message_id": "bigint"}
ACCEPTED_SCHEMA = {**TRACED_READINGS_SCHEMA, "body_bytes": "int"}
QUARANTINE_SCHEMA = {
    **MESSAGES_SCHEMA,
    "sensor_id": "string",
    "verdict": "string",
    "body_bytes": "int",
}
ARCHIVE_SCHEMA = {
    "message_id": "bigint",
    "device_time": "timestamp_ntz",
    "sensor_id": "string",
    **dict.fromkeys(("co", "so2", "o3", "no2", "temperature", "humidity"), "double"),
    "reading_date": "date",
}


class Ingest(StreamJob):
    """Appends one reading per message, timestamped by arrival time. Stateless and requires no shuffle."""

    needs_arrival_order = False

    def __init__(self, home: Folder, readings: Table, zone: str = LOCAL_ZONE):
        super().__init__(home)
        self.readings = readings
        self.zone = zone

    def plan(self, messages: DataFrame) -> DataFrame:
        return messages.select("enqueued_time", "body")

    def write(self, batch: DataFrame, commit_id: str) -> None:
        self.readings.append(with_entry_uid(decode(batch, self.zone)), commit_id)


class DeduplicatingIngest(StreamJob):
    """Timestamps readings by device time, so a resent reading has the same hash, and keeps the first arrival.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound them. Each batch is instead deduplicated
    against the target table, reading only the date partitions that its readings fall in.
    """

    def __init__(self, home: Folder, zone: str = LOCAL_ZONE):
        super().__init__(home)
        self.readings = AppendTable(
            home / "readings", TRACED_READINGS_SCHEMA, by_day="date_time"
        )
        self.zone = zone

    def plan(self, messages: DataFrame) -> DataFrame:
        return with_entry_uid(decode(messages, self.zone, "device")).select(
            *TRACED_READINGS_SCHEMA, "enqueued_time"
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        self.readings.append_new(
            first_row_per_key(batch, ["entry_uid"], "enqueued_time", "message_id"),
            "entry_uid",
            commit_id,
        )


def verdict(limits: MeasurementLimits) -> Column:
    """Return the first validation error for a parsed message, or ``accepted`` if it passes all checks."""
    return (
        F.when(F.zeroifnull(F.length("body")) == 0, "empty_body")
        .when(~F.col("is_object"), "not_json")
        .when(F.isnull("sensor_id") | (F.col("sensor_id") == ""), "no_device")
        .when(F.coalesce(*POLLUTANTS).isNull(), "no_pollutant")
        .when(any_of(~is_finite(name) for name in MEASURES), "not_finite")
        .when(any_of(~limits.within(name, name) for name in MEASURES), "out_of_range")
        .otherwise("accepted")
    )


class ValidatingIngest(StreamJob):
    """Stores each message once: decoded if valid, otherwise quarantined unchanged with the rejection reason."""

    keeps_batch = True
    needs_arrival_order = False

    def __init__(self, home: Folder, limits: MeasurementLimits, zone: str = LOCAL_ZONE):
        super().__init__(home)
        self.readings = AppendTable(
            home / "readings", ACCEPTED_SCHEMA, by_day="date_time"
        )
        self.quarantine = AppendTable(
            home / "quarantine", QUARANTINE_SCHEMA, by_day="enqueued_time"
        )
        self.limits = limits
        self.zone = zone

    def plan(self, messages: DataFrame) -> DataFrame:
        parsed = parse_bodies(messages, device_time=False)
        validated = parsed.withColumns(
            {"verdict": verdict(self.limits), "body_bytes": F.length("body")}
        )
        rejected_body = F.when(F.col("verdict") != "accepted", F.col("body"))
        return as_readings(validated, "enqueued_time", self.zone).withColumn(
            "body", rejected_body
        )

    def write(self, batch: DataFrame, commit_id: str) -> None:
        is_accepted = F.col("verdict") == "accepted"
        accepted = (
            batch.filter(is_accepted).drop("shard", "device_id", "body").distinct()
        )
        self.readings.append_new(with_entry_uid(accepted), "message_id", commit_id)
        self.quarantine.append_new(
            batch.filter(~is_accepted).select(*QUARANTINE_SCHEMA).distinct(),
            "message_id",
            commit_id,
        )

    def verdicts(self) -> DataFrame:
        """Return the validation result of every message, accepted or quarantined."""
        columns = ["message_id", "verdict", "sensor_id", "body_bytes"]
        accepted = self.readings.read().withColumn("verdict", F.lit("accepted"))
        return accepted.select(columns).union(self.quarantine.read().select(columns))


class Archive(Job):
    """Writes raw values to Parquet through Spark's file sink, partitioned by UTC device date."""

    needs_arrival_order = False

    def __init__(self, home: Folder):
        super().__init__(home)
        self.folder = home / "archive"

    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        parsed = parse_bodies(messages).withColumnsRenamed(
            {name: name.lower() for name in POLLUTANTS}
        )
        archive_df = conform_to_schema(
            parsed.withColumn("reading_date", to_date("device_time")), ARCHIVE_SCHEMA
        )
        return self.writer(archive_df, trigger).start(
            self.folder.path, "parquet", partitionBy="reading_date"
        )

    def read(self) -> DataFrame:
        """Read the archive's committed files."""
        return self.home.spark.read.schema(to_ddl(ARCHIVE_SCHEMA)).parquet(
            self.folder.path
        )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
    source: Settings | None = None,
    target: Settings | None = None,
) -> DataFrame:
    """Decode the message stream and append every reading to a readings table."""
    home = work_folder(spark, output)
    job = Ingest(
        home,
        open_table(
            spark, target or {"path": (home / "readings").path}, READINGS_SCHEMA
        ),
    )
    consume_messages(Dataset(spark, data_dir), job, source, slices)
    return job.readings.read()


def stream_device_time_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Ingest by device time, keeping only the first arrival of each reading."""
    job = DeduplicatingIngest(work_folder(spark, output))
    replay_log(Dataset(spark, data_dir), job, slices)
    return job.readings.read()


def ingest_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Ingest valid messages, quarantine invalid ones, and return each message's validation result."""
    dataset = Dataset(spark, data_dir)
    job = ValidatingIngest(work_folder(spark, output), dataset.limits)
    replay_log(dataset, job, slices)
    return job.verdicts()


def archive_by_date(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Archive the message stream by device date, without downcasting values or filling nulls."""
    job = Archive(work_folder(spark, output))
    replay_log(Dataset(spark, data_dir), job, slices)
    return job.read()
