"""Hub message streams, from either a live subscription or a stored log replayed in arrival order."""

import math
from collections.abc import Mapping
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from airgauge.functions.clock import MICROSECOND, as_wall_time, wall_time, whole_periods
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import MESSAGES_SCHEMA, conform_to_schema, to_ddl

FILE_FORMATS = ("parquet", "orc", "json")

# Maps each message column to an expression over Spark's Kafka source. The id is unique for up to 65,536 partitions.
KAFKA_COLUMNS = {
    "message_id": "`offset` * 65536 + `partition`",
    "shard": "`partition`",
    "enqueued_time": "`timestamp`",
    "device_id": "key",
    "body": "value",
}

REPLAY_BYTES_PER_CORE = 64 << 20

# Spark's minimum input split size, and the smaller size at which decoding already justifies a separate task.
_SPLIT_BYTES = 4 << 20
_DECODING_TASK_BYTES = 256 << 10

# A task writes one file for each slice it has rows for. Above this many files, a shuffle is cheaper.
MAX_FILES_PER_TASK = 16


def subscribe(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read messages from any installed streaming source. Pass addresses and credentials in ``options``.

    ``columns`` gives a SQL expression for each message column that the source names differently. Only ``body`` is
    required: messages without an arrival time get the timestamp of the micro-batch that reads them.
    """
    reader = spark.readStream.format(source_format).options(**options)
    if source_format in FILE_FORMATS:
        reader = reader.schema(to_ddl(MESSAGES_SCHEMA))
    return as_messages(
        reader.load(),
        {**(KAFKA_COLUMNS if source_format == "kafka" else {}), **(columns or {})},
    )


def open_source(spark: SparkSession, settings: Mapping[str, Any]) -> DataFrame:
    """Call :func:`subscribe` with the ``format`` and the optional ``options`` and ``columns`` from ``settings``."""
    return subscribe(
        spark, settings["format"], settings.get("options", {}), settings.get("columns")
    )


def as_messages(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Convert records to the message schema with UTC arrival times. A missing id defaults to a hash of the message."""

    def resolve_column(name: str) -> Column:
        return F.expr(
            columns.get(
                name, name if name == "body" or name in records.columns else "NULL"
            )
        ).alias(name)

    messages = records.select(*map(resolve_column, MESSAGES_SCHEMA))
    if isinstance(messages.schema["enqueued_time"].dataType, TimestampType):
        messages = messages.withColumn("enqueued_time", as_wall_time("enqueued_time"))
    arrival_time = F.coalesce("enqueued_time", as_wall_time(F.current_timestamp()))
    message_id = F.coalesce("message_id", F.xxhash64(arrival_time, "device_id", "body"))
    defaults = {
        "message_id": message_id,
        "shard": F.zeroifnull("shard"),
        "enqueued_time": arrival_time,
    }
    return conform_to_schema(messages, MESSAGES_SCHEMA).withColumns(defaults)


def repartition_for_decoding(messages: DataFrame, stored_bytes: int) -> DataFrame:
    """Repartition a log that is too small to give every core an input split. Larger logs are returned unchanged."""
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, stored_bytes // _DECODING_TASK_BYTES)
    return (
        messages.repartition(num_tasks)
        if num_tasks > math.ceil(stored_bytes / _SPLIT_BYTES)
        else messages
    )


class LogReplay:
    """Replays a stored message log as a stream. Later runs pick up only newly added files.

    The log is streamed in place if the job does not need ordering, or if it fits in one micro-batch. Otherwise its
    rows, which may be stored in any order, are first copied to ``work_dir`` in consecutive slices of arrival time,
    which bounds the state that a batch can create. ``slices`` overrides the computed number of slices.
    """

    def __init__(
        self,
        log: Folder,
        work_dir: Folder,
        slices: int | None = None,
        at_least: int = 1,
        in_order: bool = True,
    ):
        self._spark = log.spark
        self._log = log
        self._home = work_dir
        self._waiting = work_dir / "waiting"
        self._released = work_dir / "released"
        self._slices = slices
        self._at_least = at_least
        self._in_order = in_order
        self._batch_bytes = (
            REPLAY_BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        self._log_bytes = log.size()
        if (
            not self._waiting.exists()
            and not (work_dir / "in_place").exists()
            and self._slices_for(self._log_bytes) == 1
        ):
            work_dir.publish_text("in_place", log.path)
        # A resumed job must find the files listed in its checkpoint, so reuse the mode chosen on the first run.
        self._in_place = (work_dir / "in_place").exists()
        if (work_dir / "sealed").exists() and not set(self._files) <= set(
            (work_dir / "sealed").text().splitlines()
        ):
            raise ValueError(
                f"{log.path} has grown since its input was declared ended; see the option input_ended"
            )

    def stream(self) -> DataFrame:
        """Return a stream of the messages released so far."""
        # The streaming file source accepts a single file only as a glob pattern.
        parent, slash, name = self._log.path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}" if self._in_place else self._released.path
        reader = self._spark.readStream.schema(to_ddl(MESSAGES_SCHEMA))
        if not self._in_order:
            reader = reader.option("maxBytesPerTrigger", self._batch_bytes)
        messages = reader.parquet(path, recursiveFileLookup=True)
        return repartition_for_decoding(
            messages, self._log_bytes // self._slices_for(self._log_bytes)
        )

    def waiting_slices(self) -> list[Folder]:
        """Split any new log files into slices and return all slices pending release."""
        if self._in_place:
            return []
        self._released.make()
        intakes = [self._waiting / name for name in self._waiting.names("intake-")]
        processed_files = {
            file
            for intake in intakes
            for file in (intake / "_sources").text().splitlines()
        }
        if new_files := sorted(set(self._files) - processed_files):
            intakes.append(self._take_in(new_files, f"intake-{len(intakes):09d}"))
        return [intake / name for intake in intakes for name in intake.names("slice=")]

    def release(self, pending_slice: Folder) -> None:
        """Make a slice visible to the stream. It must be the first pending slice."""
        *_, intake, name = pending_slice.path.split("/")
        (self._released / intake).publish(pending_slice, name)

    def seal(self) -> None:
        """Mark the log as complete. A later replay in the same work directory raises an error if it finds new files."""
        if not (self._home / "sealed").exists():
            self._home.publish_text("sealed", "\n".join(self._files))

    def _read(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(to_ddl(MESSAGES_SCHEMA)).parquet(
            *paths, recursiveFileLookup=True
        )

    @cached_property
    def _files(self) -> list[str]:
        return [unquote(file) for file in self._read(self._log.path).inputFiles()]

    def _slices_for(self, size_bytes: int) -> int:
        return self._slices or max(
            self._at_least,
            math.ceil(size_bytes / self._batch_bytes) if self._in_order else 1,
        )

    def _take_in(self, files: list[str], name: str) -> Folder:
        """Slice ``files`` by arrival time, then publish the slices and their source file list in one atomic rename."""
        messages = self._read(*files)
        num_slices = self._slices_for(self._log_bytes * len(files) // len(self._files))
        min_time, max_time = messages.agg(
            F.min("enqueued_time"), F.max("enqueued_time")
        ).first()
        slice_duration = (
            (max_time - min_time) // num_slices + MICROSECOND
            if min_time
            else MICROSECOND
        )
        slice_index = whole_periods(
            F.col("enqueued_time") - wall_time(min_time), slice_duration
        )
        sliced = messages.withColumn(
            "slice", F.lpad(slice_index.cast("string"), 9, "0")
        )
        if num_slices > MAX_FILES_PER_TASK:
            sliced = sliced.hint("rebalance", "slice")
        staging_dir = self._waiting.new_staging()
        sliced.write.partitionBy("slice").parquet(staging_dir.path)
        staging_dir.publish_text("_sources", "\n".join(files))
        self._waiting.publish(staging_dir, name)
        return self._waiting / name
