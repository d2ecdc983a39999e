"""Base classes and helpers for streaming jobs: checkpointing, idempotent commits and end-of-input handling."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airgauge.functions.clock import as_event_time
from airgauge.functions.columns import ColumnOrName
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.hub import LogReplay, open_source
from airgauge.sources.scratch import cached, short_lived_scratch
from airgauge.sources.targets import Settings

END_OF_INPUT = datetime(9000, 1, 1)


def with_watermark(df: DataFrame, time_col: ColumnOrName, delay: str) -> DataFrame:
    """Derive ``event_time`` from a wall-clock timestamp and set a watermark on it with the given ``delay``."""
    return df.withColumn("event_time", as_event_time(time_col)).withWatermark(
        "event_time", delay
    )


class Job(ABC):
    """A resumable query over hub messages. ``home`` is the job's directory for its checkpoint and tables."""

    needs_arrival_order = True

    def __init__(self, home: Folder):
        self.home = home

    @abstractmethod
    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to Spark, e.g. ``processingTime="1 minute"``."""

    def catch_up(self, messages: DataFrame) -> None:
        """Process all available messages, then stop. Startup and batch errors propagate to the caller."""
        query = self.start(messages, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def writer(self, stream: DataFrame, trigger: dict) -> DataStreamWriter:
        """Return a writer for ``stream`` configured with the job's query name, checkpoint location and trigger."""
        named_writer = stream.writeStream.queryName(
            f"{type(self).__name__} at {self.home.path}"
        )
        writer = named_writer.option(
            "checkpointLocation", (self.home / "checkpoint").path
        )
        return writer.trigger(**trigger) if trigger else writer


class StreamJob(Job):
    """A ``foreachBatch`` job: :meth:`plan` defines the streaming query and :meth:`write` stores each micro-batch.

    A replayed batch gets the same commit id, and tables skip commits they have already applied, giving
    exactly-once writes. A job that keeps state in a table must update it after all writes that depend on it.

    With ``keeps_batch``, each batch is cached and fully materialized before it is written, and skipped if empty.
    This is required for plans with stateful operators, and avoids recomputation if ``write`` reuses the batch.
    """

    output_mode = "append"
    keeps_batch = False

    def __init__(self, home: Folder):
        super().__init__(home)
        self.before_batch: list[Callable[[DataFrame], None]] = []

    @abstractmethod
    def plan(self, messages: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write`."""

    @abstractmethod
    def write(self, batch: DataFrame, commit_id: str) -> None:
        """Store the results of one micro-batch."""

    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        # The query id is stable across restarts, but the first batch may begin before start() returns it.
        query_id: Future[str] = Future()
        writer = self.writer(self.plan(messages), trigger).outputMode(self.output_mode)
        query = writer.foreachBatch(
            lambda batch, batch_id: self._take(batch, f"{query_id.result()}-{batch_id}")
        ).start()
        query_id.set_result(query.id)
        return query

    @short_lived_scratch()
    def _take(self, batch: DataFrame, commit_id: str) -> None:
        for hook in self.before_batch:
            hook(batch)
        if not self.keeps_batch:
            self.write(batch, commit_id)
            return
        with cached(batch):
            if batch.count():
                self.write(batch, commit_id)


class FlushableJob(StreamJob):
    """A job that buffers results until stream time passes the end of their window.

    Stream time advances only when messages arrive. To flush pending results, :meth:`end_input` sends a sentinel
    with timestamp ``END_OF_INPUT`` and no body over a side stream. Once the sentinel is processed, the job is
    closed: any further message raises an error, since it would otherwise be dropped as late data.
    """

    def __init__(self, home: Folder):
        super().__init__(home)
        self._ticks = home / "ticks"

    def end_input(self) -> None:
        """Publish the end-of-input sentinel. No messages may arrive after the next micro-batch."""
        if not (self._ticks / "end").exists():
            self._ticks.publish_text("end", END_OF_INPUT.isoformat())

    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        if (self.home / "closed").exists():
            closed_error = F.raise_error(
                f"the job at {self.home.path} was given a message after its input had ended"
            )
            messages = messages.filter(
                F.when(F.isnotnull("message_id"), closed_error).isNull()
            )
        self._ticks.make()
        sentinel_lines = messages.sparkSession.readStream.text(self._ticks.path)
        sentinels = sentinel_lines.select(
            F.col("value").cast("timestamp_ntz").alias("enqueued_time")
        )
        return super().start(
            messages.unionByName(sentinels, allowMissingColumns=True), **trigger
        )

    def catch_up(self, messages: DataFrame) -> None:
        super().catch_up(messages)
        self.close_if_ended()

    def close_if_ended(self) -> None:
        """Mark the job as closed if its input has ended. Call only after all available input is processed."""
        if (self._ticks / "end").exists() and not (self.home / "closed").exists():
            self.home.publish_text("closed", "")


def replay_log(
    dataset: Dataset, job: Job, slices: int | None = None, input_ended: bool = True
) -> None:
    """Run a job over the unprocessed messages in the stored log.

    If ``input_ended`` is true, a :class:`FlushableJob` then flushes its pending results and is closed. Otherwise,
    it keeps them buffered for the next call. Other jobs can always be resumed.
    """
    log = dataset.location("hub_messages")
    replay = LogReplay(
        log, job.home / "replay", slices, in_order=job.needs_arrival_order
    )
    pending_slices = replay.waiting_slices()
    if len(pending_slices) > 1:
        query = job.start(replay.stream())
        try:
            for log_slice in pending_slices[:-1]:
                query.processAllAvailable()
                replay.release(log_slice)
            query.processAllAvailable()
        finally:
            query.stop()
    # Release the last slice while no query is running, so the end-of-input sentinel cannot be processed before it.
    if pending_slices:
        replay.release(pending_slices[-1])
    if input_ended and isinstance(job, FlushableJob):
        replay.seal()
        job.end_input()
    job.catch_up(replay.stream())


def consume_messages(
    dataset: Dataset, job: Job, source: Settings | None, slices: int | None = None
) -> None:
    """Run a job over the messages available from ``source``, or replay the stored log if no source is given."""
    if source:
        job.catch_up(open_source(dataset.spark, source))
    else:
        replay_log(dataset, job, slices)
