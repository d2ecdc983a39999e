"""Message deduplication for jobs that must process each message once despite at-least-once delivery."""

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgauge.functions.clock import MICROSECOND
from airgauge.sources.folder import Folder
from airgauge.sources.scratch import cached, materialize
from airgauge.sources.tables import AppendTable
from airgauge.streaming.job import StreamJob

_DELIVERY_SCHEMA = {"message_id": "bigint", "enqueued_time": "timestamp_ntz"}


class DeduplicatingJob(StreamJob):
    """Deduplicates messages before :meth:`advance`. The plan must retain ``message_id`` and ``enqueued_time``.

    Duplicates share an arrival time however late they are redelivered, so each batch is checked only against the
    stored ids in its own time range. Spark's built-in streaming deduplication would shuffle all duplicates of a
    message to one task and drop out-of-order messages.
    """

    def __init__(self, home: Folder):
        super().__init__(home)
        self._delivered = AppendTable(
            home / "deliveries",
            _DELIVERY_SCHEMA,
            by_day="enqueued_time",
            gathers_days=False,
        )

    @abstractmethod
    def advance(
        self, messages: DataFrame, stream_time: datetime, commit_id: str
    ) -> None:
        """Process a batch's new messages and write the results. ``stream_time`` is their latest arrival time."""

    def write(self, batch: DataFrame, commit_id: str) -> None:
        with cached(batch.distinct()) as deduplicated:
            min_time, max_time = deduplicated.agg(
                F.min("enqueued_time"), F.max("enqueued_time")
            ).first()
            if min_time is None:
                return
            seen_ids = self._delivered.read_between(
                "enqueued_time", min_time - MICROSECOND, max_time + MICROSECOND
            )
            new_messages, stream_time = deduplicated, max_time
            if not seen_ids.isEmpty():
                new_messages = materialize(
                    deduplicated.join(seen_ids, list(_DELIVERY_SCHEMA), "left_anti")
                )
                stream_time = new_messages.agg(F.max("enqueued_time")).first()[0]
            if stream_time:
                self.advance(new_messages, stream_time, commit_id)
                self._delivered.append(new_messages, commit_id)
