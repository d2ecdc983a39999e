"""Run ingestion and scheduled scoring as concurrent queries over one arrival-ordered stream and existing tables."""

import threading
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airgauge.functions.aqi import LEGACY, AqiScheme
from airgauge.functions.clock import LOCAL_ZONE, truncate_to_hour
from airgauge.session import open_files
from airgauge.sources.dataset import Dataset
from airgauge.sources.folder import Folder
from airgauge.sources.hub import LogReplay, open_source
from airgauge.sources.schemas import (
    READINGS_SCHEMA,
    SCORE_HISTORY_SCHEMA,
    empty_dataframe,
)
from airgauge.sources.scratch import work_folder
from airgauge.sources.tables import AppendTable, Table
from airgauge.sources.targets import Settings, open_table
from airgauge.streaming.ingest import Ingest
from airgauge.streaming.scheduled_scoring import (
    RUN_MINUTES,
    ScheduledScoring,
    lookback_start,
)

_POLL_SECONDS = 0.2


def _get_prior_readings_table(folder: Folder) -> AppendTable:
    """Return the snapshot table for readings stored before the stream started.

    It is partitioned by day so runs can skip days outside the lookback window. An existing unpartitioned snapshot
    is reused.
    """
    unpartitioned = AppendTable(folder, READINGS_SCHEMA)
    return (
        unpartitioned
        if unpartitioned.holds("start")
        else AppendTable(
            folder, READINGS_SCHEMA, by_day="date_time", gathers_days=False
        )
    )


class Service:
    """Runs :class:`Ingest` and :class:`ScheduledScoring`, each with its own checkpoint under ``home``.

    Either job may be ahead of the other. Scoring consumes the stream directly, so reading the ingested rows from
    ``readings`` would double-count them. Before the first write, the service therefore snapshots the stored
    readings within the lookback window, and scoring reads that snapshot. If the table has other writers,
    use :class:`~airgauge.streaming.live_service.LiveService`.
    """

    def __init__(
        self,
        home: Folder,
        readings: Table,
        scores: Table,
        scheme: AqiScheme = LEGACY,
        zone: str = LOCAL_ZONE,
        run_minutes: float = RUN_MINUTES,
    ):
        self._earlier = _get_prior_readings_table(home / "readings_before_stream")
        self._lock = threading.Lock()
        self.ingest = Ingest(home / "ingest", readings, zone)
        self.scoring = ScheduledScoring(
            home / "scoring", self._earlier, scores, scheme, zone, run_minutes
        )
        for job in (self.ingest, self.scoring):
            job.before_batch.append(self._set_aside_earlier_readings)

    def serve(
        self,
        messages: DataFrame,
        ingest_interval: str = "1 minute",
        scoring_poll_interval: str = "5 minutes",
    ) -> None:
        """Run until either job stops or fails, then stop the other and propagate any failure."""
        self._run(
            messages,
            {"processingTime": ingest_interval},
            {"processingTime": scoring_poll_interval},
            ends_with=any,
        )

    def catch_up(self, messages: DataFrame) -> None:
        """Process all currently available messages, then stop. Failures in either job are propagated."""
        self._run(
            messages, {"availableNow": True}, {"availableNow": True}, ends_with=all
        )
        self.scoring.close_if_ended()

    def end_input(self) -> None:
        """Mark the next micro-batch as the end of input so that the final scoring run is triggered."""
        self.scoring.end_input()

    def _run(
        self,
        messages: DataFrame,
        ingest_trigger: dict,
        scoring_trigger: dict,
        ends_with: Callable[[Iterable], bool],
    ) -> None:
        queries: list[StreamingQuery] = []
        try:
            queries.append(self.ingest.start(messages, **ingest_trigger))
            queries.append(self.scoring.start(messages, **scoring_trigger))
            # Poll each query in turn so a failure in one is raised while the other is still running.
            while not ends_with(
                [query.awaitTermination(_POLL_SECONDS) for query in queries]
            ):
                pass
        finally:
            for query in queries:
                query.stop()

    def _set_aside_earlier_readings(self, batch_df: DataFrame) -> None:
        with self._lock:
            if self._earlier.holds("start"):
                # Retrying the append moves into place any day partitions left behind by a crash.
                self._earlier.append(
                    empty_dataframe(batch_df.sparkSession, READINGS_SCHEMA), "start"
                )
            elif min_enqueued_time := batch_df.agg(F.min("enqueued_time")).first()[0]:
                lookback_df = self.ingest.readings.read_between(
                    "date_time", lookback_start(min_enqueued_time, self.scoring.zone)
                )
                with open_files(lookback_df.sparkSession, 2):
                    self._earlier.append(lookback_df, "start")


def summarize_hourly_outputs(readings: DataFrame, scores: DataFrame) -> DataFrame:
    """Return hourly row counts, sensor counts and peak NO2 or AQI for both tables, to compare two runs cheaply."""

    def aggregate_by_hour(
        df: DataFrame, table_name: str, time_col: str, value_col: str
    ) -> DataFrame:
        return df.groupBy(
            F.lit(table_name).alias("table_name"),
            truncate_to_hour(time_col).alias("hour_start"),
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.max(F.col(value_col).cast("double")).alias("peak"),
        )

    readings_summary = aggregate_by_hour(readings, "readings", "date_time", "data_no2")
    return readings_summary.union(
        aggregate_by_hour(scores, "scores", "measure_window_end", "general_aqi")
    )


def ingest_and_score_service(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slices: int | None = None,
    zone: str = LOCAL_ZONE,
    input_ended: bool = True,
    source: Settings | None = None,
    readings_target: Settings | None = None,
    scores_target: Settings | None = None,
) -> DataFrame:
    """Run the service on copies of the tables, restart it midway, and return an hourly summary of its outputs."""
    dataset = Dataset(spark, data_dir)
    home = work_folder(spark, output)
    readings = open_table(
        spark, readings_target or {"path": (home / "readings").path}, READINGS_SCHEMA
    )
    scores = open_table(
        spark, scores_target or {"path": (home / "scores").path}, SCORE_HISTORY_SCHEMA
    )
    readings.append(dataset.readings, "existing")
    scores.append(dataset.score_history, "existing")
    service = Service(home, readings, scores, dataset.scheme(), zone)
    if source:
        messages = open_source(spark, source)
        service.catch_up(messages)
    else:
        replay = LogReplay(
            dataset.location("hub_messages"), home / "replay", slices, at_least=2
        )
        pending_slices = replay.waiting_slices()
        messages = replay.stream()
        for index, log_slice in enumerate(pending_slices):
            if index:
                service.catch_up(messages)
            replay.release(log_slice)
        if input_ended:
            replay.seal()
    if input_ended:
        service.end_input()
    service.catch_up(messages)
    return summarize_hourly_outputs(readings.read(), scores.read())
