"""Tests for the intermediate output of streaming jobs before their input ends."""

import time
from datetime import UTC, date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from airgauge.functions.aqi import LEGACY
from airgauge.functions.measures import MeasurementLimits
from airgauge.sources.folder import Folder
from airgauge.sources.hub import KAFKA_COLUMNS, LogReplay, as_messages, subscribe
from airgauge.sources.schemas import (
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    SCORE_HISTORY_SCHEMA,
    STATIONS_SCHEMA,
    to_ddl,
)
from airgauge.sources.tables import AppendTable
from airgauge.streaming.alerts import Alerts
from airgauge.streaming.closed_windows import DailyScores, FinalScores
from airgauge.streaming.ingest import (
    Archive,
    DeduplicatingIngest,
    Ingest,
    ValidatingIngest,
)
from airgauge.streaming.live_views import LastSeen, LiveScores
from airgauge.streaming.peaks import PeakConfirmation
from airgauge.streaming.score_changes import ScoreChanges
from airgauge.streaming.service import Service
from airgauge.streaming.uptime import Uptime
from tests.compare import assert_rows
from tests.network import (
    VALID_RANGES,
    at,
    make_raw_message,
    make_message,
    make_reading,
    station,
    write_table,
)


class FakeHub:
    """A fake message hub backed by a directory of Parquet files."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.stream = subscribe(spark, "parquet", {"path": str(folder)})
        self._files = (folder / f"{index}.parquet" for index in count())

    def send(self, *messages):
        write_table(next(self._files), MESSAGES_SCHEMA, messages)

    def feed(self, job, *messages):
        """Send the messages and run the job until all available input is processed."""
        self.send(*messages)
        job.catch_up(self.stream)


@pytest.fixture
def hub(spark, tmp_path):
    return FakeHub(spark, tmp_path / "hub")


@pytest.fixture
def stored(spark, home):
    table = AppendTable(home / "stored", READINGS_SCHEMA)
    table.append(
        spark.createDataFrame(
            [make_reading("a", at(1), CO=9.5)], to_ddl(READINGS_SCHEMA)
        ),
        "existing",
    )
    return table


def test_hourly_window_closes_ten_minutes_after_window_end(hub, home, stored):
    job = FinalScores(home, stored, LEGACY)
    hub.feed(job, make_message(1, "a", at(10, 30)), make_message(2, "a", at(11, 9, 59)))
    assert_rows(job.scores.read(), [])
    hub.feed(job, make_raw_message(3, None, at(11, 10), None))
    assert_rows(
        job.scores.read().select("sensor_id", "measure_window_end", "general_aqi"),
        [("a", at(10), 101)],
    )


def test_daily_window_closes_59_minutes_after_midnight(hub, home):
    job = DailyScores(home, LEGACY)
    hub.feed(
        job, make_message(1, "a", at(23), NO2=101), make_message(2, "a", at(24, 58))
    )
    assert_rows(job.days.read(), [])
    hub.feed(job, make_message(3, "b", at(24, 59)))
    assert_rows(job.days.read(), [("a", date(2024, 3, 4), 1, 1, 101, 101)])


def test_live_view_shows_open_windows_and_evicts_closed_window_state(hub, home):
    job = LastSeen(home)
    hub.feed(job, make_message(1, "a", at(10, 5)))
    assert_rows(
        job.view.read().select("sensor_id", "max_date_time"), [("a", at(10, 5))]
    )
    hub.send(make_message(2, "a", at(10, 50)), make_message(3, "b", at(11, 1)))
    query = job.start(hub.stream, availableNow=True)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert_rows(
        job.view.read().select("sensor_id", "max_date_time"),
        [("a", at(10, 50)), ("b", at(11, 1))],
    )


def test_alerts_emit_raised_and_cleared_events(hub, home):
    job = Alerts(home, LEGACY)
    hub.feed(
        job, make_message(1, "a", at(1), NO2=360), make_message(2, "a", at(2), NO2=361)
    )
    raised_event = ("raised", "a", 2, at(2), None, 1, 151)
    assert_rows(job.events.read(), [raised_event])
    hub.feed(
        job,
        make_message(2, "a", at(2), NO2=361),
        make_message(3, "a", at(3), NO2=650),
        make_message(4, "a", at(4), NO2=101),
    )
    assert_rows(job.events.read(), [raised_event])
    hub.feed(job, make_message(5, "a", at(5), NO2=100))
    assert_rows(
        job.events.read(), [raised_event, ("cleared", "a", 2, at(2), at(5), 3, 201)]
    )


def test_unrelated_messages_trigger_silent_device_detection(hub, home):
    job = Uptime(home)
    hub.feed(job, make_message(1, "a", at(1)), make_message(2, "b", at(2, 30)))
    assert_rows(job.silences.read(), [])
    hub.feed(job, make_raw_message(3, None, at(2, 30, 0.000001), None))
    assert_rows(
        job.read().select("device_id", "went_silent"), [("a", True), ("b", False)]
    )


def test_peak_is_evaluated_after_30_minutes_then_evicted(spark, hub, home):
    stations_df = spark.createDataFrame(
        [station("a"), station("b")], to_ddl(STATIONS_SCHEMA)
    )
    job = PeakConfirmation(home, stations_df, MeasurementLimits(VALID_RANGES))
    hub.feed(job, make_message(1, "a", at(1), NO2=200), make_message(2, "a", at(1, 30)))
    assert_rows(job.verdicts.read(), [])
    hub.feed(
        job,
        make_message(3, "b", at(1, 30), NO2=200),
        make_message(4, "a", at(2, 0, 1), NO2=200),
    )
    assert_rows(job.verdicts.read().select("message_id", "witnesses"), [(1, 1), (3, 1)])
    assert_rows(job.recent_peaks.read().select("message_id"), [(3,), (4,)])


def test_deduplicates_reading_resent_a_year_later(hub, home):
    job = DeduplicatingIngest(home)
    hub.feed(job, make_message(1, "a", at(1)))
    hub.feed(
        job,
        make_message(2, "a", at(9000), sent=at(1)),
        make_message(3, "a", at(9000), sent=at(2)),
    )
    assert_rows(job.readings.read().select("message_id"), [(1,), (3,)])


def test_quarantine_preserves_raw_body(hub, home):
    # The malformed body is synthetic test data.
    job = ValidatingIngest(home, MeasurementLimits(VALID_RANGES))
    malformed_message = make_raw_message(2, "a", at(1), b"\xff{cut")
    for _ in range(2):
        hub.feed(job, make_message(1, "a", at(1)), malformed_message)
    assert_rows(job.readings.read().select("message_id", "data_no2"), [(1, 20)])
    assert_rows(
        job.quarantine.read().select("verdict", "body"),
        [("not_json", malformed_message["body"])],
    )


def test_archive_writes_late_rows_to_reading_date_partition(hub, home):
    job = Archive(home)
    hub.feed(job, make_message(1, "a", at(1)), make_raw_message(2, "a", at(1), None))
    hub.feed(job, make_message(3, "a", at(50), sent=at(2)))
    assert job.folder.names("reading_date=") == [
        "reading_date=2024-03-04",
        "reading_date=__HIVE_DEFAULT_PARTITION__",
    ]
    assert_rows(job.read().select("message_id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize("ahead", ["ingest", "scoring"])
def test_service_counts_reading_once_regardless_of_job_order(
    spark, hub, home, stored, ahead
):
    scores = AppendTable(home / "scores", SCORE_HISTORY_SCHEMA)
    service = Service(home, stored, scores)
    hub.feed(
        getattr(service, ahead),
        make_message(1, "a", at(1, 5), temperature=30),
        make_message(2, "b", at(2)),
    )
    service.catch_up(hub.stream)
    assert_rows(
        scores.read().select("sensor_id", "general_aqi", "temp_avg"), [("a", "101", 25)]
    )
    assert stored.read().count() == 3


@pytest.mark.parametrize("broken", ["readings", "scores"])
def test_service_stops_when_either_job_fails(
    spark, hub, home, stored, monkeypatch, broken
):
    def fail_append(rows, commit):
        raise OSError("table is read-only")

    tables = {
        "readings": stored,
        "scores": AppendTable(home / "scores", SCORE_HISTORY_SCHEMA),
    }
    monkeypatch.setattr(tables[broken], "append", fail_append)
    hub.send(make_message(1, "a", at(1)), make_message(2, "a", at(2)))
    with pytest.raises(StreamingQueryException, match="read-only"):
        Service(home, **tables).serve(hub.stream)
    assert not spark.streams.active


def test_enqueued_time_can_use_batch_processing_time(spark, hub, home, tmp_path):
    job = Ingest(home, AppendTable(home / "readings", READINGS_SCHEMA), zone="UTC")
    hub.send(make_message(1, "a", at(1)), make_message(2, "b", at(2)))
    job.catch_up(
        subscribe(
            spark,
            "parquet",
            {"path": str(tmp_path / "hub")},
            {"enqueued_time": "current_timestamp()"},
        )
    )
    (batch_time,) = {row.date_time for row in job.readings.read().collect()}
    assert abs(datetime.now(UTC) - batch_time.replace(tzinfo=UTC)) < timedelta(
        minutes=5
    )


def test_converts_kafka_records_to_messages_with_utc_timestamps(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    kafka_df = spark.sql(
        "SELECT 5L AS `offset`, 2 AS `partition`, TIMESTAMP '2024-03-04 12:00:00Z' AS `timestamp`, "
        "binary('a') AS key, binary('[]') AS value"
    )
    assert_rows(
        as_messages(kafka_df, KAFKA_COLUMNS), [(5 * 65536 + 2, 2, at(12), "a", b"[]")]
    )


def test_source_requires_only_body_column(spark):
    (row,) = as_messages(spark.sql("SELECT '{}' AS body"), {}).collect()
    assert row.body == b"{}" and None not in (row.message_id, row.shard)
    assert abs(datetime.now(UTC) - row.enqueued_time.replace(tzinfo=UTC)) < timedelta(
        minutes=5
    )


def test_job_fails_on_message_after_end_of_input(hub, home):
    job = DailyScores(home, LEGACY)
    job.end_input()
    hub.feed(job, make_message(1, "a", at(1)))
    with pytest.raises(StreamingQueryException, match="after its input had ended"):
        hub.feed(job, make_message(2, "a", at(2)))


def test_uptime_deduplicates_message_redelivered_days_later(hub, home):
    job = Uptime(home)
    first_message = make_message(1, "a", at(1))
    hub.feed(job, first_message, make_message(2, "b", at(100)))
    hub.feed(job, first_message, make_message(3, "b", at(101)))
    assert_rows(job.read().select("device_id", "messages"), [("a", 1), ("b", 2)])


def test_live_hour_filter_is_pushed_down_to_scan(
    spark, hub, home, stored, tmp_path, capsys
):
    hub.send(make_message(1, "a", at(5)))
    replay = LogReplay(Folder(spark, str(tmp_path / "hub")), home / "replay")
    query = LiveScores(home, stored.read(), at(1), LEGACY).start(
        replay.stream(), availableNow=True
    )
    query.awaitTermination()
    query.explain()
    assert (
        "GreaterThanOrEqual(enqueued_time,2024-03-04T07:00)"
        in capsys.readouterr().out.split("PushedFilters")[1]
    )


def test_score_view_advances_to_latest_hour(hub, home, stored):
    job = ScoreChanges(home, stored, LEGACY)
    view_columns = ["sensor_id", "hour_start", "no2_aqi", "co_aqi"]
    hub.send(
        make_message(1, "a", at(10, 5), NO2=54),
        make_message(2, "a", at(10, 6)),
        make_message(3, "b", at(10, 7)),
    )
    query = job.start(hub.stream)
    try:
        query.processAllAvailable()
        assert_rows(
            job.view().select(view_columns),
            [("a", at(10), 51, 101), ("b", at(10), 18, 17)],
        )
        hub.send(
            make_message(4, "a", at(10, 8)),
            make_message(5, "a", at(11)),
            make_message(6, "a", at(21)),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.view().select(view_columns), [("a", at(21), 18, 17)])
    assert_rows(
        job.changes.read().select("message_id", "general_aqi"),
        [(1, 101), (3, 18), (5, 18), (6, 18)],
    )
    assert_rows(job.open_hours.read().select("hour_start"), [(at(11),), (at(21),)])
