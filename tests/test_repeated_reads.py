"""Test input scan counts for multi-output jobs and edge-case handling in their shared steps."""

import re

import pytest

from airgauge.functions.aqi import LEGACY
from airgauge.functions.measures import MeasurementLimits
from airgauge.quality.channels import find_frozen_runs
from airgauge.quality.validation import ValidatedTables
from airgauge.sources.folder import Folder
from airgauge.sources.schemas import (
    MESSAGES_SCHEMA,
    READINGS_SCHEMA,
    SCORE_HISTORY_SCHEMA,
    to_ddl,
)
from airgauge.sources.tables import AppendTable
from airgauge.streaming.score_changes import ScoreChanges
from airgauge.streaming.service import Service
from tests.compare import assert_rows
from tests.network import VALID_RANGES, at, make_raw_message, make_message, make_reading


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator incremented each time Spark reads one of its rows."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


@pytest.fixture
def readings(spark):
    return lambda *rows: spark.createDataFrame(rows, to_ddl(READINGS_SCHEMA))


@pytest.fixture
def messages(spark):
    return lambda *rows: spark.createDataFrame(rows, to_ddl(MESSAGES_SCHEMA))


@pytest.fixture
def set_aside(readings, messages, home):
    """Provide a function that runs a new service's pre-batch scoring hooks and returns its pre-stream readings snapshot."""
    readings_table = AppendTable(home / "stored", READINGS_SCHEMA)
    readings_table.append(
        readings(make_reading("a", at(-1)), make_reading("a", at(1))), "existing"
    )

    def initialize_service():
        service = Service(
            home, readings_table, AppendTable(home / "scores", SCORE_HISTORY_SCHEMA)
        )
        for hook in service.scoring.before_batch:
            hook(messages(make_message(1, "a", at(2))))
        return service.scoring.stored

    return initialize_service


def test_validation_scans_history_once_for_count_and_once_per_check(readings, home):
    history_df, rows_read = with_read_counter(
        readings(*(make_reading("a", at(hour)) for hour in range(30)))
    )
    ValidatedTables(home).rebuild(history_df, MeasurementLimits(VALID_RANGES), LEGACY)
    assert rows_read.value == 3 * 30


def test_rejected_values_query_prunes_valid_reading_partitions(
    readings, home, monkeypatch, capsys
):
    tables = ValidatedTables(home)
    monkeypatch.setattr(
        tables.rejected, "replace", lambda df, commit: df.explain("formatted")
    )
    tables.rebuild(
        readings(make_reading("a", at(1)), make_reading("a", at(2), CO=0.0)),
        MeasurementLimits(VALID_RANGES),
        LEGACY,
    )
    assert re.search("PartitionFilters: .*in_subset", capsys.readouterr().out)


def test_validation_handles_duplicates_null_timestamps_and_null_sensor_ids(
    readings, home, any_size
):
    valid = make_reading("a", at(1))
    invalid = make_reading("a", at(1, 30), CO=None, NO2=9999.0)
    duplicate_id = valid | {"data_o3": 0.0}
    null_timestamp = make_reading("a", None, SO2=-1.0)
    null_sensor_id = make_reading(None, at(1), CO=0.0)
    tables = ValidatedTables(home)
    tables.rebuild(
        readings(
            valid, valid, invalid, invalid, duplicate_id, null_timestamp, null_sensor_id
        ),
        MeasurementLimits(VALID_RANGES),
        LEGACY,
    )
    cleaned_df = tables.readings.read().select("date_time", "data_no2", "data_so2")
    assert_rows(
        cleaned_df,
        [(at(1), 20, 4), (at(1), 20, 4), (at(1, 30), None, 4), (None, 20, None)],
    )
    expected_rejections = [
        ("CO", "missing"),
        ("NO2", "out_of_range"),
        ("O3", "missing"),
        ("SO2", "out_of_range"),
    ]
    assert_rows(tables.rejected.read().select("pollutant", "flag"), expected_rejections)
    assert_rows(
        tables.hours.read().select("hour_start", "missing", "out_of_range", "kept"),
        [(at(1), 2, 1, 9)],
    )


def test_frozen_run_start_is_computed_once(readings, capsys):
    find_frozen_runs(
        readings(make_reading("a", at(1))),
        MeasurementLimits(VALID_RANGES),
        {"NO2": "data_no2"},
    ).explain("formatted")
    window_exprs = re.findall(
        r"\) Window\nInput .*\nArguments: (.*)", capsys.readouterr().out
    )
    # Expect one max() for the run's start position and one for its start time.
    assert "".join(window_exprs).count("max(") == 2


@pytest.mark.parametrize("min_readings", [1, 3])
def test_frozen_run_ends_on_value_change_but_not_on_gaps_or_duplicates(
    readings, any_size, min_readings
):
    levels = [5.0, 5.0, None, 5.0, 6.0, 5.0, 0.0, 5.0, 9999.0, 5.0, 5.0, 7.0, 8.0]
    series = [
        make_reading(sensor_id, at(hour), NO2=level)
        for hour, level in enumerate(levels)
        for sensor_id in ("a", "a", None)
    ]
    result = find_frozen_runs(
        readings(*series),
        MeasurementLimits(VALID_RANGES),
        {"NO2": "data_no2"},
        min_readings,
        min_hours=0,
    )
    runs = [
        (at(0), at(3), 3),
        (at(4), at(4), 1),
        (at(5), at(10), 4),
        (at(11), at(11), 1),
        (at(12), at(12), 1),
    ]
    assert_rows(
        result.select("first_time", "last_time", "readings"),
        [run for run in runs if run[2] >= min_readings],
    )


def test_live_scoring_scans_stored_lookback_once(
    readings, messages, home, monkeypatch, any_size
):
    lookback_df, rows_read = with_read_counter(
        readings(make_reading("a", at(1), CO=9.5), make_reading("a", at(10), NO2=54.0))
    )
    job = ScoreChanges(home, AppendTable(home / "stored", READINGS_SCHEMA), LEGACY)
    monkeypatch.setattr(job.stored, "read_between", lambda *args: lookback_df)
    job.write(job.plan(messages(make_message(1, "a", at(10, 5)))), "first")
    assert_rows(job.changes.read().select("co_aqi", "no2_aqi"), [(101, 51)])
    assert rows_read.value == 2


def test_live_scoring_handles_duplicates_late_messages_and_null_sensor_ids(
    readings, messages, home, any_size
):
    job = ScoreChanges(home, AppendTable(home / "stored", READINGS_SCHEMA), LEGACY)
    stored_readings = [
        make_reading("a", at(1), CO=9.5, NO2=None),
        make_reading(None, at(10), NO2=999.0),
        make_reading("a", None, CO=50.0),
    ]
    job.stored.append(readings(*stored_readings, *stored_readings), "existing")
    first_in_hour = make_message(3, "a", at(30, 5))
    unchanged = make_message(4, "a", at(30, 30))
    earlier_messages = [
        make_message(1, "a", at(10, 5)),
        make_message(2, "a", at(10, 6), CO=None),
    ]
    job.write(
        job.plan(
            messages(
                *earlier_messages,
                first_in_hour,
                first_in_hour,
                unchanged,
                make_raw_message(5, None, at(30), None)
            )
        ),
        "first",
    )
    job.write(job.plan(messages(unchanged, make_message(6, "a", at(30, 10)))), "second")
    job.write(job.plan(messages(first_in_hour)), "only_a_copy")
    assert_rows(
        job.changes.read().select("message_id", "general_aqi"), [(1, 101), (3, 18)]
    )
    assert_rows(
        job.view().select("sensor_id", "date_time", "general_aqi"),
        [("a", at(30, 30), 18)],
    )
    job.write(job.plan(messages(make_raw_message(7, None, at(31), None))), "nameless")
    assert_rows(job.view(), [])


def test_later_runs_skip_snapshot_files(set_aside):
    snapshot = set_aside()
    assert snapshot.read_between("date_time", at(-8), at(3)).count() == 2
    assert not snapshot.read_between("date_time", at(24), at(35)).inputFiles()


def test_snapshot_creation_recovers_from_crash(set_aside, monkeypatch):
    original_publish = Folder.publish

    def publish_then_crash(*args):
        original_publish(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Folder, "publish", publish_then_crash)
        set_aside()
    assert set_aside().read_between("date_time", at(-8), at(3)).count() == 2


def test_existing_unpartitioned_snapshot_is_reused(set_aside, readings, home):
    AppendTable(home / "readings_before_stream", READINGS_SCHEMA).append(
        readings(make_reading("a", at(-1))), "start"
    )
    assert_rows(
        set_aside().read_between("date_time", at(-8), at(3)).select("date_time"),
        [(at(-1),)],
    )
