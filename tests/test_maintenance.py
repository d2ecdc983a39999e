"""Tests for the tables written by maintenance jobs, including interrupted and repeated runs."""

import json
from pathlib import Path

import pytest

from airgauge import maintenance, quality
from airgauge.maintenance.readings_table import TieredReadings
from airgauge.maintenance.rebuild import RebuiltLog
from airgauge.maintenance.rescore import get_hourly_aqi_table
from airgauge.quality.validation import ValidatedTables
from airgauge.sources.schemas import READINGS_SCHEMA, SCORE_HISTORY_SCHEMA, to_ddl
from airgauge.sources.tables import VersionedTable
from tests.compare import assert_rows
from tests.network import (
    at,
    make_raw_message,
    make_message,
    make_reading,
    station,
    make_stored_score,
    write_network,
)


def test_compaction_compares_scores_numerically_and_quarantines_empty_rows(
    spark, tmp_path, home
):
    history = [make_stored_score("a", at(1), aqi) for aqi in (9, 100, 100)] + [
        make_stored_score("a", None, 0)
    ]
    compacted_df = maintenance.scores_compact(
        spark, write_network(tmp_path, processed_history=history), home.path
    )
    assert_rows(
        compacted_df.select("general_aqi", "stored_rows", "versions"), [(100, 3, 2)]
    )
    assert_rows(
        VersionedTable(home / "empty_scores", SCORE_HISTORY_SCHEMA)
        .read()
        .select("general_aqi"),
        [("0",)],
    )


def test_retention_runs_incrementally_on_its_own_raw_table(spark, home):
    def make_readings_df(*days):
        return spark.createDataFrame(
            [make_reading("a", at(24 * day)) for day in days], to_ddl(READINGS_SCHEMA)
        )

    tiers = TieredReadings(home)
    tiers.expire(make_readings_df(0, 0, 1, 2, 3))
    raw_folders = tiers.raw.current_folders()
    summary_folders = tiers.summaries.current_folders()
    tiers.expire(tiers.raw.read().union(make_readings_df(4)))
    assert (
        tiers.raw.current_folders()[1:] == raw_folders[1:]
        and tiers.summaries.current_folders()[1:] == summary_folders
    )
    assert tiers.expired_folders() == raw_folders[:1]
    assert_rows(tiers.raw.read().select("date_time"), [(at(48),), (at(72),), (at(96),)])
    assert_rows(
        tiers.daily_view().select("tier", "readings"),
        [("summary", 2), ("summary", 1), *[("raw", 1)] * 3],
    )


def test_rescoring_updates_only_hours_affected_by_late_reading(spark, tmp_path, home):
    readings = [make_reading("a", at(hour)) for hour in (-30, 0, 1, 10, 11)] + [
        make_reading("b", at(1))
    ]
    data_dir = write_network(
        tmp_path,
        iot_data=readings,
        hub_messages=[make_message(1, "a", at(20), sent=at(1), CO=9.5)],
    )
    changes_df = maintenance.late_arrival_rescore(spark, data_dir, home.path)
    assert_rows(changes_df, [("a", at(1), 1, 18, 101), ("a", at(10), 1, 18, 101)])
    unchanged = [
        ("a", at(-30), 18),
        ("a", at(0), 18),
        ("a", at(11), 18),
        ("b", at(1), 18),
    ]
    assert_rows(
        get_hourly_aqi_table(home).read(),
        [("a", at(1), 101), ("a", at(10), 101), *unchanged],
    )


def test_export_overwrites_existing_feed(spark, tmp_path, home):
    for run_index, sensor_id in enumerate(["old", "ñu"]):
        tables = {
            "stations": [station(sensor_id, district=None)],
            "iot_data": [make_reading(sensor_id, at(5))],
        }
        data_dir = write_network(tmp_path / str(run_index), **tables)
        maintenance.station_feed_export(spark, data_dir, home.path)
    feed_dir = (home / "feed").path
    assert spark.read.json(feed_dir).count() == 1
    (line,) = (
        line
        for file in Path(feed_dir).glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    )
    document = json.loads(line)
    assert (document["sensor_id"], document["district"], document["aqi_24h"]) == (
        "ñu",
        None,
        [None] * 23 + [18],
    )


def test_salvage_recovers_only_plausible_values_dropped_at_ingest(spark, tmp_path):
    # The malformed bodies are synthetic.
    bodies = [
        b'{"DEVICEID":"a","co":2.5,"no2":"9999","O3":0.5}',
        b'{"deviceId":"b","SO2":"7","CO":"n/a"}',
        b'{"co":1}',
    ]
    data_dir = write_network(
        tmp_path,
        hub_messages=[
            make_raw_message(n, "x", at(1), body) for n, body in enumerate(bodies)
        ]
        * 2,
    )
    assert_rows(
        maintenance.salvaged_readings(spark, data_dir),
        [(0, "a", at(1), "CO", 2.5), (1, "b", at(1), "SO2", 7)],
    )


def test_rebuild_repairs_readings_and_records_excluded_messages(spark, tmp_path, home):
    # The device clock is one hour ahead. The malformed bodies are synthetic.
    valid_message = make_message(1, "A ", at(1), sent=at(2), CO=0, NO2=9999)
    messages = [
        valid_message,
        valid_message,
        make_message(2, "A ", at(1, 30), sent=at(2, 10)),
        make_message(3, "A ", at(1, 40), sent=at(-9000)),
    ]
    edge_cases = [
        (4, valid_message["body"], "copy"),
        (5, b"text", "no_sensor"),
        (5, b"text", "no_sensor"),
    ]
    messages += [
        make_raw_message(n, None, at(3), body)
        for n, body, _ in [*edge_cases, (6, b'{"deviceid":"x","co":"2.5"}', None)]
    ]
    data_dir = write_network(tmp_path, hub_messages=messages, stations=[station("a")])
    assert_rows(
        maintenance.readings_rebuild(spark, data_dir, home.path).drop(
            "data_o3", "data_so2", "humidity", "temp"
        ),
        [
            (1, "a", at(1), "device", 0, None),
            (2, "a", at(1, 10), "device", 1.5, 20),
            (3, "a", at(1, 40), "arrival", 1.5, 20),
            (6, "x", at(3), "arrival", 2.5, None),
        ],
    )
    assert_rows(
        RebuiltLog(home).left_out.read().select("message_id", "body", "reason"),
        edge_cases[:2],
    )


def test_validation_stores_cleaned_readings_and_rejected_values(spark, tmp_path, home):
    stuck_readings = [
        make_reading("a", at(hour), CO=1 + hour, O3=0.01 + hour / 100, SO2=hour - 1)
        for hour in range(6)
    ]
    quality.validated_history(
        spark, write_network(tmp_path, iot_data=stuck_readings), home.path
    )
    tables = ValidatedTables(home)
    cleaned_df = tables.readings.read().select("data_no2", "data_so2")
    assert_rows(cleaned_df, [(None, so2) for so2 in (None, None, 1, 2, 3, 4)])
    expected_rejected = [
        ("SO2", -1, "out_of_range"),
        ("SO2", 0, "missing"),
        *[("NO2", 20, "stuck")] * 6,
    ]
    assert_rows(
        tables.rejected.read().select("pollutant", "value", "flag"), expected_rejected
    )
