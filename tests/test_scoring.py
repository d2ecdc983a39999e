"""Test scoring runs against hand-calculated results."""

import hashlib

import pytest

from airgauge.plans import aqi_backfill, hourly_rollup, processed_data
from tests.compare import assert_rows, assert_same_table
from tests.network import at, make_reading, write_network


@pytest.fixture
def data(tmp_path):
    readings = [
        make_reading("a", at(2), CO=12.5, O3=0.2),
        make_reading("a", at(2, 0, 0.000001), CO=9.5),
        make_reading("a", at(11, 59), NO2=650),
        make_reading("a", at(12), NO2=54, temperature=10),
        make_reading("a", at(12, 30), SO2=None, humidity=None, temperature=15),
        make_reading("stopped", at(11)),
        make_reading(None, at(12, 10), NO2=650),
    ]
    return write_network(tmp_path, iot_data=readings)


def test_run_scores_sensors_reporting_in_latest_hour(spark, data):
    uid = hashlib.sha256(
        b"2024-03-04 12:00:00_a_101.0_18.0_51.0_5.0_50.0_12.5"
    ).hexdigest()
    scored_row = (at(11), at(4), at(12), 101, 5, 51, 18, 101, 12.5, 50, uid, "a")
    null_sensor_row = (
        *[None] * 7,
        0,
        None,
        None,
        hashlib.sha256(b"").hexdigest(),
        None,
    )
    assert_rows(processed_data(spark, data), [scored_row, null_sensor_row])


def test_runs_append_and_ignore_later_readings(spark, data, home):
    earlier_scores = processed_data(spark, data, hour=at(11, 20), output=home.path)
    assert_rows(
        earlier_scores.select("sensor_id", "co_aqi", "no2_aqi"),
        [("a", 151, 201), ("stopped", 17, 18)],
    )
    processed_data(spark, data, output=home.path)
    assert spark.read.parquet((home / "scores").path).count() == 4


def test_backfill_matches_hourly_runs_and_is_idempotent(spark, data, home):
    first_run, second_run, third_run = (
        processed_data(spark, data, hour=at(hour)) for hour in (2, 11, 12)
    )
    expected = first_run.union(second_run).union(third_run).dropna(subset="sensor_id")
    for _ in range(2):
        assert_same_table(aqi_backfill(spark, data, home.path), expected)


def test_rollup_respects_lookback_and_sorts_latest_hour_first(spark, data):
    rollup = hourly_rollup(spark, data, lookback_hours=2).collect()
    row_keys = [(row.measure_window_end.hour, row.sensor_id) for row in rollup]
    assert row_keys == [(12, None), (12, "a"), (11, "a"), (11, "stopped")]
    assert {(row.ms_time, row.max_co_8hrs) for row in rollup} == {(at(10), 1.5)}
