"""Tests for ties, null groups and threshold values, with hand-computed expected results.

Under the legacy bands, the default test reading scores 18, and NO2 of 100 and 101 ppb scores 100 and 101.
"""

import math
from datetime import date

import numpy as np
import pytest

from airgauge import maintenance, models, quality, reports, streaming
from tests.compare import assert_rows
from tests.network import (
    make_analyzer_hour,
    at,
    make_raw_message,
    make_message,
    make_reading,
    station,
    make_stored_score,
    write_network,
)

EPSILON_SECONDS = 0.000001


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_network(tmp_path, **tables))


def test_area_summary_uses_lower_median_and_breaks_ties_by_sensor_id(run):
    readings = [
        make_reading(sensor_id, at(1), NO2=level)
        for sensor_id, level in {"c": 101, "b": 101, "a": 100, "x": 100}.items()
    ]
    assert_rows(
        run(
            reports.area_aqi_summary, iot_data=readings, stations=map(station, "abc")
        ).drop("hour_start"),
        [
            ("district", "South", "Old Town", 3, 2, 101, 101, "b"),
            ("region", "South", None, 3, 2, 101, 101, "b"),
            ("district", None, None, 1, 0, 100, 100, "x"),
            ("region", None, None, 1, 0, 100, 100, "x"),
            ("network", None, None, 4, 2, 100, 101, "b"),
        ],
    )


def test_eight_hour_window_includes_seven_preceding_hours_and_mean_requires_six(run):
    readings = [
        make_reading("a", at(0), CO=13),
        *(make_reading("a", at(hour), CO=1) for hour in (3, 4, 5, 6, 7, 8)),
    ]
    hourly_df = run(reports.eight_hour_aqi, iot_data=readings).filter(
        "hour(hour_start) > 5"
    )
    actual_df = hourly_df.select(
        "hour_start", "hours_covered", "max_co_8h", "mean_co_8h", "co_aqi"
    )
    assert_rows(
        actual_df,
        [(at(6), 5, 13, None, 159), (at(7), 6, 13, 3, 159), (at(8), 6, 1, 1, 11)],
    )


def test_exceedances_exclude_values_at_limit_and_count_tied_days_separately(run):
    levels = [150, 150, 150, 100, 7]
    readings = [
        make_reading("a", at(24 * day), NO2=level, O3=0.07 * (day < 3))
        for day, level in enumerate(levels)
    ]
    summary_df = run(reports.exceedance_summary, iot_data=readings).filter(
        "pollutant IN ('NO2', 'O3')"
    )
    assert_rows(
        summary_df,
        [
            ("a", "NO2", 5, 3, 3, 150, 100),
            ("a", "O3", 3, 3, 3, float(np.float32(0.07)), None),
        ],
    )


def test_band_revision_counts_hours_crossing_aqi_100_in_both_directions(run):
    # In the test datasets, revised bands start at half the legacy index and end 9 above it.
    readings = [
        make_reading("a", at(hour), NO2=level)
        for hour, level in enumerate([100, 100, 101])
    ]
    assert_rows(
        run(reports.band_revision_impact, iot_data=readings),
        [("a", 3, 2, 1, 1, 2, 101, 109)],
    )


def test_diurnal_profile_ends_weekend_at_midnight_and_weights_sensors_equally(run):
    readings = [
        *[make_reading("a", at(0), NO2=10)] * 3,
        make_reading("b", at(0), NO2=30),
        make_reading("x", at(0, 0, -EPSILON_SECONDS), NO2=5),
    ]
    profile_df = run(
        reports.diurnal_profile, iot_data=readings, stations=map(station, "ab")
    ).filter("pollutant = 'NO2'")
    assert_rows(
        profile_df,
        [("urban", False, 0, "NO2", 2, 20, 30), (None, True, 23, "NO2", 1, 5, 5)],
    )


def test_gap_fill_interpolates_three_hour_gaps_but_not_four(run):
    readings = [
        make_reading("a", at(hour), NO2=level)
        for hour, level in {0: 10, 2: 0, 4: 50, 9: 7}.items()
    ]
    hourly_df = run(reports.hourly_gap_fill, iot_data=readings).filter(
        "measure = 'NO2' AND origin != 'measured'"
    )
    interpolated = [(at(hour), 10 + 10 * hour, "interpolated") for hour in (1, 2, 3)]
    assert_rows(
        hourly_df.drop("sensor_id", "measure"),
        [*interpolated, *((at(hour), None, "missing") for hour in (5, 6, 7, 8))],
    )


def test_spike_requires_over_ten_deviations_and_at_least_ten_values(run):
    levels = {
        "ten": [19, 19, 20, 20, 20, 21, 21, 22, 30, 31, 0],
        "nine": [19, 19, 20, 20, 20, 21, 21, 22, 999],
    }
    readings = [
        make_reading(sensor_id, at(hour), NO2=level)
        for sensor_id in levels
        for hour, level in enumerate(levels[sensor_id])
    ]
    spikes_df = run(quality.spike_outliers, iot_data=readings * 2).drop("entry_uid")
    assert_rows(spikes_df, [("ten", at(9), "NO2", 31, 20, 1)])


def test_stuck_channel_requires_six_readings_and_three_full_hours(run):
    minutes = {
        "enough": [0, 1, 2, 3, 4, 180],
        "too_few": [0, 1, 2, 3, 3, 999],
        "too_brief": [EPSILON_SECONDS, 1, 2, 3, 4, 180],
    }
    readings = [
        make_reading(sensor_id, at(0, minute))
        for sensor_id in minutes
        for minute in minutes[sensor_id]
    ]
    stuck_df = run(
        quality.stuck_channels,
        iot_data=[*readings, make_reading("enough", at(1), NO2=-999)],
    )
    assert_rows(
        stuck_df.filter("measure = 'NO2'"), [("enough", "NO2", at(0), at(3), 20, 6)]
    )


def test_delivery_delay_flags_only_negative_or_over_ten_minute_delays(run):
    messages = [
        make_message(n, "a", at(1), sent=at(1, 0, -delay))
        for n, delay in enumerate([-0.5, 0, 600, 600.5])
    ]
    delays_df = run(
        quality.delivery_delay,
        hub_messages=[*messages * 2, make_raw_message(9, None, at(1), None)],
    )
    assert_rows(
        delays_df,
        [
            ("a", 4, 4, -0.5, 0, 600.5, 600.5, 1, 1),
            (None, 1, 0, None, None, None, None, 0, 0),
        ],
    )


def test_duplicate_body_counts_as_resent_only_for_same_non_null_sender(run):
    senders = {3: "a", 6: "b", 9: None, 12: None}
    later_messages = [
        make_raw_message(n, senders[n], at(1, n // 7), b"xy") for n in [3, *senders]
    ]
    hourly_df = run(
        quality.hub_throughput,
        hub_messages=[make_raw_message(1, "a", at(0, 59), b"xy"), *later_messages],
    )
    assert_rows(hourly_df, [(1, at(6), 1, 1, 0, 2, 1), (0, at(7), 5, 4, 1, 10, 3)])


def test_registry_reconcile_suggests_smallest_matching_id_and_ignores_only_ascii_case(
    run,
):
    readings = [make_reading(sensor_id, at(1)) for sensor_id in ("ab", " AB ", "Ñ")]
    tables = {"stations": map(station, ["ab", "Ab", "ñ"]), "iot_data": readings}
    assert_rows(
        run(
            quality.registry_reconcile,
            hub_messages=[make_message(1, "Ab", at(2))] * 2,
            **tables,
        ),
        [
            ("ab", 1, 0, "stopped", None),
            ("Ab", 0, 1, "active", None),
            ("ñ", 0, 0, "never_seen", None),
            (" AB ", 1, 0, "unregistered", "Ab"),
            ("Ñ", 1, 0, "unregistered", None),
        ],
    )


def test_reporting_gap_must_exceed_two_hours(run):
    readings = [
        make_reading("a", at(0)),
        make_reading("a", at(2)),
        make_reading("a", at(4, 0, 0.5)),
        make_reading("b", at(4)),
    ]
    gaps_df = run(
        quality.reporting_gaps, iot_data=[*readings, make_reading(None, at(6, 0, 0.5))]
    )
    assert_rows(
        gaps_df,
        [
            ("a", at(2), at(4, 0, 0.5), 7200.5, False),
            ("b", at(4), at(6, 0, 0.5), 7200.5, True),
        ],
    )


def test_zero_fill_bias_keeps_explicit_zeros_and_excludes_infinity_from_means(run):
    messages = [
        make_message(n, "a", at(1), CO=value)
        for n, value in enumerate([6, 0, "6", math.nan, 1e39])
    ]
    bias_df = run(quality.zero_fill_bias, hub_messages=messages * 2)
    assert_rows(bias_df.filter("measure = 'CO'"), [("a", "CO", 5, 2, 1, 1, 3, 1.5)])


def test_stored_scores_are_compared_numerically(run):
    history = [
        make_stored_score("a", at(hour), aqi)
        for hour, aqi in [(0, 5), (1, 9), (1, 100), (2, 99)]
    ]
    readings = [make_reading("a", at(hour), NO2=100) for hour in (1, 2, 3)]
    history.append(make_stored_score("a", None, 0))
    audit_df = run(
        maintenance.scores_reconcile, iot_data=readings, processed_history=history
    )
    expected = [
        (1, 5, None, "no_readings"),
        (2, 100, 100, "match"),
        (1, 99, 100, "differs"),
        (0, None, 100, "unscored"),
    ]
    assert_rows(audit_df, [("a", at(hour), *row) for hour, row in enumerate(expected)])


def test_drift_is_median_pairwise_slope_over_days_with_three_stations(run):
    # The pairwise slopes of the first four days are 1, 2, 3, 4, 5 and 6.
    readings = [
        make_reading("a", at(24 * day), NO2=20 + day**2) for day in (0, 1, 2, 4, 9)
    ]
    readings += [
        make_reading(sensor_id, at(24 * day))
        for sensor_id in "bc"
        for day in (0, 1, 2, 4)
    ] + [make_reading("b", at(24 * 9))]
    drift_df = run(
        models.sensor_drift, iot_data=readings, stations=map(station, "abc")
    ).drop("district")
    assert_rows(drift_df, [("a", 4, 2.5, 3.5), ("b", 4, 0, 0), ("c", 4, 0, 0)])


def test_analyzer_agreement_requires_24_valid_hours(run):
    sensor_hours = [(sensor_id, hour) for sensor_id in "ab" for hour in range(24)]
    readings = [
        make_reading(sensor_id, at(hour), NO2=1 + 2 * 6 * (hour % 2))
        for sensor_id, hour in sensor_hours
    ]
    analyzer_hours = [
        make_analyzer_hour(sensor_id, at(hour), 6 * (hour % 2))
        for sensor_id, hour in sensor_hours
    ]
    analyzer_hours[-1]["quality_flag"] = "span_check"
    (row,) = run(
        quality.analyzer_agreement, iot_data=readings, analyzer_hours=analyzer_hours
    ).collect()
    assert list(row) == pytest.approx(["a", "NO2", 24, 4, 5, 2, 1, 1])


def test_clock_offset_uses_lowest_latency_message_with_one_minute_tolerance(run):
    clock_offsets = {
        "on_time": 60,
        "drifted": 61,
        "wrong_zone": 60 - 6 * 3600,
        "unset": -86_401,
    }
    observed_offsets = [
        (status, offset - delay)
        for status, offset in clock_offsets.items()
        for delay in (0, 900)
    ]
    messages = [
        make_message(n, status, at(1), sent=at(1, 0, offset))
        for n, (status, offset) in enumerate(observed_offsets)
    ]
    offsets_df = run(quality.device_clock_offsets, hub_messages=messages)
    assert_rows(
        offsets_df,
        [
            (status, date(2024, 3, 4), 1, offset, status)
            for status, offset in clock_offsets.items()
        ],
    )


def test_sliding_window_includes_start_and_excludes_end(run):
    messages = [
        make_message(1, "a", at(8), CO=2),
        *[make_message(2, "a", at(16), CO=-1)] * 2,
        make_message(3, "x", at(8), CO=9),
    ]
    stations = [station("a"), station("x", district=None)]
    windows_df = run(
        streaming.stream_sliding_maxima, hub_messages=messages, stations=stations
    )
    expected = [
        (at(hour), 1, 2) if hour <= 8 else (at(hour), 2, None) for hour in range(1, 17)
    ]
    assert_rows(windows_df.select("window_start", "readings", "max_co"), expected)


def test_validated_score_is_null_for_hour_without_valid_values(run):
    readings = [
        make_reading("a", at(0), NO2=9999, SO2=0),
        make_reading("a", at(10), CO=None, O3=-1, NO2=0, SO2=0),
    ]
    expected = [
        (at(0), 1, 1, 0, 0, 2, 1650, 17, None, None, 18, 18),
        (at(10), 3, 1, 0, 0, 0, 0, *[None] * 5),
    ]
    assert_rows(
        run(quality.validated_history, iot_data=readings * 2).drop("sensor_id"),
        expected,
    )
