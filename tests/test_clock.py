"""Tests that wall-clock arithmetic is independent of the Spark session time zone."""

from datetime import datetime

import pytest

from airgauge.functions.clock import (
    HOUR,
    as_event_time,
    as_wall_time,
    truncate_to_hour,
    truncate_datetime_to_hour,
    datetime_to_local,
    period_index,
    seconds_between,
    format_time,
    to_local,
    to_utc,
    wall_time,
)

# The first timestamp falls in New York's DST gap, and the second is before the Unix epoch.
TIMES = [
    datetime(2024, 3, 10, 2, 30, 1, 5),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2036, 2, 29, 12),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize("time", TIMES)
def test_time_functions_match_python_datetime(spark, configure, session_zone, time):
    configure({"spark.sql.session.timeZone": session_zone})
    time_col = wall_time(time)
    cases = [
        (truncate_to_hour(time_col), truncate_datetime_to_hour(time)),
        (as_wall_time(as_event_time(time_col)), time),
        (to_local(time_col), time - 6 * HOUR),
        (to_local(time_col, "Europe/Madrid"), datetime_to_local(time, "Europe/Madrid")),
        (to_utc(time_col), time + 6 * HOUR),
        (format_time(time_col, "ddMMyyyy.HHmmss"), time.strftime("%d%m%Y.%H%M%S")),
        (period_index(time_col, HOUR), (time - datetime.min) // HOUR),
        (
            seconds_between(time_col, wall_time(TIMES[0])),
            (TIMES[0] - time).total_seconds(),
        ),
    ]
    columns, expected = zip(*cases)
    assert tuple(spark.range(1).select(*columns).first()) == expected
