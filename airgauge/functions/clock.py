"""Wall-clock arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and casts convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgauge.functions.columns import ColumnOrName, as_column

LOCAL_ZONE = "America/Guatemala"

HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)

_EPOCH = datetime(1970, 1, 1)


def wall_time(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. None becomes null, so comparisons with it are never true."""
    return F.lit(moment and moment.isoformat(" ")).cast("timestamp_ntz")


def to_date(timestamp: ColumnOrName) -> Column:
    """Extract the date from a wall-clock timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    origin = wall_time(datetime.min)
    return origin + (as_column(timestamp) - origin).cast("interval hour")


def whole_periods(interval: Column, period: timedelta) -> Column:
    """Divide ``interval`` by ``period``, truncating toward zero."""
    return F.call_function("div", interval, F.lit(period))


def period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return a time bucket index that increases by one every ``period``, e.g. every hour."""
    return whole_periods(as_column(timestamp) - wall_time(datetime.min), period)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return whole_periods(as_column(end) - as_column(start), MICROSECOND) / 1e6


def as_event_time(timestamp: ColumnOrName) -> Column:
    """Interpret a wall-clock timestamp as UTC, giving the ``timestamp`` type that streaming watermarks require."""
    return F.timestamp_micros(
        whole_periods(as_column(timestamp) - wall_time(_EPOCH), MICROSECOND)
    )


def as_wall_time(event_time: ColumnOrName) -> Column:
    """Convert an event time back to ``timestamp_ntz``. Inverse of :func:`as_event_time`."""
    return wall_time(_EPOCH) + F.unix_micros(event_time) * F.lit(MICROSECOND)


def to_local(utc_time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert UTC to local time in ``zone``. Avoids ``convert_timezone``, which looks up the zone for every row."""
    return as_wall_time(F.from_utc_timestamp(as_event_time(utc_time), zone))


def to_utc(local_time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert local time in ``zone`` to UTC."""
    return as_wall_time(F.to_utc_timestamp(as_event_time(local_time), zone))


def format_time(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a wall-clock timestamp with a Spark datetime pattern, which must not contain commas or double quotes."""
    return F.to_csv(F.struct(timestamp), {"timestampNTZFormat": pattern})


def truncate_datetime_to_hour(moment: datetime) -> datetime:
    """Truncate a Python datetime to the start of its hour, like :func:`truncate_to_hour`."""
    return moment.replace(minute=0, second=0, microsecond=0)


def datetime_to_local(utc_time: datetime, zone: str = LOCAL_ZONE) -> datetime:
    """Convert a naive Python datetime from UTC to ``zone``, like :func:`to_local`."""
    return utc_time.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


def datetime_to_utc(local_time: datetime, zone: str = LOCAL_ZONE) -> datetime:
    """Convert a naive Python datetime from ``zone`` to UTC, like :func:`to_utc`."""
    return (
        local_time.replace(tzinfo=ZoneInfo(zone)).astimezone(UTC).replace(tzinfo=None)
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
