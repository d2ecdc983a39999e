"""Decode hub messages into readings. All functions support both batch and streaming DataFrames."""

import uuid
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgauge.functions.clock import LOCAL_ZONE, as_wall_time, to_local
from airgauge.functions.columns import any_of
from airgauge.functions.identity import reading_hash
from airgauge.functions.measures import MEASURES
from airgauge.sources.schemas import BODY_SCHEMA, to_ddl

Clock = Literal["arrival", "device"]

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd[['T'][' ']HH:mm[:ss[.SSSSSSSSS]]][XXX][X]",
    "enableDateTimeParsingFallback": "false",
}

# Values that Spark would accept even though they are invalid for the field's type: quoted non-finite
# numbers, and epoch seconds so large that they overflow into an arbitrary date.
_NON_FINITE = ("NaN", "INF", "Infinity")
_QUOTED_NON_FINITE_PATTERN = (
    rf'("(?:{"|".join(MEASURES)})"\s*:)\s*"[+-]?(?:{"|".join(_NON_FINITE)})"'
)
_EPOCH_OVERFLOW_PATTERN = r'"TIMESTAMP"\s*:\s*-?[1-9]\d{12,}+(?![.eE])'

# Numeric IDs are quoted to preserve their JSON text, which Spark would otherwise normalise (7.50 to 7.5).
_NUMERIC_ID_PATTERN = (
    r'("deviceId"\s*:\s*)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)

# Delimits the wrapper used to parse message bodies. It is random so that a sender cannot spoof it.
_WRAPPER_SENTINEL = f"_{uuid.uuid4().hex[:16]}"

# Device times must stay within the years 1 to 9999 in every time zone.
_EPOCH_SECONDS_RANGE = (-62_135_510_400, 253_402_214_399)


def body_text() -> Column:
    """Return the message body as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("body").cast("string"))


def with_json_object(
    df: DataFrame, output_col: str, text: Column, json_type: str
) -> DataFrame:
    """Parse ``text`` into ``output_col`` as a struct or map; the result is null unless it is exactly one JSON object.

    ``from_json`` ignores content after the first object, so the text is wrapped in an array whose second element
    must be a sentinel object. A generator ensures a single parse; a projection would be inlined into later filters.
    A struct type must have the field ``deviceId``.
    """
    sentinel = _WRAPPER_SENTINEL
    wrapped = F.concat(
        F.lit(f'{{"{sentinel}":['), text, F.lit(f',{{"deviceId":"{sentinel}"}}]}}')
    )
    parsed = F.from_json(wrapped, f"{sentinel} array<{json_type}>", _JSON_OPTIONS)
    single_object = F.when(
        (F.size(sentinel) == 2) & (F.get(sentinel, 1)["deviceId"] == sentinel),
        F.get(sentinel, 0),
    )
    return (
        df.select("*", F.inline(F.array(parsed)))
        .withColumn(output_col, single_object)
        .drop(sentinel)
    )


def parse_bodies(
    messages: DataFrame, *, device_time: bool = True, measures: bool = True
) -> DataFrame:
    """Parse each message body and add its raw fields as columns.

    The new columns are ``is_object``, ``sensor_id``, ``device_time`` (UTC) and one double per measure,
    named after the measure. Missing or mistyped fields are null, as are all fields of a body that is not
    exactly one UTF-8 JSON object. Disable ``device_time`` or ``measures`` to skip parsing those fields.
    """
    text, payload = F.col("_text"), F.col("_sent")
    keys, columns = ["deviceId"], {
        "is_object": payload.isNotNull(),
        "sensor_id": payload["deviceId"],
    }
    if measures:
        may_have_non_finite = any_of(
            text.contains(f'{token}"') for token in _NON_FINITE
        )
        text = F.when(
            may_have_non_finite,
            F.regexp_replace(text, _QUOTED_NON_FINITE_PATTERN, "$1null"),
        ).otherwise(text)
        keys += MEASURES
        columns |= {name: payload[name] for name in MEASURES}
    if device_time:
        text = F.regexp_replace(text, _EPOCH_OVERFLOW_PATTERN, '"TIMESTAMP":null')
        keys.append("TIMESTAMP")
        timestamp = payload["TIMESTAMP"]
        columns["device_time"] = F.when(
            F.unix_seconds(timestamp).between(*_EPOCH_SECONDS_RANGE),
            as_wall_time(timestamp),
        )
    text = F.regexp_replace(text, _NUMERIC_ID_PATTERN, '$1"$2"')
    fields_ddl = to_ddl({key: BODY_SCHEMA[key] for key in keys})
    parsed = with_json_object(
        messages.withColumn("_text", body_text()),
        "_sent",
        text,
        f"struct<{fields_ddl}>",
    )
    return parsed.withColumns(columns).drop("_text", "_sent")


def to_stored_values(parsed: DataFrame) -> DataFrame:
    """Convert raw measures to the readings table's float columns, replacing null and NaN with 0."""
    other_columns = [column for column in parsed.columns if column not in MEASURES]
    converted = parsed.select(
        *other_columns,
        *(F.col(name).cast("float").alias(column) for name, column in MEASURES.items()),
    )
    return converted.fillna(0, list(MEASURES.values()))


def as_readings(parsed: DataFrame, utc_time_col: str, zone: str) -> DataFrame:
    """Apply :func:`to_stored_values` and add ``date_time`` by converting ``utc_time_col`` to local time."""
    return to_stored_values(parsed).withColumn(
        "date_time", to_local(utc_time_col, zone)
    )


def with_entry_uid(readings: DataFrame) -> DataFrame:
    """Add the content hash that identifies a reading."""
    return readings.withColumn("entry_uid", reading_hash())


def decode(
    messages: DataFrame, zone: str = LOCAL_ZONE, clock: Clock = "arrival"
) -> DataFrame:
    """Decode each message body into ``sensor_id``, the local ``date_time`` and the six stored values.

    With ``clock="arrival"``, every message yields a reading; malformed ones have a null sensor ID and all zeros.
    With ``clock="device"``, messages without a sensor ID or device time are dropped.
    """
    if clock not in ("arrival", "device"):
        raise ValueError(f"unknown clock {clock!r}")
    parsed = parse_bodies(messages, device_time=clock == "device").drop(
        "body", "is_object"
    )
    if clock == "arrival":
        return as_readings(parsed, "enqueued_time", zone)
    return as_readings(
        parsed.dropna(subset=["sensor_id", "device_time"]), "device_time", zone
    )
