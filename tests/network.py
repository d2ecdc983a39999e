"""Test data builders for small sensor networks. All devices, locations, readings and corrupt messages are synthetic."""

import hashlib
import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airgauge.functions.aqi import LEGACY
from airgauge.sources import schemas

TEST_DAY = datetime(2024, 3, 4)
UTC_OFFSET = timedelta(hours=6)

VALID_RANGES = {
    "CO": (0, 100),
    "O3": (0, 1),
    "NO2": (0, 5000),
    "SO2": (0, 2500),
    "humidity": (0, 100),
    "temperature": (-40, 60),
}
CLEAN_AIR = {
    "CO": 1.5,
    "O3": 0.02,
    "NO2": 20.0,
    "SO2": 4.0,
    "humidity": 50.0,
    "temperature": 20.0,
}

_TABLE_SCHEMAS = {
    "hub_messages": schemas.MESSAGES_SCHEMA,
    "iot_data": schemas.READINGS_SCHEMA,
    "processed_history": schemas.SCORE_HISTORY_SCHEMA,
    "stations": schemas.STATIONS_SCHEMA,
    "analyzer_hours": schemas.ANALYZER_HOURS_SCHEMA,
    "aqi_bands": schemas.BANDS_SCHEMA,
    "measure_limits": schemas.LIMITS_SCHEMA,
}
_ARROW_TYPES = {"bigint": "int64", "int": "int32", "timestamp_ntz": "timestamp[us]"}


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the local timestamp at the given offset from the start of the test day."""
    return TEST_DAY + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def _hash_row(row: object) -> str:
    return hashlib.sha256(repr(row).encode()).hexdigest()


def make_reading(
    sensor_id: str | None, date_time: datetime, **measures: float | None
) -> dict:
    """Build a stored reading with clean-air defaults, overridden by ``measures``."""
    row = {
        "sensor_id": sensor_id,
        "date_time": date_time,
        **dict(zip(schemas.VALUES_SCHEMA, (CLEAN_AIR | measures).values())),
    }
    return row | {"entry_uid": _hash_row(row)}


def make_raw_message(
    message_id: int, device_id: str | None, arrival_time: datetime, body: bytes | None
) -> dict:
    """Build a hub message with a raw body; ``arrival_time`` is in local time."""
    timestamps = {"enqueued_time": arrival_time + UTC_OFFSET}
    return {
        "message_id": message_id,
        "shard": message_id % 3,
        **timestamps,
        "device_id": device_id,
        "body": body,
    }


def make_message(
    message_id: int,
    device_id: str,
    arrival_time: datetime,
    sent: datetime | None = None,
    **fields,
) -> dict:
    """Build a valid message with clean-air defaults, overridden by ``fields``; ``sent`` is the device's local time."""
    device_time = ((sent or arrival_time) + UTC_OFFSET).isoformat() + "Z"
    body = json.dumps(
        {"TIMESTAMP": device_time, "deviceId": device_id, **CLEAN_AIR, **fields},
        ensure_ascii=False,
    )
    return make_raw_message(message_id, device_id, arrival_time, body.encode())


def station(
    sensor_id: str,
    latitude: float | None = 14.6,
    longitude: float | None = -90.5,
    **details,
) -> dict:
    """Build a station registry row."""
    location = {
        "region": "South",
        "district": "Old Town",
        "latitude": latitude,
        "longitude": longitude,
    }
    return {
        "sensor_id": sensor_id,
        **location,
        "site_type": "urban",
        "device_model": "m1",
        **details,
    }


def make_analyzer_hour(sensor_id: str, hour_start: datetime, no2: float) -> dict:
    """Build a valid hourly record from a station's co-located reference analyzer."""
    return {
        "sensor_id": sensor_id,
        "hour_start": hour_start,
        "ref_no2": no2,
        "quality_flag": "ok",
    }


def make_stored_score(
    sensor_id: str | None, window_end: datetime | None, aqi: int, temp_avg: float = 20.0
) -> dict:
    """Build a score history row as appended by an earlier scoring run."""
    row = {
        "sensor_id": sensor_id,
        "measure_window_end": window_end,
        "general_aqi": str(aqi),
        "temp_avg": temp_avg,
    }
    return row | {"no2_aqi": aqi, "entry_uid": _hash_row(row)}


def write_table(path: Path, schema: schemas.Schema, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    arrow_schema = pa.schema(
        (name, pa.type_for_alias(_ARROW_TYPES.get(dtype, dtype)))
        for name, dtype in schema.items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def write_network(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables and the default config tables; all other tables are written empty."""
    revised_bands = [
        band._replace(index_low=band.index_low // 2, index_high=band.index_high + 9)
        for band in LEGACY.bands
    ]
    config_tables = {
        "aqi_bands": [
            {"band_key": f"{scheme}-{i}", "scheme": scheme, **band._asdict()}
            for scheme, bands in (("legacy", LEGACY.bands), ("revised", revised_bands))
            for i, band in enumerate(bands)
        ],
        "measure_limits": [
            dict(zip(schemas.LIMITS_SCHEMA, (name, "unit", *bounds)))
            for name, bounds in VALID_RANGES.items()
        ],
    }
    for name, rows in (
        dict.fromkeys(_TABLE_SCHEMAS, ()) | config_tables | tables
    ).items():
        write_table(data_dir / f"{name}.parquet", _TABLE_SCHEMAS[name], rows)
    return str(data_dir)


_DEVICE_IDS = ["gateway"] * 6 + [
    "a",
    "b",
    "c",
    "d",
    "ñu",
    "twin",
    "nowhere",
    "A",
    "a ",
    "",
    "7",
]
_EDGE_CASE_VALUES = {
    "CO": [4.4, 9.4, 30.5, 40.4, 65535, -1],
    "O3": [0.054, 0.07, 0.0004, 4294970],
    "NO2": [53, 100, 101, 150, 400, 400, 9999, -999, 3e7],
    "SO2": [35, 75, 900],
    "humidity": [100, 101],
    "temperature": [-40, -5.5],
}
_MALFORMED_BODIES = [
    None,
    b"",
    b"hello",
    b"{}",
    b"null",
    b'[{"deviceId":"a","CO":1}]',
    b'{"deviceId":"a","CO":1.5,"NO',
    b'{"deviceId":"a","CO":1} trailing',
    b'\xff\xfe{"deviceId":"a"}',
    b'{"deviceid":"b","co":2.5,"Temperature":-3,"no2":7000}',
    b'{"deviceId":7,"CO":1e400,"O3":NaN,"temperature":-1e400,"TIMESTAMP":1709650800}',
    b'{"deviceId":"c","CO":"1.5","NO2":"NaN","SO2":true,"TIMESTAMP":"2024-02-30T00:00:00Z"}',
    b'{"deviceId":"d","NO2":500,"x":1,"x":{"CO":9},"q\\"":[1],"ok":false,"TIMESTAMP":"2024-03-05T09:00:00-06:00"}',
]


def _generate_edge_case_measures(rng: random.Random) -> dict:
    return {
        name: (
            rng.choice([None, 0, *edge_values])
            if rng.random() < 0.12
            else round(CLEAN_AIR[name] * rng.uniform(1, 1.5), 3)
        )
        for name, edge_values in _EDGE_CASE_VALUES.items()
    }


def _generate_edge_case_time(
    rng: random.Random, first_hour: int, hours: int
) -> datetime:
    """Generate a timestamp, usually aligned to ten minutes to exercise ties and window boundaries."""
    return at(
        first_hour, 10 * rng.randrange(6 * hours), rng.choice([0, 0, 0, 0.000001, 59.5])
    )


def _generate_edge_case_readings(rng: random.Random) -> list[dict]:
    rows = [
        make_reading(
            rng.choice([*_DEVICE_IDS, None]),
            _generate_edge_case_time(rng, -70, 100),
            **_generate_edge_case_measures(rng),
        )
        for _ in range(1800)
    ]
    rows += [
        make_reading(
            "frozen", at(n / 2), NO2=None if n % 5 == 4 else 33 + n // 20, CO=1 + n % 2
        )
        for n in range(50)
    ]
    rows += [make_reading("once", at(-60, 5)), make_reading("a", at(30, 5), NO2=400)]
    return (
        rows
        + rng.sample(rows, 60)
        + [make_reading(None, at(29), **dict.fromkeys(CLEAN_AIR, 0))] * 50
    )


def _generate_edge_case_messages(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in rng.sample(range(10_000), 700):
        device_id = rng.choice(_DEVICE_IDS)
        arrival_time = _generate_edge_case_time(rng, 29, 28)
        case_selector = rng.random()
        if case_selector < 0.1:
            rows.append(
                make_raw_message(
                    message_id,
                    rng.choice([device_id, None]),
                    arrival_time,
                    rng.choice(_MALFORMED_BODIES),
                )
            )
        elif case_selector < 0.15 and rows:
            resent = rng.choice(rows)
            rows.append(
                make_raw_message(
                    message_id, resent["device_id"], arrival_time, resent["body"]
                )
            )
        else:
            sent = arrival_time - timedelta(
                minutes=rng.choice(
                    [0] * 8 + [10, 20, 70, 360, 900, -10, -20, -6_000_000]
                )
            )
            no2_spike = (
                {"NO2": rng.choice([101, 150, 400])} if rng.random() < 0.4 else {}
            )
            rows.append(
                make_message(
                    message_id,
                    device_id,
                    arrival_time,
                    sent,
                    **(_generate_edge_case_measures(rng) | no2_spike),
                )
            )
    return rows + rng.sample(rows, 30) + [rows[0]] * 40


def _generate_edge_case_stations() -> list[dict]:
    adjacent_stations = [
        station(name, longitude=-90.5 + 0.015 * n)
        for n, name in enumerate(["gateway", "a", "b", "c", "d"])
    ]
    return [
        *adjacent_stations,
        station("twin", site_type=None, device_model=None, installed_at=at(-20)),
        station("ñu", -0.001, 0.001, region=None, district="Río", site_type="rural"),
        station("nowhere", None, district=None),
        station("frozen", 14.61, region=None, district=None),
        station("mute", 14.62, installed_at=at(500)),
        station("B", 40.0),
    ]


def write_edge_case_network(data_dir: Path) -> str:
    """Write a skewed dataset (one gateway sends a third of all rows) covering every edge case the jobs handle."""
    rng = random.Random(5)
    history = [
        make_stored_score(
            rng.choice(["a", "b", "gone", None]),
            rng.choice([at(hour), at(hour), None]),
            aqi,
            rng.random(),
        )
        for hour in range(-75, -60)
        for aqi in rng.choices([-4, 9, 22, 100, 100], k=4)
    ]
    analyzer_hours = [
        {
            "sensor_id": sensor_id,
            "hour_start": at(rng.randrange(-70, 30)),
            **{
                f"ref_{name}": rng.choice([None, 1.0, 2.5, 30.0])
                for name in ("co", "o3", "no2")
            },
            "ref_so2": 4.0,
            "quality_flag": (
                "offline"
                if sensor_id == "c"
                else rng.choice(["ok", "ok", "ok", "OK", None])
            ),
        }
        for sensor_id in ["gateway", "twin", "c", "unlisted"] * 120
    ]
    return write_network(
        data_dir,
        iot_data=_generate_edge_case_readings(rng),
        hub_messages=_generate_edge_case_messages(rng),
        stations=_generate_edge_case_stations(),
        processed_history=history + history[:10],
        analyzer_hours=analyzer_hours,
    )
