"""Tests for decoding message bodies into readings. The malformed bodies are synthetic."""

import hashlib
import json
import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airgauge.functions.identity import float_text
from airgauge.operators.decode import decode, parse_bodies, with_entry_uid
from airgauge.quality.messages import extract_top_level_keys
from airgauge.sources.schemas import MESSAGES_SCHEMA, VALUES_SCHEMA, to_ddl
from tests.compare import assert_rows
from tests.network import at, make_raw_message

NOON = datetime(2024, 3, 4, 12)


def make_messages_df(spark, bodies):
    encoded = (body.encode() if isinstance(body, str) else body for body in bodies)
    rows = [
        make_raw_message(message_id, "hub-name", at(23, 30, 5.75), body)
        for message_id, body in enumerate(encoded)
    ]
    return spark.createDataFrame(rows, to_ddl(MESSAGES_SCHEMA))


def assert_parses(spark, column, expected):
    parsed = parse_bodies(make_messages_df(spark, expected)).select(column).collect()
    assert dict(zip(expected, (value for (value,) in parsed))) == expected


def test_body_must_be_exactly_one_json_object(spark):
    objects = [
        "{}",
        ' {"CO":1}\r\n',
        '{"CO":"x"}',
        '{"note":"} {"}',
        '{"a":{"b":[{}]}}',
    ]
    non_objects = [
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        "text",
        "[]",
        '[{"CO":1}]',
        '{"CO":1',
        '{"CO":1,}',
        "{'CO':1}",
    ]
    trailing = [
        '{"CO":1}x',
        '{"CO":1}}',
        '{"CO":1}]',
        '{"CO":1}]}',
        '{"CO":1}{"CO":2}',
        '{"CO":1},{"CO":2}',
    ]
    trailing += [
        '{"deviceId":"a","CO":5}],"x":[1',
        '{"CO":1},{}]}',
        '{}],"_objects":[{"CO":1}',
    ]
    not_utf8 = [b'{"CO":1,"a":"\xff"}', '{"CO":1}'.encode("utf-16")]
    rejected = dict.fromkeys([*non_objects, *trailing, *not_utf8])
    assert_parses(
        spark,
        "is_object",
        dict.fromkeys(objects, True) | dict.fromkeys(rejected, False),
    )
    assert_parses(spark, "CO", rejected)


def test_measure_requires_unquoted_number_and_exact_key(spark):
    numbers = {
        '{"CO":2}': 2.0,
        '{"CO":-1.5e-3}': -0.0015,
        '{"CO":1e400}': math.inf,
        '{"NO2":"x","CO":3}': 3.0,
    }
    non_numeric = [
        '{"CO":"1.5"}',
        '{"CO": "NaN"}',
        '{"CO":"-Infinity"}',
        '{"CO":""}',
        '{"CO":true}',
        '{"CO":[1]}',
    ]
    assert_parses(
        spark,
        "CO",
        numbers | dict.fromkeys([*non_numeric, '{"co":1}', '{"inner":{"CO":1}}']),
    )


def test_sensor_id_is_preserved_verbatim(spark):
    ids = {
        '"Ñu "': "Ñu ",
        '""': "",
        "7": "7",
        "true": "true",
        '"NaN"': "NaN",
        "null": None,
    }
    ids |= {"7.50": "7.50", " 1e3 ": "1e3", "-0": "-0", "07": None, "7.": None}
    assert_parses(
        spark,
        "sensor_id",
        {f'{{"deviceId":{raw_id}}}': sensor_id for raw_id, sensor_id in ids.items()},
    )


def test_device_time_accepts_iso_string_or_epoch_seconds(spark):
    at_noon = [
        '"2024-03-04T12:00:00Z"',
        '"2024-03-04T12:00:00"',
        '"2024-03-04T06:00:00-06:00"',
        "1709553600",
    ]
    unparseable = [
        '"2024-02-30T12:00:00Z"',
        '"1709553600"',
        '"now"',
        '""',
        "1709553600.5",
        "1709553600000",
    ]
    overflows_to_epoch = str(2**64 // 10**6 + 1)
    times = dict.fromkeys(at_noon, NOON) | dict.fromkeys(
        [*unparseable, overflows_to_epoch]
    )
    times['"2024-03-04T12:00:00.1234567Z"'] = NOON.replace(microsecond=123456)
    assert_parses(
        spark,
        "device_time",
        {f'{{"TIMESTAMP":{raw_time}}}': time for raw_time, time in times.items()},
    )


VALID_BODY = '{"deviceId":"a","CO":1.5,"tags":["x",{"y":null}],"NO2":20}'
BODY_MUTATIONS = st.tuples(
    st.integers(0, len(VALID_BODY)),
    st.integers(0, 9),
    st.text('{}[]",: 1x', max_size=2),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(BODY_MUTATIONS, min_size=100, max_size=100, unique=True))
def test_mutated_body_validation_matches_python_json(spark, mutations):
    def is_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    bodies = (
        VALID_BODY[:start] + inserted + VALID_BODY[start + num_deleted :]
        for start, num_deleted, inserted in mutations
    )
    assert_parses(spark, "is_object", {body: is_object(body) for body in bodies})


def test_readings_are_zero_filled_timestamped_and_hashed(spark):
    body = (
        '{"deviceId":"a","CO":3,"O3":0.0004,"NO2":1e400,"SO2":NaN,"temperature":-2.25}'
    )
    readings = with_entry_uid(decode(make_messages_df(spark, [body, "text"]))).collect()
    assert [row.date_time for row in readings] == [at(23, 30, 5.75)] * 2
    assert [readings[0][name] for name in VALUES_SCHEMA] == pytest.approx(
        [3, 0.0004, math.inf, 0, 0, -2.25]
    )
    hash_inputs = [
        b"a_04032024.233005_3.0_4.0E-4_Infinity_0.0_0.0_-2.25",
        b"0.0_0.0_0.0_0.0_0.0_0.0",
    ]
    assert [row.entry_uid for row in readings] == [
        hashlib.sha256(text).hexdigest() for text in hash_inputs
    ]


def test_device_clock_skips_messages_without_sensor_id_or_timestamp(spark):
    bodies = [
        '{"deviceId":"a","TIMESTAMP":1709553600}',
        '{"deviceId":"b"}',
        '{"TIMESTAMP":1709553600}',
    ]
    readings_df = decode(make_messages_df(spark, bodies), "Europe/Madrid", "device")
    assert_rows(readings_df.select("sensor_id", "date_time"), [("a", at(13))])
    with pytest.raises(ValueError, match="unknown clock"):
        decode(readings_df, clock="wall")


def test_float_text_uses_shortest_representation(spark):
    def format_shortest(value):
        if 1e-3 <= value < 1e7:
            return np.format_float_positional(value, trim="0")
        mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
        return f"{mantissa}E{int(exponent)}"

    values = np.float32(
        [
            1e7,
            1e10,
            2**31,
            3.4028235e38,
            *10 ** np.random.default_rng(2).uniform(-6, 12, 20_000),
        ]
    )
    formatted = (
        spark.createDataFrame(pa.table({"x": values}))
        .select(float_text(F.col("x")))
        .collect()
    )
    assert [text for (text,) in formatted] == [
        format_shortest(value) for value in values
    ]


def test_key_types_distinguish_numbers_from_numeric_strings(spark):
    body = r'{"n":1.5,"s":"1.5","nan":NaN,"e":"","t":"true","b":true,"q\" ":"{","o":{"x":1},"r":[],"r":null}'
    keys_by_type = {
        "number": ["n", "nan"],
        "string": ["s", "e", "t", 'q" '],
        "boolean": ["b"],
        "object": ["o"],
        "null": ["r"],
    }
    keys_df = extract_top_level_keys(make_messages_df(spark, [body, "[1]", '{"cut":1']))
    assert_rows(
        keys_df.select("json_key", "json_type"),
        [
            (key, json_type)
            for json_type in keys_by_type
            for key in keys_by_type[json_type]
        ],
    )
