"""Tests for pollutant scores, the overall AQI and AQI ranges."""

import math

import numpy as np
import pyarrow as pa
import pytest

from airgauge.functions.aqi import LEGACY, AqiScheme, overall_aqi, range_of
from airgauge.functions.measures import POLLUTANTS
from airgauge.sources.dataset import Dataset

# Expected scores at the band boundaries, for concentrations stored as 32-bit floats.
BOUNDARY_SCORES = {
    "NO2": {
        -5: -4,
        0: 0,
        53: 50,
        53.5: 50,
        54: 51,
        100: 100,
        101: 101,
        360: 150,
        650: 201,
        1649: 400,
        1649.5: 1650,
    },
    "CO": {
        -1: -11,
        4.4: 50,
        4.5: 51,
        9.4: 99,
        12.4: 149,
        15.4: 199,
        15.5: 301,
        30.4: 399,
        30.5: 0,
        40.4: 300,
        50: 396,
    },
    "O3": {
        -0.01: -9,
        0.054: 47,
        0.055: 50,
        0.07: 97,
        0.071: 101,
        0.085: 148,
        0.105: 199,
        0.106: 200,
        0.5: 615,
    },
    "SO2": {
        -3: -4,
        35: 50,
        35.5: 50,
        36: 51,
        75: 100,
        185: 150,
        304: 200,
        604: 300,
        804: 400,
        804.5: 810,
    },
}


def compute_spark_scores(spark, pollutant, values, data_type="float", scheme=LEGACY):
    df = spark.createDataFrame(
        [(None if x is None else float(x),) for x in values], f"x {data_type}"
    )
    return [score for (score,) in df.select(scheme.score(pollutant, "x")).collect()]


def compute_reference_score(pollutant, concentration):
    band = next(
        b
        for b in LEGACY.bands
        if b.pollutant == pollutant
        and (b.upper_bound is None or concentration <= b.upper_bound)
    )
    slope = (band.index_high - band.index_low) / (band.conc_high - band.conc_low)
    return int(slope * (concentration - band.conc_low) + band.index_low)


@pytest.mark.parametrize("pollutant", POLLUTANTS)
def test_scores_at_band_boundaries(spark, pollutant):
    assert compute_spark_scores(spark, pollutant, BOUNDARY_SCORES[pollutant]) == list(
        BOUNDARY_SCORES[pollutant].values()
    )


def test_band_upper_bound_is_inclusive_for_doubles(spark):
    assert compute_spark_scores(spark, "CO", [9.4, 12.4, 30.4, 40.4], "double") == [
        100,
        150,
        400,
        0,
    ]


def test_missing_values_score_zero_and_overflows_score_null(spark):
    values = [None, math.nan, -0.0, math.inf, -math.inf, 4294970]
    assert compute_spark_scores(spark, "O3", values) == [0, 0, 0, None, None, None]
    assert compute_spark_scores(spark, "NO2", values) == [0, 0, 0, 1650, None, 1650]


@pytest.mark.parametrize("pollutant", POLLUTANTS)
def test_builtin_and_stored_schemes_match_reference_scores(
    spark, sample_data, pollutant
):
    stored_scheme = Dataset(spark, sample_data / "sf0.001").scheme()
    values = pa.table(
        {"x": np.float32(10 ** np.random.default_rng(1).uniform(-3, 4, 5000))}
    )
    scored_df = spark.createDataFrame(values).select(
        "x", LEGACY.score(pollutant, "x"), stored_scheme.score(pollutant, "x")
    )
    for x, builtin_score, stored_score in scored_df.collect():
        assert builtin_score == stored_score == compute_reference_score(pollutant, x)


def test_overall_aqi_treats_nulls_as_zero(spark):
    scores = [
        (None, None, None, None),
        (50, 101, 99, 0),
        (-4, None, -1, -1),
        (-4, -4, -11, -9),
    ]
    df = spark.createDataFrame(
        scores, "no2_aqi int, so2_aqi int, co_aqi int, o3_aqi int"
    )
    assert [aqi for (aqi,) in df.select(overall_aqi()).collect()] == [0, 101, 0, -4]


def test_aqi_range_is_null_at_range_boundaries(spark):
    ranges = dict(spark.range(-1, 300).select("id", range_of("id")).collect())
    assert [aqi for aqi in ranges if ranges[aqi] is None] == [
        -1,
        0,
        50,
        51,
        100,
        101,
        150,
        151,
        200,
        201,
        250,
        251,
    ]
    assert [ranges[aqi] for aqi in (1, 49, 52, 149, 152, 249, 252)] == [
        1,
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_rejects_incomplete_schemes_and_unknown_names(spark, empty_data):
    with pytest.raises(ValueError, match="top band for SO2"):
        AqiScheme(LEGACY.bands[:-1])
    with pytest.raises(ValueError, match="unknown pollutant"):
        LEGACY.score("PM10", "x")
    with pytest.raises(ValueError, match="no scheme 'draft'"):
        Dataset(spark, empty_data).scheme("draft")
