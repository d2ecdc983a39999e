"""Test that approximations stay within their error bounds relative to exact results."""

import random

import numpy as np
import pytest

from airgauge import sketches
from airgauge.session import MAX_GROUP_ROWS
from airgauge.sketches.sampling import sample_days
from airgauge.sources.dataset import Dataset
from tests.compare import assert_same_table, read_table, read_valid_readings
from tests.network import at, make_reading, write_network


def test_sample_is_stratified_weighted_and_preserves_values(spark, any_data):
    readings = (
        read_table(any_data, "iot_data").dropna(subset="sensor_id").drop_duplicates()
    )
    sample = sketches.station_day_sample(spark, any_data).toArrow().to_pandas()
    population_strata, sample_strata = (
        df.groupby(["sensor_id", df["date_time"].dt.date]) for df in (readings, sample)
    )
    assert (
        sample_strata.size().to_dict()
        == population_strata.size().clip(upper=12).to_dict()
    )
    assert sample_strata["weight"].sum().to_dict() == pytest.approx(
        population_strata.size().to_dict()
    )
    assert len(sample.drop(columns="weight").drop_duplicates().merge(readings)) == len(
        sample
    )


def test_sample_has_no_time_bias_and_is_independent_of_row_order(spark, sample_data):
    readings = Dataset(spark, sample_data / "sf0.01").readings
    sample = sample_days(readings, 12)
    assert_same_table(sample_days(readings.repartition(5), 12), sample)
    population = (
        read_valid_readings(sample_data / "sf0.01")
        .dropna(subset="sensor_id")
        .drop_duplicates()
    )
    population["place"] = population.groupby(
        ["sensor_id", population["date_time"].dt.date]
    )["date_time"].rank(pct=True)
    percentile_ranks = population.merge(
        sample.toArrow().to_pandas()[["entry_uid", "date_time"]]
    )["place"]
    assert 0.45 < (percentile_ranks <= 0.5).mean() < 0.55


def count_min_segments(values, tolerance):
    count, low, high = 1, values[0], values[0]
    for value in values:
        low, high = min(low, value), max(high, value)
        if high - low > tolerance:
            count, low, high = count + 1, value, value
    return count


def assert_valid_downsampling(spark, data_dir, **options):
    series = (
        read_valid_readings(data_dir)
        .groupby(["sensor_id", "date_time"])["data_no2"]
        .max()
        .dropna()
        .astype(float)
    )
    result = (
        sketches.series_compression(spark, data_dir, **options).toArrow().to_pandas()
    )
    downsampled = (
        result.set_index(["sensor_id", "date_time"], verify_integrity=True)["no2"]
        .astype(float)
        .sort_index()
    )
    assert downsampled.equals(series[downsampled.index])
    for sensor_id in series.index.unique("sensor_id"):
        points = series[sensor_id]
        retained_points = downsampled[sensor_id]
        assert (retained_points.index[0], retained_points.index[-1]) == (
            points.index[0],
            points.index[-1],
        )
        assert (
            np.abs(
                np.interp(
                    points.index.asi8, retained_points.index.asi8, retained_points
                )
                - points
            ).max()
            <= 10 + 1e-9
        )
        assert len(retained_points) <= 2 * count_min_segments(points.tolist(), 10)
    return downsampled


def test_downsampling_meets_error_and_size_bounds(spark, any_data):
    assert_valid_downsampling(spark, any_data)


@pytest.mark.parametrize("step", [0, 0.2, 2, 8])
def test_downsampling_meets_bounds_across_many_chunks(
    spark, tmp_path, as_if_large, configure, step
):
    configure({"spark.sql.shuffle.partitions": 16})
    random_walks = (
        1000 + np.random.default_rng(9).normal(0, step, (3, 200)).cumsum(axis=1).round()
    )
    readings = [
        make_reading(f"s{i}", at(0, minute), NO2=value)
        for (i, minute), value in np.ndenumerate(random_walks)
    ]
    data_dir = write_network(tmp_path, iot_data=readings)
    split_result = assert_valid_downsampling(spark, data_dir, chunk_points=13)
    configure({MAX_GROUP_ROWS.key: MAX_GROUP_ROWS.default})
    assert split_result.equals(
        assert_valid_downsampling(spark, data_dir, chunk_points=13)
    )
