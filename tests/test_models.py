"""Test models against closed-form solutions, held-out data and synthetic networks with known ground truth."""

import math

import numpy as np
import pandas as pd
import pytest

from airgauge import models
from airgauge.functions.measures import POLLUTANTS
from airgauge.plans import general_aqi
from airgauge.session import MAX_GROUP_ROWS
from tests.compare import assert_same_table, read_table, read_valid_readings
from tests.network import (
    CLEAN_AIR,
    make_analyzer_hour,
    at,
    make_reading,
    station,
    write_network,
)

pytestmark = pytest.mark.slow

HOUR = pd.Timedelta(hours=1)
POLLUTANT_COLUMNS = list(POLLUTANTS.values())


def run(job, spark, data_dir):
    return job(spark, str(data_dir)).toArrow().to_pandas()


def read_distinct_readings(data_dir):
    return read_valid_readings(data_dir).dropna(subset="sensor_id").drop_duplicates()


def compute_hourly_no2(data_dir):
    readings = read_valid_readings(data_dir).astype({"data_no2": float})
    return (
        readings.groupby(["sensor_id", readings["date_time"].dt.floor("h")])["data_no2"]
        .mean()
        .dropna()
    )


def copy_tables_with_overrides(source_dir, target_dir, **overrides):
    """Copy the model input tables to `target_dir`, replacing those given in `overrides`."""
    tables = {
        name: read_table(source_dir, name)
        for name in ("iot_data", "stations", "analyzer_hours")
    } | overrides
    records = {
        name: df.astype(object).where(df.notna(), None).to_dict("records")
        for name, df in tables.items()
    }
    return write_network(target_dir, **records)


def test_weather_response_matches_least_squares_fit(spark, any_data):
    complete_readings = read_distinct_readings(any_data).dropna(
        subset=["data_o3", "temp", "humidity"]
    )
    readings_by_sensor = {
        sensor_id: group
        for sensor_id, group in complete_readings.groupby("sensor_id")
        if len(group) >= 30
    }
    result = run(models.weather_response_fit, spark, any_data).set_index("sensor_id")
    assert sorted(result.index) == sorted(readings_by_sensor)
    for sensor_id, group in readings_by_sensor.items():
        features = np.column_stack(
            [np.ones(len(group)), group["temp"], group["humidity"]]
        )
        coefficients, rss, *_ = np.linalg.lstsq(
            features, group["data_o3"].to_numpy(float)
        )
        expected_fit = (
            [*coefficients, math.sqrt(rss[0] / len(group))]
            if len(rss)
            else [math.nan] * 4
        )
        assert result.loc[sensor_id].tolist() == pytest.approx(
            [len(group), *expected_fit], rel=1e-7, nan_ok=True
        )


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, any_data):
    expected = {}
    for _, group in (
        read_distinct_readings(any_data)
        .dropna(subset=POLLUTANT_COLUMNS)
        .groupby("sensor_id")
    ):
        if len(group) >= 50:
            centered = group[POLLUTANT_COLUMNS].to_numpy(float) - group[
                POLLUTANT_COLUMNS
            ].to_numpy(float).mean(axis=0)
            weighted = np.linalg.solve(
                np.cov(centered.T) + 1e-9 * np.eye(4), centered.T
            ).T
            expected |= dict(
                zip(
                    zip(group["entry_uid"], group["date_time"]),
                    (centered * weighted).sum(axis=1),
                )
            )
    result = run(models.reading_anomaly_scores, spark, any_data).set_index(
        ["entry_uid", "date_time"]
    )
    assert len(result) == len(expected) and result[
        "anomaly_score"
    ].to_dict() == pytest.approx(expected, rel=1e-7)
    assert result["anomalous"].equals(result["anomaly_score"] > 18.47)


def test_constant_channels_have_zero_anomaly_score(spark, tmp_path):
    data_dir = write_network(
        tmp_path, iot_data=[make_reading("a", at(hour)) for hour in range(50)]
    )
    assert (
        run(models.reading_anomaly_scores, spark, data_dir)["anomaly_score"].tolist()
        == [0] * 50
    )


def test_station_biases_match_ridge_solution(spark, any_data):
    observed = (
        compute_hourly_no2(any_data)
        .reset_index()
        .merge(read_table(any_data, "stations")[["sensor_id", "district"]])
    )
    expected = {}
    for _, group in observed.groupby("district"):
        station_dummies, hour_dummies = (
            pd.get_dummies(group[column], dtype=float)
            for column in ("sensor_id", "date_time")
        )
        features = np.hstack([station_dummies, hour_dummies])
        penalty = np.diag(
            [1.0] * station_dummies.shape[1] + [0.0] * hour_dummies.shape[1]
        )
        expected |= dict(
            zip(
                station_dummies,
                np.linalg.solve(
                    features.T @ features + penalty, features.T @ group["data_no2"]
                ),
            )
        )
    result = run(models.station_bias_fit, spark, any_data).set_index("sensor_id")
    assert result["bias"].to_dict() == pytest.approx(expected, abs=0.01)
    assert (
        result["hours"].to_dict()
        == observed.dropna()["sensor_id"].value_counts().to_dict()
    )


def test_clusters_are_compact_and_converged(spark, sample_data):
    readings = read_valid_readings(sample_data / "sf0.1").astype({"data_no2": float})
    hourly_means = readings.pivot_table(
        "data_no2", "sensor_id", readings["date_time"].dt.hour
    ).dropna()
    profiles = hourly_means.div(hourly_means.mean(axis=1), axis=0)
    result = (
        run(models.station_profile_clusters, spark, sample_data / "sf0.1")
        .set_index("sensor_id")
        .sort_index()
    )
    assert result.index.equals(profiles.index) and set(result["cluster_no"]) == {
        0,
        1,
        2,
        3,
    }
    centroids = profiles.groupby(result["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert result["distance"].tolist() == pytest.approx(
        distances[range(len(result)), result["cluster_no"]]
    )
    assert (distances.argmin(axis=1) == result["cluster_no"]).mean() >= 0.98
    assert (result["distance"] ** 2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, shapes):
    peak_hours = [0] * 20 + list(range(shapes))
    readings = [
        make_reading(f"s{i}", at(h), NO2=20 + (h == peak))
        for i, peak in enumerate(peak_hours)
        for h in range(24)
    ]
    result = run(
        models.station_profile_clusters,
        spark,
        write_network(tmp_path, iot_data=readings),
    )
    assert (
        set(result["cluster_no"]) == set(range(shapes))
        and result["distance"].max() < 1e-9
    )


def test_forecast_outperforms_persistence_baseline(spark, sample_data):
    predictions = run(models.aqi_forecast, spark, sample_data / "sf0.1").dropna()
    actual = predictions["actual_aqi"]
    assert np.linalg.norm(predictions["forecast_aqi"] - actual) <= 0.9 * np.linalg.norm(
        predictions["current_aqi"] - actual
    )


def test_exceedance_risk_meets_minimum_roc_auc(spark, sample_data):
    predictions = run(models.exceedance_risk, spark, sample_data / "sf0.1")
    positives = predictions["exceeded"].sum()
    negatives = (~predictions["exceeded"]).sum()
    roc_auc = (
        predictions["risk"].rank()[predictions["exceeded"]].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert roc_auc >= 0.65


def test_predictions_cover_recent_hours_with_actual_outcomes(spark, any_data):
    aqi = (
        run(general_aqi, spark, any_data)
        .set_index(["sensor_id", "hour_start"])["general_aqi"]
        .clip(0, 500)
        .to_dict()
    )
    latest_hour = max(hour for _, hour in aqi)
    recent_keys = [
        (sensor_id, hour) for sensor_id, hour in aqi if hour > latest_hour - 30 * HOUR
    ]
    future_aqi = {
        (sensor_id, hour): [aqi.get((sensor_id, hour + n * HOUR)) for n in range(1, 7)]
        for sensor_id, hour in recent_keys
    }

    forecasts = models.aqi_forecast(spark, any_data).collect()
    assert sorted(row[:4] for row in forecasts) == sorted(
        (*key, aqi[key], future_aqi[key][-1]) for key in recent_keys
    )
    assert all(0 <= row.forecast_aqi <= 500 for row in forecasts)

    known_future_aqi = {
        key: [value for value in future_aqi[key] if value is not None]
        for key in recent_keys
    }
    eligible_keys = [
        key
        for key in recent_keys
        if key[1] <= latest_hour - 6 * HOUR
        and aqi[key] <= 100
        and known_future_aqi[key]
    ]
    risks = models.exceedance_risk(spark, any_data).collect()
    assert sorted(row[:3] for row in risks) == sorted(
        (*key, max(known_future_aqi[key]) > 100) for key in eligible_keys
    )
    assert all(0 <= row.risk <= 1 for row in risks)


@pytest.mark.parametrize("job", [models.aqi_forecast, models.exceedance_risk])
def test_future_readings_do_not_leak_into_predictions(
    spark, sample_data, tmp_path, job
):
    data_dir = sample_data / "sf0.01"
    readings = read_table(data_dir, "iot_data")
    cutoff = readings["date_time"].max().floor("h") - 26 * HOUR
    readings.loc[readings["date_time"] >= cutoff, POLLUTANT_COLUMNS] *= 5
    before, after = (
        {
            tuple(row[:2]): row[-1]
            for row in job(spark, input_dir).collect()
            if row[1] < cutoff
        }
        for input_dir in (
            str(data_dir),
            copy_tables_with_overrides(data_dir, tmp_path, iot_data=readings),
        )
    )
    assert before and after == pytest.approx(before, rel=1e-6)


def test_calibration_halves_held_out_mae(spark, sample_data):
    held_out = (
        run(models.no2_calibration, spark, sample_data / "sf0.1")
        .query("held_out")
        .dropna()
    )
    calibrated_mae, raw_mae = (
        (held_out[column] - held_out["label_no2"]).abs().mean()
        for column in ("calibrated_no2", "raw_no2")
    )
    assert len(held_out) >= 200 and calibrated_mae <= 0.5 * raw_mae


def test_calibration_covers_every_hour_and_ignores_held_out_labels(
    spark, awkward_data, tmp_path
):
    key_columns = ["sensor_id", "hour_start"]
    result = (
        run(models.no2_calibration, spark, awkward_data)
        .set_index(key_columns)
        .sort_index()
    )
    assert result["raw_no2"].to_dict() == pytest.approx(
        compute_hourly_no2(awkward_data).to_dict()
    )
    assert np.isfinite(result["calibrated_no2"]).all()
    assert (
        result["held_out"] == (result.index.get_level_values("hour_start") >= at(7))
    ).all()

    analyzer_hours = read_table(awkward_data, "analyzer_hours")
    labels = (
        analyzer_hours.query("quality_flag == 'ok'")
        .drop_duplicates([*key_columns, "ref_no2"])
        .groupby(key_columns)["ref_no2"]
        .mean()
    )
    assert result["label_no2"].tolist() == pytest.approx(
        labels.reindex(result.index).tolist(), nan_ok=True
    )
    analyzer_hours.loc[analyzer_hours["hour_start"] >= at(7), "ref_no2"] += 500
    perturbed_result = run(
        models.no2_calibration,
        spark,
        copy_tables_with_overrides(
            awkward_data, tmp_path, analyzer_hours=analyzer_hours
        ),
    )
    assert perturbed_result.set_index(key_columns)[
        "calibrated_no2"
    ].to_dict() == pytest.approx(result["calibrated_no2"].to_dict())


def test_calibration_corrects_all_forty_device_models(spark, tmp_path):
    device_models = [f"m{i:02}" for i in range(40)]
    true_no2 = {
        (model, hour): 20.0 + 7 * hour % 40
        for model in device_models
        for hour in range(72)
    }
    reported_no2 = {
        (model, hour): 1.5 * level + 9 if model == "m39" else level
        for (model, hour), level in true_no2.items()
    }
    readings = [
        make_reading(model, at(hour), NO2=level)
        for (model, hour), level in reported_no2.items()
    ]
    labels = [
        make_analyzer_hour(model, at(hour), level)
        for (model, hour), level in true_no2.items()
    ]
    stations = [station(model, device_model=model) for model in device_models]
    data_dir = write_network(
        tmp_path, iot_data=readings, analyzer_hours=labels, stations=stations
    )
    held_out = run(models.no2_calibration, spark, data_dir).query("held_out")
    assert (held_out["calibrated_no2"] - held_out["label_no2"]).abs().max() < 1.5


def test_imputation_is_unchanged_when_sensor_groups_are_split(
    spark, awkward_data, configure
):
    expected = models.channel_imputation(spark, awkward_data).toArrow()
    configure({MAX_GROUP_ROWS.key: 7})
    assert_same_table(models.channel_imputation(spark, awkward_data), expected)


def assert_imputation_halves_the_error_of_the_sensor_median(spark, data_dir):
    observed = run(models.channel_imputation, spark, data_dir).dropna()
    median = observed.groupby("sensor_id")["observed_co"].transform("median")
    actual = observed["observed_co"]
    assert (observed["estimated_co"] - actual).abs().mean() <= 0.5 * (
        median - actual
    ).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_imputation_is_accurate(spark, sample_data, any_size, scale):
    assert_imputation_halves_the_error_of_the_sensor_median(spark, sample_data / scale)


def test_imputation_is_accurate_when_sensors_share_gateway_id(
    spark, sample_data, tmp_path
):
    data_dir = sample_data / "sf0.01"
    readings = read_table(data_dir, "iot_data")
    readings.loc[::3, "sensor_id"] = "gateway"
    assert_imputation_halves_the_error_of_the_sensor_median(
        spark, copy_tables_with_overrides(data_dir, tmp_path, iot_data=readings)
    )


def test_imputation_covers_every_reading_without_target_leakage(
    spark, awkward_data, tmp_path
):
    key_columns = ["entry_uid", "date_time"]
    result = (
        run(models.channel_imputation, spark, awkward_data)
        .set_index(key_columns)
        .sort_index()
    )
    assert result["observed_co"].equals(
        read_distinct_readings(awkward_data)
        .set_index(key_columns)["data_co"]
        .sort_index()
    )
    assert result["estimated_co"].between(0, 100).all()
    assert result["filled_co"].equals(
        result["observed_co"].astype(float).fillna(result["estimated_co"])
    )

    readings = read_table(awkward_data, "iot_data")
    target_key = result.dropna().index[0]
    readings.loc[readings["entry_uid"] == target_key[0], "data_co"] = 77
    perturbed_result = run(
        models.channel_imputation,
        spark,
        copy_tables_with_overrides(awkward_data, tmp_path, iot_data=readings),
    ).set_index(key_columns)
    assert perturbed_result.loc[target_key, "estimated_co"] == pytest.approx(
        result.loc[target_key, "estimated_co"], rel=1e-9
    )


def test_apportionment_recovers_synthetic_sources(spark, tmp_path):
    true_signatures = {
        "traffic": (0.30, 0.00, 0.65, 0.05),
        "industry": (0.10, 0.00, 0.20, 0.70),
        "smoke": (0.90, 0.05, 0.05, 0.00),
        "photochemical": (0.00, 1.00, 0.00, 0.00),
    }
    scales = np.array([2, 0.03, 40, 6])
    signature_matrix = np.array(list(true_signatures.values()))
    contributions = np.random.default_rng(10).gamma(0.5, 1, (2000, 4)) + 1e-3
    levels = contributions @ signature_matrix * scales
    readings = [
        make_reading("a", at(hour), **dict(zip(POLLUTANTS, row)))
        for hour, row in enumerate(levels)
    ]
    readings.append(make_reading("without_so2", at(0), SO2=0))
    result = run(
        models.source_apportionment, spark, write_network(tmp_path, iot_data=readings)
    ).set_index("sensor_id")

    by_hour = result.loc["a"].groupby("hour_start")
    assert by_hour["share"].sum().tolist() == pytest.approx([1] * len(levels))
    assert (
        np.abs(by_hour[["co", "o3", "no2", "so2"]].sum() - levels)
        .mean(axis=0)
        .le(0.02 * scales)
        .all()
    )
    for i, (source, signature) in enumerate(true_signatures.items()):
        estimates = result.loc["a"].query("source == @source").sort_values("hour_start")
        scaled_signature = signature * scales / levels.mean(axis=0)
        assert estimates.filter(like="signature").iloc[0].tolist() == pytest.approx(
            scaled_signature / scaled_signature.sum(), abs=0.06
        )
        assert (
            np.corrcoef(
                estimates[["co", "o3", "no2", "so2"]].sum(axis=1), contributions[:, i]
            )[0, 1]
            > 0.98
        )
    assert result.loc["without_so2"].query("source == 'industry'")[
        "share"
    ].tolist() == [0]


def test_traffic_co_is_not_attributed_to_smoke(spark, tmp_path):
    rng = np.random.default_rng(12)
    exhaust_signature = np.array([2, 0, 30, 0])
    site_types = {
        f"{site_type}{i}": site_type
        for site_type in ("traffic", "urban", "rural")
        for i in range(2)
    }

    def simulate_levels(site_type, hour):
        traffic_volume = {"traffic": 1, "urban": 0.3, "rural": 0.05}[site_type] * (
            3 if hour % 24 in (7, 8, 17, 18) else 1
        )
        smoke_co = 3 * (site_type == "rural" and 48 <= hour < 53)
        return (
            traffic_volume * exhaust_signature
            + [0.02 + smoke_co, 0.02, 1 + 40 * (rng.random() < 0.1), 3]
        ) * rng.uniform(0.95, 1.05, 4)

    levels = {
        (sensor_id, hour): simulate_levels(site_type, hour)
        for sensor_id, site_type in site_types.items()
        for hour in range(120)
    }
    readings = [
        make_reading(sensor_id, at(hour), **dict(zip(POLLUTANTS, row)))
        for (sensor_id, hour), row in levels.items()
    ]
    data_dir = write_network(
        tmp_path,
        iot_data=readings,
        stations=[
            station(sensor_id, site_type=site_types[sensor_id])
            for sensor_id in site_types
        ],
    )
    result = run(models.source_apportionment, spark, data_dir)
    co = result.groupby(["site_type", "source"])["co"].sum()
    assert (
        co["traffic", "traffic"] > 0.85 * co["traffic"].sum()
        and co["rural", "smoke"] > 0.3 * co["rural"].sum()
    )
    assert result["residual"].median() < 0.05


def test_diagnosis_flags_only_faulty_channels_in_small_network(spark, tmp_path):
    rng, num_hours = np.random.default_rng(13), 336
    weather = rng.normal(0, 0.2, (num_hours, 1))
    levels = {
        sensor_id: list(CLEAN_AIR.values())
        * np.exp(weather + rng.normal(0, 0.03, (num_hours, 6)))
        for sensor_id in "abcd"
    }
    levels["a"][:, 2] += np.linspace(0, 36, num_hours)
    levels["b"][100:112, 4] = 55
    readings = [
        make_reading(sensor_id, at(h), **dict(zip(CLEAN_AIR, row)))
        for sensor_id in levels
        for h, row in enumerate(levels[sensor_id])
    ]
    data_dir = write_network(tmp_path, iot_data=readings, stations=map(station, levels))
    result = run(models.sensor_fault_diagnosis, spark, data_dir)
    diagnoses = sorted(
        result[["sensor_id", "diagnosis", "measure"]].itertuples(index=False, name=None)
    )
    assert diagnoses == [
        ("a", "drift", "NO2"),
        ("b", "frozen", "humidity"),
        ("c", "healthy", None),
        ("d", "healthy", None),
    ]


def test_diagnosis_distinguishes_injected_faults_from_real_pollution(spark, tmp_path):
    rng = np.random.default_rng(11)
    num_hours = 336
    onset = 150
    sensor_ids = [
        "shifted",
        "creeping",
        "frozen",
        "dropout",
        "stopped",
        "near_a_fire",
        *(f"sound{i}" for i in range(20)),
    ]
    weather = rng.normal(0, 0.3, (num_hours, 1))
    levels = {
        sensor_id: [1.5, 0.02, 20, 4]
        * np.exp(
            weather
            + rng.normal(0, 0.15, (num_hours, 1))
            + rng.normal(0, 0.03, (num_hours, 4))
        )
        for sensor_id in sensor_ids
    }
    # Simulate an SO2 plume in the final days that affects every station by a different amount.
    for sensor_id in sensor_ids:
        levels[sensor_id][-100:, 3] += rng.uniform(5, 60)
    levels["shifted"][onset:, 2] *= 1.8
    levels["creeping"][onset:, 1] *= np.linspace(1, 0.65, num_hours - onset)
    levels["frozen"][onset : onset + 20, 0] = 1.25
    levels["dropout"][onset:, 3] = 0
    levels["stopped"] = levels["stopped"][: onset + 1]
    levels["near_a_fire"][onset : onset + 12] *= 2.6
    readings = [
        make_reading(
            sensor_id,
            at(hour),
            humidity=40 + hour % 24,
            temperature=30 - hour % 24,
            **dict(zip(POLLUTANTS, row)),
        )
        for sensor_id in sensor_ids
        for hour, row in enumerate(levels[sensor_id])
    ]
    stations = [
        *map(station, sensor_ids),
        station("never_heard", installed_at=at(onset + 2)),
    ]
    data_dir = write_network(
        tmp_path,
        iot_data=[*readings, make_reading("mistyped", at(0))],
        stations=stations,
    )
    result = run(models.sensor_fault_diagnosis, spark, data_dir).set_index("sensor_id")

    faults = result.dropna(subset="visit_rank").sort_values("visit_rank")
    assert list(
        faults[["diagnosis", "measure", "ongoing", "visit_rank"]].itertuples(name=None)
    ) == [
        ("dropout", "dropout", "SO2", True, 1),
        ("stopped", "silent", None, True, 2),
        ("never_heard", "silent", None, True, 3),
        ("shifted", "drift", "NO2", True, 4),
        ("creeping", "drift", "O3", True, 5),
        ("frozen", "frozen", "CO", False, 6),
    ]
    # Drift is fitted to daily levels, so its onset is only accurate to within a day.
    tolerance = faults["diagnosis"].map(
        lambda diagnosis: 24 * HOUR if diagnosis == "drift" else 3 * HOUR
    )
    assert ((faults["onset"] - at(onset)).abs() <= tolerance).all()
    assert result.loc["near_a_fire", "diagnosis"] == "local_pollution"
    assert set(result.filter(like="sound", axis=0)["diagnosis"]) == {"healthy"}
