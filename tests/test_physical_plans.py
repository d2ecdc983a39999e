"""Test the physical plan properties that determine performance on a large cluster."""

import re
import shutil

import pytest

from airgauge import models, plans, quality, reports, spatial
from airgauge.functions.aqi import LEGACY
from airgauge.operators.scoring import as_score_rows, score_hour
from airgauge.sources.dataset import Dataset
from airgauge.sources.hub import repartition_for_decoding
from airgauge.sources.schemas import READINGS_SCHEMA
from tests.network import at


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_scoring_uses_one_pruned_scan_and_one_shuffle(spark, awkward_data, plan_of):
    plan = plan_of(
        as_score_rows(score_hour(Dataset(spark, awkward_data).readings, at(12), LEGACY))
    )
    assert (
        "GreaterThan(date_time,2024-03-04T02:00), LessThan(date_time,2024-03-04T13:00)"
        in plan
    )
    assert "entry_uid" not in re.search("ReadSchema: .*", plan)[0]
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "Sort"),
    ) == (1, 1, 0)


def test_decoding_parses_each_body_once_without_shuffle(spark, awkward_data, plan_of):
    plan = plan_of(plans.decode_readings(spark, awkward_data, clock="device"))
    assert (plan.count("from_json"), count_plan_nodes(plan, "Exchange")) == (1, 0)


@pytest.mark.parametrize(
    ("stored_bytes", "shuffles"), [(1 << 10, 0), (1 << 20, 1), (1 << 40, 0)]
)
def test_message_log_is_repartitioned_only_when_it_has_too_few_splits(
    spark, awkward_data, plan_of, stored_bytes, shuffles
):
    repartitioned_df = repartition_for_decoding(
        Dataset(spark, awkward_data).messages, stored_bytes
    )
    assert count_plan_nodes(plan_of(repartitioned_df), "Exchange") == shuffles


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (plans.reading_scores, 0),
        (plans.latest_reading, 1),
        (quality.spike_outliers, 1),
        (quality.stuck_channels, 1),
        (reports.measure_correlations, 1),
        (reports.pollutant_percentiles, 1),
        (reports.aqi_range_hours, 2),
        (reports.daily_station_aqi, 2),
        (reports.hourly_gap_fill, 2),
        (reports.pollution_episodes, 2),
    ],
)
def test_per_sensor_jobs_reuse_partitioning(
    spark, awkward_data, plan_of, job, shuffles
):
    plan = plan_of(job(spark, awkward_data))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        shuffles,
    )
    assert "Python" not in plan


@pytest.mark.parametrize("job", [plans.general_aqi])
def test_unused_wide_columns_are_pruned(spark, awkward_data, plan_of, job):
    assert not re.search(
        "ReadSchema: .*(entry_uid|body)", plan_of(job(spark, awkward_data))
    )


@pytest.mark.parametrize("job", [plans.latest_reading, reports.worst_stations_daily])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, awkward_data, plan_of, job
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, awkward_data)))


@pytest.mark.parametrize(
    "job",
    [plans.recent_history_join, quality.station_completeness, spatial.aqi_map_grid],
)
def test_large_joins_avoid_broadcast_cartesian_product_and_single_partition(
    spark, awkward_data, as_if_large, plan_of, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", plan_of(job(spark, awkward_data))
    )


def test_key_audit_does_not_shuffle_message_bodies(spark, awkward_data, plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*",
        plan_of(quality.payload_key_audit(spark, awkward_data)),
    )
    assert shuffle_inputs and "body" not in "".join(shuffle_inputs)


def test_drift_does_not_build_all_pairs_array(
    spark, awkward_data, as_if_large, plan_of
):
    assert "flatten" not in plan_of(models.sensor_drift(spark, awkward_data))


def test_neighbor_pairs_are_shuffled_once_per_join(
    spark, awkward_data, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = plan_of(spatial.neighbor_correlation(spark, awkward_data))
    partition_keys = [
        re.sub(r"#\d+L?", "", column)
        for column in re.findall(r"hashpartitioning\((\S+?),", plan)
    ]
    assert sorted(partition_keys) == ["sensor_a"] * 3 + ["sensor_b"] * 2
