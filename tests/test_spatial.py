"""Test neighbor search and connected components against brute-force results."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from airgauge.operators.components import connected_components
from airgauge.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from airgauge.sources.schemas import STATIONS_SCHEMA, to_ddl
from airgauge.spatial import (
    analyzer_hops,
    aqi_map_grid,
    calibration_chains,
    pollution_events,
)
from airgauge.spatial.neighborhood import Neighborhood
from tests.compare import assert_matches_definition, assert_rows
from tests.network import at, make_reading, station, write_network


def haversine_km(a, b):
    lat_a, lon_a, lat_b, lon_b = (
        math.radians(s[field]) for s in (a, b) for field in ("latitude", "longitude")
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_random_stations(count, lat_range, lon_range):
    rng = random.Random(4)
    locations = (
        (rng.uniform(*lat_range), (rng.uniform(*lon_range) + 180) % 360 - 180)
        for _ in range(count)
    )
    return [station(f"s{i:03}", *location) for i, location in enumerate(locations)]


def analyzer(sensor_id):
    return {"sensor_id": sensor_id, "hour_start": at(0), "quality_flag": "ok"}


@pytest.mark.parametrize(
    "area",
    [
        ((-0.04, 0.04), (-0.04, 0.04)),
        ((60, 60.05), (179.9, 180.1)),
        ((89.96, 90), (-180, 180)),
    ],
    ids=["equator", "date_line", "pole"],
)
def test_neighbor_pairs_match_brute_force_at_coordinate_boundaries(spark, area):
    stations = generate_random_stations(120, *area)
    distances = {
        (a["sensor_id"], b["sensor_id"]): haversine_km(a, b)
        for a, b in combinations(stations, 2)
    }
    pairs = (
        Neighborhood(spark.createDataFrame(stations, to_ddl(STATIONS_SCHEMA)))
        .pairs()
        .collect()
    )
    expected = {pair: km for pair, km in distances.items() if km <= 2}
    assert len(pairs) == len(expected)
    assert {(a, b): km for a, b, km in pairs} == pytest.approx(expected, abs=1e-9)


def test_long_chain_converges_quickly_and_breaks_ties_by_lowest_anchor_id(
    spark, tmp_path
):
    stations = [station(f"s{i:03}", 0.015 * i, 0.0) for i in range(401)]
    data_dir = write_network(
        tmp_path, stations=stations, analyzer_hours=map(analyzer, ["s000", "s400"])
    )
    with patch.object(
        calibration_chains, "materialize", wraps=calibration_chains.materialize
    ) as materialize_spy:
        result = analyzer_hops(spark, data_dir)
    assert_rows(
        result,
        [
            (f"s{i:03}", min(i, 400 - i), "s000" if i <= 200 else "s400")
            for i in range(401)
        ],
    )
    assert materialize_spy.call_count < 10


def test_chains_span_tiles_and_dense_clusters(spark, tmp_path, configure):
    configure({MAX_GROUP_ROWS.key: 200, MAX_BROADCAST_ROWS.key: 100})
    dense_cluster = [station(f"c{i:02}", 14.53 + i * 1e-6, -90.57) for i in range(70)]
    stations = [
        *generate_random_stations(60, (14.5, 14.56), (-90.6, -90.54)),
        *dense_cluster,
    ]
    data_dir = write_network(
        tmp_path, stations=stations, analyzer_hours=map(analyzer, ["s007", "s030"])
    )
    assert_matches_definition(analyzer_hops(spark, data_dir), analyzer_hops, data_dir)


def test_dense_cluster_avoids_pairwise_comparison(spark, tmp_path):
    dense_cluster = generate_random_stations(1000, (14.6, 14.6001), (-90.5, -90.4999))
    assert Neighborhood(
        spark.createDataFrame(dense_cluster, to_ddl(STATIONS_SCHEMA))
    ).reach.count() <= 8 * len(dense_cluster)
    data_dir = write_network(
        tmp_path,
        stations=dense_cluster,
        iot_data=[make_reading(s["sensor_id"], at(0), NO2=101) for s in dense_cluster],
    )
    assert_rows(
        pollution_events(spark, data_dir), [(at(0), "s000", at(0), 1000, 1000, 101)]
    )


def test_map_grid_wraps_around_date_line(spark, tmp_path):
    data_dir = write_network(
        tmp_path,
        stations=[station("a", 0.0, 180.0)],
        iot_data=[make_reading("a", at(0))],
    )
    assert {row.cell_col for row in aqi_map_grid(spark, data_dir).collect()} == {
        17998,
        17999,
        -18000,
        -17999,
    }


def test_connected_components_handles_chains_stars_and_cycles(spark, any_size):
    nodes = random.Random(7).sample(range(-(2**61), 2**61), 1503)
    chain = nodes[:1000]
    star = nodes[1000:1500]
    cycle = nodes[1500:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(cycle * 3),
        (5, 5),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(cycle),
        set(star),
        set(chain),
    ]
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
