"""Calibration chains: shortest paths from the analyzers through the graph of neighbouring stations.

Links are partitioned into *tiles*, compact areas with a bounded number of links. Each iteration extends the frontier
(the chains improved in the previous iteration) to the tile boundary, so the iteration count grows with the number of
tiles a chain crosses rather than its hops. Dense patches have too many outgoing links to enumerate, so chains are
extended from them by one hop per iteration.
"""

from collections import defaultdict
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.geo import AXES
from airgauge.operators.skew import lookup_join
from airgauge.session import MAX_GROUP_ROWS
from airgauge.sources.dataset import Dataset
from airgauge.sources.schemas import to_ddl
from airgauge.sources.scratch import materialize, materialize_and_clean_up
from airgauge.spatial.neighborhood import NEIGHBOR_RADIUS_KM, Neighborhood

CHAINS_SCHEMA = {"sensor_id": "string", "hops": "int", "anchor_id": "string"}

# A patch with more stations than this is considered dense.
MAX_LISTED_STATIONS = 32

# Links are sorted by nested cubes for spatial locality. Each value is the log2 of a cube's side length in patches.
_CUBE_BITS = (10, 8, 6, 4, 2)


def _tiled_links(neighborhood: Neighborhood, dense_patches: DataFrame) -> DataFrame:
    """Build the links from each ``source`` outside the dense patches to a ``sensor_id``, and assign each a ``tile``."""
    sources = neighborhood.members.join(
        dense_patches, "other_patch", "left_anti"
    ).withColumnRenamed("sensor_id", "source")
    candidates = lookup_join(
        neighborhood.reach, sources, ["other_patch"], at_most=neighborhood.size
    )
    links = candidates.where(
        (F.col("source") != F.col("sensor_id")) & neighborhood.is_near()
    )
    sort_keys = [
        *(
            F.shiftright(F.col("other_patch")[axis], bits)
            for bits in _CUBE_BITS
            for axis in AXES
        ),
        "sensor_id",
    ]
    tile = F.expr(
        f"monotonically_increasing_id() DIV {MAX_GROUP_ROWS.of(links.sparkSession)}"
    ).alias("tile")
    sorted_links = links.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize(sorted_links.select(tile, "source", "sensor_id"))


def _search_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm within one tile, starting from the sources whose ``hops`` is set."""
    adjacency = defaultdict(list)
    for source, station in zip(tile.source, tile.sensor_id):
        adjacency[source].append(station)
    seeds = tile.dropna(subset="hops").drop_duplicates("source")
    queue = sorted(zip(seeds.hops.astype(int), seeds.anchor_id, seeds.source))
    chains = {}
    while queue:
        hops, anchor, station = heappop(queue)
        if station not in chains:
            chains[station] = (station, hops, anchor)
            for neighbor in adjacency[station]:
                heappush(queue, (hops + 1, anchor, neighbor))
    return pd.DataFrame(chains.values(), columns=list(CHAINS_SCHEMA))


def _extend_within_tiles(
    frontier: DataFrame, count: int, links: DataFrame
) -> DataFrame:
    """Extend the ``count`` chains in ``frontier`` within the tiles where they end."""
    seeds = frontier.withColumnRenamed("sensor_id", "source")
    active_tiles = (
        lookup_join(links, seeds, ["source"], "left_semi", count)
        .select("tile")
        .distinct()
    )
    active_links = lookup_join(
        links.join(active_tiles, "tile", "left_semi"), seeds, ["source"], "left", count
    )
    return active_links.groupBy("tile").applyInPandas(
        _search_tile, to_ddl(CHAINS_SCHEMA)
    )


def _extend_from_dense_patches(
    frontier: DataFrame, count: int, neighborhood: Neighborhood, reach: DataFrame
) -> DataFrame:
    """Extend the ``count`` chains in ``frontier`` by one hop, using the ``reach`` rows for dense patches."""
    best = F.min(F.struct("hops", "anchor_id")).alias("best")
    # A station in range of an entire patch needs only the patch's best candidate, not the best for each location.
    location_keys = ["other_patch", "other_position"]
    candidates = (
        frontier.join(neighborhood.members, "sensor_id")
        .groupingSets([location_keys, location_keys[:1]], *location_keys)
        .agg(best, (F.grouping("other_position") == 1).alias("whole"))
    )
    joined = lookup_join(reach, candidates, ["other_patch", "whole"], at_most=2 * count)
    reached = (
        joined.where(F.col("whole") | neighborhood.is_near())
        .groupBy("sensor_id")
        .agg(F.min("best").alias("best"))
    )
    return reached.select(
        "sensor_id", (F.col("best.hops") + 1).alias("hops"), "best.anchor_id"
    )


def find_shortest_chains(anchors: DataFrame, neighborhood: Neighborhood) -> DataFrame:
    """Find each reachable station's minimum ``hops`` to an anchor, breaking ties by the smallest ``anchor_id``."""
    patch_counts = neighborhood.members.groupBy("other_patch").count()
    dense_patches = materialize(
        patch_counts.where(F.col("count") > MAX_LISTED_STATIONS).drop("count")
    )
    links = _tiled_links(neighborhood, dense_patches)
    if num_dense := dense_patches.count():
        dense_reach = materialize(
            lookup_join(
                neighborhood.reach,
                dense_patches,
                ["other_patch"],
                "left_semi",
                num_dense,
            )
        )

    chains = materialize(
        anchors.selectExpr(
            "sensor_id", "0 AS hops", "sensor_id AS anchor_id", "true AS improved"
        )
    )
    while frontier_size := (
        frontier := chains.where("improved").drop("improved")
    ).count():
        candidates = _extend_within_tiles(frontier, frontier_size, links)
        if num_dense:
            candidates = candidates.union(
                _extend_from_dense_patches(
                    frontier, frontier_size, neighborhood, dense_reach
                )
            )
        # False sorts first, so a candidate that ties with the current chain is not marked as improved.
        combined = chains.withColumn("improved", F.lit(False)).union(
            candidates.withColumn("improved", F.lit(True))
        )
        best = combined.groupBy("sensor_id").agg(
            F.min(F.struct("hops", "anchor_id", "improved")).alias("best")
        )
        chains = materialize(best.select("sensor_id", "best.*"))
    return chains.drop("improved")


def analyzer_hops(
    spark: SparkSession, data_dir: str, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Find each station's shortest chain to a station with a working analyzer, using links of up to ``radius_km``."""
    dataset = Dataset(spark, data_dir)
    stations = dataset.stations.select("sensor_id")
    working_analyzers = (
        dataset.analyzer_hours.where(F.col("quality_flag") == "ok")
        .select("sensor_id")
        .distinct()
    )
    anchors = stations.join(working_analyzers, "sensor_id")
    chains = materialize_and_clean_up(
        lambda: find_shortest_chains(anchors, Neighborhood(dataset.stations, radius_km))
    )
    return stations.join(chains, "sensor_id", "left")
