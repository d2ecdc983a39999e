"""Brute-force comparison within buckets, using tiles of bounded size and without emitting individual pairs.

A small bucket is one tile. A large one is split into blocks, and each pair of blocks forms a tile. A pair that shares
several buckets is assigned to the one with the lowest path, so it is verified and counted once. Pairs within the same
``group`` are handled elsewhere and assigned to no bucket. A tile outputs only each set's link count and a spanning
forest. Before texts are fetched, tiles with long texts are split further by byte size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airgauge.llm.batches import rebatch_by_key
from airgauge.llm.similarity.shingles import SIGNATURE_LENGTH, compute_shingle_sets
from airgauge.operators.components import min_component_labels
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize

# Prune a pair only if its sketch match count is this many standard deviations below that expected at the threshold.
_SKETCH_MARGIN = 4.5
_MAX_CELLS_PER_CHUNK = 1 << 22


def build_small_bucket_blocks(small_buckets: DataFrame) -> DataFrame:
    """Turn each small bucket with at least two sets into a single ``block``, paired only with itself (``faces`` = 1)."""
    members = small_buckets.withColumn(
        "company", F.count("*").over(Window.partitionBy("path"))
    ).where("company > 1")
    return members.select(
        "path", "set_id", F.lit(0).alias("block"), F.lit(1).alias("faces")
    )


def build_large_bucket_blocks(members: DataFrame, limit: int) -> DataFrame:
    """Hash-partition buckets into blocks of about ``limit / 2`` sets, each paired with the first ``faces`` blocks.

    The blocks of a bucket's largest ``group`` come last and are paired only with the remaining blocks, so a bucket
    with a single group produces no tiles.
    """
    group_sizes = members.groupBy("path", "group").agg(
        F.count("*").alias("sets"), F.count("group").alias("inside")
    )
    bucket_stats = group_sizes.groupBy("path").agg(
        F.sum("sets").alias("sets"), F.max(F.struct("inside", "group")).alias("top")
    )
    n_top_blocks = F.ceil(2 * F.col("top.inside") / limit)
    n_other_blocks = F.ceil(2 * (F.col("sets") - F.col("top.inside")) / limit)
    in_top_group = F.col("group") == F.col("top.group")
    member_hash = F.xxhash64("set_id", "path")
    blocks = lookup_join(members, materialize(bucket_stats), ["path"]).select(
        *("path", "set_id"),
        F.when(in_top_group, n_other_blocks + F.pmod(member_hash, n_top_blocks))
        .otherwise(F.pmod(member_hash, n_other_blocks))
        .cast("int")
        .alias("block"),
        F.when(in_top_group, n_other_blocks)
        .otherwise(n_other_blocks + n_top_blocks)
        .cast("int")
        .alias("faces"),
    )
    return blocks.where("faces > 0")


def assign_tiles(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per set and ``tile``, listing the set's ``group`` and lower bucket paths in ``earlier``.

    ``side`` is 0 if the tile pairs a block with itself; otherwise -1 and 1 identify its two blocks.
    """
    buckets_by_set = blocks.groupBy("set_id").agg(
        F.collect_list(F.struct("path", "block", "faces")).alias("buckets")
    )
    members = buckets_by_set.join(sets, "set_id").select("*", F.inline("buckets"))
    members = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("faces") - 1))
    )
    lower_paths = F.filter("buckets.path", lambda path: path < F.col("path"))
    return members.select(
        F.xxhash64(
            "path", F.least("block", "other"), F.greatest("block", "other")
        ).alias("tile"),
        F.signum(F.col("block") - F.col("other")).cast("byte").alias("side"),
        F.array_compact(F.array_append(lower_paths, F.col("group"))).alias("earlier"),
        *("set_id", "doc_key", "copies", "bytes", "sketch"),
    )


def split_tiles_by_size(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Split each side of a tile into chunks of ``tile_bytes / 2`` and create a tile per pair of opposite chunks.

    The new tiles cover the same pairs exactly once. A chunk may exceed its target by less than its last text's size.
    """
    byte_offset = F.sum("bytes").over(
        Window.partitionBy("tile", "side").orderBy("set_id")
    ) - F.col("bytes")
    chunk = F.col("piece")
    other_chunk = F.col("other")
    chunked = members.repartition("tile").withColumn(
        "piece", F.struct("side", F.floor(2 * byte_offset / tile_bytes).alias("n"))
    )
    chunked = chunked.withColumn(
        "pieces", F.collect_set(chunk).over(Window.partitionBy("tile"))
    )
    paired = chunked.withColumn(
        "other", F.explode(F.filter("pieces", lambda x: x.side == -F.col("side")))
    )
    return paired.select(
        F.xxhash64(
            "tile", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
        ).alias("tile"),
        F.when(chunk < other_chunk, -1)
        .when(chunk > other_chunk, 1)
        .otherwise(0)
        .cast("byte")
        .alias("side"),
        *members.drop("tile", "side", "bytes").columns,
    )


def _intersection_sizes(
    members: np.ndarray, sizes: np.ndarray, rows: slice, columns: slice
) -> np.ndarray:
    """Return the ``rows`` by ``columns`` matrix of intersection sizes for the sets concatenated in ``members``."""
    codes, _ = pd.factorize(members)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    codes = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    overlaps = np.zeros((len(sizes[rows]), len(sizes[columns])), np.int32)
    n_shared = is_shared.sum()
    chunk_size = _MAX_CELLS_PER_CHUNK // len(sizes)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (codes >= start) & (codes < start + chunk_size)
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_shared - start)), np.float32
        )
        incidence[set_indices[in_chunk], codes[in_chunk] - start] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int32)
    return overlaps


class _Tile:
    """A tile's records, sorted by side, viewed as the ``rows`` and ``columns`` of a pairwise comparison matrix."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        sides = batch["side"].to_numpy()
        self.is_square = sides[0] == 0
        split_index = np.searchsorted(sides, 0)
        self.rows = slice(0, len(sides) if self.is_square else split_index)
        self.columns = slice(split_index, len(sides))

    def own_pairs(self) -> np.ndarray:
        """Return a mask of the pairs of distinct sets that share no group or earlier bucket, marking each once."""
        earlier = self.batch["earlier"]
        pair_mask = (
            _intersection_sizes(
                earlier.flatten().to_numpy(),
                np.diff(earlier.offsets),
                self.rows,
                self.columns,
            )
            == 0
        )
        return np.triu(pair_mask, 1) if self.is_square else pair_mask

    def ends(self, pair_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch indices of both endpoints of each pair in the mask."""
        rows, columns = np.nonzero(pair_mask)
        return rows, columns + self.columns.start

    def promising(self, min_matches: float) -> np.ndarray:
        """Flag the rows in any pair owned by this tile whose sketches match in at least ``min_matches`` positions."""
        sketches = np.frombuffer(
            b"".join(self.batch["sketch"].to_pylist()), np.uint8
        ).reshape(len(self.batch), -1)
        left = sketches[self.rows]
        right = sketches[self.columns]
        chunks = np.array_split(
            left, 1 + len(left) * right.size // _MAX_CELLS_PER_CHUNK
        )
        packed_matches = ((chunk[:, None] == right).view(np.uint64) for chunk in chunks)
        match_counts = np.concatenate(
            [
                np.bitwise_count(packed).sum(axis=2, dtype=np.uint8)
                for packed in packed_matches
            ]
        )
        is_similar = match_counts >= min_matches
        is_candidate = np.zeros(len(sketches), bool)
        if np.count_nonzero(is_similar) > self.is_square * len(left):
            is_candidate[np.concatenate(self.ends(is_similar & self.own_pairs()))] = (
                True
            )
        return is_candidate

    def links(self, width: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's linked document count in this tile, and the root set id of its connected component."""
        shingles, sizes = compute_shingle_sets(self.batch["text"], width)
        overlaps = _intersection_sizes(shingles, sizes, self.rows, self.columns)
        is_similar = (
            overlaps / (sizes[self.rows, None] + sizes[self.columns] - overlaps)
            >= threshold
        )
        a, b = self.ends(is_similar & self.own_pairs())
        copies = self.batch["copies"].to_numpy()
        link_counts = np.bincount(a, copies[b], len(sizes)) + np.bincount(
            b, copies[a], len(sizes)
        )
        return (
            link_counts.astype(np.int64),
            self.batch["set_id"].to_numpy()[min_component_labels(a, b, len(sizes))],
        )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "side", "set_id")


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[_Tile]]]:
    for batch, offsets in rebatch_by_key(batches, "tile"):
        yield batch, (
            _Tile(batch.slice(start, end - start))
            for start, end in pairwise(offsets.tolist())
        )


def promising_members(members: DataFrame, threshold: float) -> DataFrame:
    """Keep the rows of :func:`assign_tiles` whose sketch suggests a link in their tile. Only these need their text."""
    min_matches = (
        SIGNATURE_LENGTH * threshold
        - _SKETCH_MARGIN * (SIGNATURE_LENGTH * threshold * (1 - threshold)) ** 0.5
    )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tiles in _iter_tiles(batches):
            yield batch.drop_columns("sketch").filter(
                np.concatenate([tile.promising(min_matches) for tile in tiles])
            )

    return _repartition_by_tile(members).mapInArrow(
        filter_candidates, members.drop("sketch").schema
    )


def find_verified_links(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compare members on ``text`` and return ``set_id``, ``links`` and component ``root`` per linked set and tile."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tiles in _iter_tiles(batches):
            links, roots = map(
                np.concatenate, zip(*(tile.links(width, threshold) for tile in tiles))
            )
            yield pa.record_batch(
                {"set_id": batch["set_id"], "links": links, "root": roots}
            ).filter(links > 0)

    return _repartition_by_tile(members).mapInArrow(
        verify_candidates, "set_id long, links long, root long"
    )
