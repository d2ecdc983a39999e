"""Tests for the chosen-path similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from airgauge.llm import queries
from airgauge.llm.similarity import (
    JoinSettings,
    drop_near_duplicates,
    join,
    paths,
    similarity_classes,
)
from airgauge.llm.similarity.paths import expected_recall
from airgauge.llm.similarity.tiles import split_tiles_by_size
from tests.compare import assert_rows, read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    words,
)


def find_near_duplicates_brute_force(texts):
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    shingle_sets = [
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        for tokens in tokenized
    ]
    adjacency = [
        [i for i, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)]
        for a in shingle_sets
    ]
    labels = list(range(len(texts)))
    while labels != (
        new_labels := [min(labels[i] for i in neighbours) for neighbours in adjacency]
    ):
        labels = new_labels
    return [
        (n, label, len(adjacency[n]) - 1, labels.count(label), label == n)
        for n, label in enumerate(labels)
    ]


def make_edited_text(seed, n_edits):
    tokens = words(150, "original")
    for position in random.Random(seed).sample(range(150), n_edits):
        tokens[position] = f"new{seed}"
    return " ".join(tokens)


def test_matches_brute_force_on_sample_data(spark, sample_data):
    texts = (
        read_table(sample_data / "sf0.001", "documents")
        .sort_values("doc_id")
        .text.tolist()
    )
    assert_rows(
        queries.near_duplicate_classes(spark, str(sample_data / "sf0.001")),
        find_near_duplicates_brute_force(texts),
    )


@pytest.mark.parametrize("tile_bytes", [JoinSettings.tile_bytes, 5000])
def test_split_and_tiled_buckets_handle_dense_clusters_chains_and_edge_cases(
    spark, tile_bytes
):
    chain_words = words(140, "chain")
    long_text = generate_text(40_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_edited_text(seed, 1 + seed % 2) for seed in range(45)),
        *(
            f"{generate_text(25, 'common')} {generate_text(25, seed)}"
            for seed in range(45)
        ),
        *[make_edited_text(0, 1)] * 30,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 41, 8)),
        *(
            generate_text(44, "border"),
            generate_text(54, "border"),
            generate_text(43, "below"),
            generate_text(53, "below"),
        ),
    ]
    expected = [
        *find_near_duplicates_brute_force(texts),
        (len(texts), len(texts), 1, 2, True),
        (len(texts) + 1, len(texts), 1, 2, False),
    ]
    docs_df = make_documents_df(spark, [*texts, long_text, f"start {long_text}"])
    assert_rows(
        similarity_classes(
            docs_df, JoinSettings(bucket_limit=16, tile_bytes=tile_bytes)
        ),
        expected,
    )


def test_dense_clusters_avoid_quadratic_comparisons(spark, monkeypatch):
    original_filter = join.promising_members
    compared_counts = []

    def spy_filter(members_df, threshold):
        compared_counts.append(members_df.filter("side != 0").count())
        return original_filter(members_df, threshold)

    monkeypatch.setattr(join, "promising_members", spy_filter)
    near_duplicates = [make_edited_text(seed, 1) for seed in range(600)]
    below_threshold = [
        f"{generate_text(130, 'template')} {generate_text(18, seed)}"
        for seed in range(600)
    ]
    expected = [
        *((n, 0, 599, 600, n == 0) for n in range(600)),
        *((n, n, 0, 1, True) for n in range(600, 1200)),
    ]
    assert_rows(
        similarity_classes(
            make_documents_df(spark, near_duplicates + below_threshold),
            JoinSettings(bucket_limit=100),
        ),
        expected,
    )
    assert sum(compared_counts) < len(expected)


def test_bucket_density_lookup_is_not_recomputed(spark, monkeypatch):
    original_join = paths.lookup_join
    computed_count = spark.sparkContext.accumulator(0)
    expected_counts = []

    def count_rows(batches):
        for batch in batches:
            computed_count.add(len(batch))
            yield batch

    def spy_join(df, lookup_df, keys, how="inner", **options):
        joined_df = original_join(df, lookup_df, keys, how, **options)
        if how == "left":
            return joined_df
        expected_counts.append(joined_df.count())
        return joined_df.mapInArrow(count_rows, joined_df.schema)

    monkeypatch.setattr(paths, "lookup_join", spy_join)
    texts = [
        *(make_edited_text(seed, 1) for seed in range(40)),
        *(f"{generate_text(25, 'common')} {generate_text(25, n)}" for n in range(60)),
    ]
    assert_rows(
        similarity_classes(
            make_documents_df(spark, texts), JoinSettings(bucket_limit=24)
        ),
        find_near_duplicates_brute_force(texts),
    )
    assert 0 < computed_count.value == sum(expected_counts)


def test_edges_between_clusters_with_different_centres_are_counted_once(
    spark, monkeypatch
):
    original_find_clusters = join.find_crowds
    cluster_ids = set()

    def spy_find_clusters(*args):
        clusters_df = original_find_clusters(*args)
        cluster_ids.update(row.crowd_id for row in clusters_df.collect())
        return clusters_df

    monkeypatch.setattr(join, "find_crowds", spy_find_clusters)
    texts = [
        f"{make_edited_text(seed, 1 + seed % 5)} {generate_text(6, seed % 2)}"
        for seed in range(240)
    ]
    assert_rows(
        similarity_classes(
            make_documents_df(spark, texts), JoinSettings(bucket_limit=40)
        ),
        find_near_duplicates_brute_force(texts),
    )
    assert len(cluster_ids) > 1


def test_matches_brute_force_on_both_sides_of_clique_boundary(spark):
    def make_variant(cluster, seed, n_extra_words):
        tokens = words(94, cluster)
        tokens[7 * seed % 94] = f"new{seed}"
        return " ".join(tokens + words(n_extra_words, seed))

    # Two 94-word texts with one edit each are exactly at the similarity threshold; an extra word puts them below it.
    texts = [
        make_variant(cluster, seed, n_extra_words=seed % 4 // 3)
        for cluster in ("one", "other")
        for seed in range(60)
    ]
    texts += [
        *texts[:8],
        *texts[:3],
        generate_text(94, "one"),
        generate_text(80, "one"),
        generate_text(110, "other"),
    ]
    docs_df = make_documents_df(spark, texts)
    assert_rows(
        similarity_classes(docs_df.union(docs_df), JoinSettings(bucket_limit=16)),
        find_near_duplicates_brute_force(texts),
    )


def test_split_tiles_bounds_size_and_preserves_each_pair_once(spark):
    def group_by_tile(rows):
        tiles = defaultdict(list)
        for tile, side, set_id, *_ in rows:
            tiles[tile].append((set_id, side))
        return [sorted(members) for members in tiles.values()]

    def get_candidate_pairs(rows):
        tile_pairs = (
            pair for tile in group_by_tile(rows) for pair in combinations(tile, 2)
        )
        return sorted(
            (a, b) for (a, side), (b, other_side) in tile_pairs if side == -other_side
        )

    sizes = [0, 0, *random.Random(0).choices(range(300), k=88)]
    rows = [
        (int(n >= 40), 0 if n < 40 else (-1) ** n, n, size)
        for n, size in enumerate(sizes)
    ]
    split_rows = split_tiles_by_size(
        table(spark, rows, "tile long, side byte, set_id long, bytes long"), 1000
    ).collect()
    assert get_candidate_pairs(split_rows) == get_candidate_pairs(rows)
    assert max(
        sum(sizes[set_id] for set_id, _ in tile) for tile in group_by_tile(split_rows)
    ) < 1000 + 2 * max(sizes)


def test_deduplication_keeps_one_row_per_class_and_null_ids_sort_last(spark):
    a, b, c = (generate_text(60, seed) for seed in "abc")
    docs_df = table(
        spark,
        [(None, a), (7, f"{a} more"), (7, f"{a} more"), (9, a), (7, b), (None, c)],
    )
    assert_rows(drop_near_duplicates(docs_df), [(7, f"{a} more"), (7, b), (None, c)])


def test_recall_increases_with_runs_and_decreases_with_depth():
    assert expected_recall([], 0.8) == pytest.approx(0, abs=1e-9)
    assert expected_recall([1], 0.8) == pytest.approx(
        0.75 * 0.8 + 0.25 * 0.96, abs=1e-3
    )
    assert (
        expected_recall([9], 0.8)
        < expected_recall([3], 0.8)
        < expected_recall([3, 3], 0.8)
    )
    assert expected_recall([20], 1.0) == 1


def test_rejects_out_of_range_recall():
    with pytest.raises(ValueError, match="out of range"):
        JoinSettings(recall=1)
