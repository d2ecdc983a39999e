"""Tests that grouped operations and lookup joins return the same results under every execution strategy."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from airgauge.operators import skew
from airgauge.operators.groups import (
    RangePartitionedGroups,
    apply_by_group_size,
    distinct_by_group,
    nearest_rank,
    compute_running_totals,
)
from airgauge.operators.skew import HotGroups, count_hot_keys, lookup_join, salted_join
from airgauge.session import MAX_GROUP_ROWS
from tests.compare import assert_rows

_RNG = random.Random(3)
ROWS = [
    *(
        (
            _RNG.choice(["hot", "hot", "hot", "a", None]),
            n,
            _RNG.choice([None, *range(-9, 30)]),
        )
        for n in range(400)
    ),
    ("single", 400, 5),
    ("without_values", 401, None),
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, place int, value int")


@pytest.fixture(params=[1000, 150, 1], ids=["whole", "mixed", "split"])
def any_limit(request, configure):
    configure(
        {
            MAX_GROUP_ROWS.key: request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def group_values_by_key():
    values_by_key = defaultdict(list)
    for key, _, value in ROWS:
        values_by_key[key] += [] if value is None else [value]
    return {key: sorted(values) for key, values in values_by_key.items()}


def test_running_totals(rows, any_limit):
    expected = []
    for key in group_values_by_key():
        group_rows = [row for row in reversed(ROWS) if row[0] == key]
        sums = accumulate(value or 0 for *_, value in group_rows)
        expected += [
            (*row, count, total)
            for count, (row, total) in enumerate(zip(group_rows, sums), 1)
        ]
    totals_df = compute_running_totals(
        rows, ["key"], [F.desc("place")], count=F.lit(1), total=F.zeroifnull("value")
    )
    assert_rows(totals_df, expected)


def test_max_over_preceding_rows(rows, any_limit):
    def get_preceding_max(key, position, _):
        return max(
            (
                value
                for row_key, _, value in ROWS[:position]
                if row_key == key and value is not None
            ),
            default=None,
        )

    actual_df = apply_by_group_size(
        rows,
        ["key"],
        lambda df, groups: groups.with_earlier_maxima(
            df, ["place"], top=F.col("value")
        ),
    )
    assert_rows(actual_df, [(*row, get_preceding_max(*row)) for row in ROWS])


def test_order_statistics(rows, any_limit):
    percentiles = (1, 7, 50, 98, 100)
    ranks = {f"p{percentile}": nearest_rank(percentile) for percentile in percentiles}
    actual_df = apply_by_group_size(
        rows,
        ["key"],
        lambda df, groups: groups.order_statistics(df, ["value"], **ranks),
    )
    expected = [
        (
            key,
            (
                (
                    len(values),
                    *(
                        values[math.ceil(percentile * len(values) / 100) - 1]
                        for percentile in percentiles
                    ),
                )
                if values
                else None
            ),
        )
        for key, values in group_values_by_key().items()
    ]
    assert_rows(actual_df, expected)


def test_lower_medians(rows, any_limit):
    medians = {
        key: values[(len(values) - 1) // 2]
        for key, values in group_values_by_key().items()
        if len(values) >= 2
    }
    actual_df = apply_by_group_size(
        rows,
        ["key"],
        lambda df, groups: groups.with_lower_medians(df, {"median": "value"}, 2),
    )
    assert_rows(actual_df, [(*row, medians.get(row[0])) for row in ROWS])


def test_distinct_by_group(rows, any_limit):
    assert_rows(
        distinct_by_group(rows.drop("place"), ["key"]),
        {(key, value) for key, _, value in ROWS},
    )


def get_split_keys(input_df, max_rows):
    split_df = apply_by_group_size(
        input_df,
        ["key"],
        lambda df, groups: df.filter(F.lit(groups.are_split)),
        max_rows,
    )
    return {row.key for row in split_df.collect()}


def test_only_hot_groups_are_split(rows):
    assert get_split_keys(rows, 150) == {"hot"}


def test_only_hot_groups_are_split_above_max_listed_groups(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 2)
    assert get_split_keys(rows, 10) == {"hot", "a", None}


@pytest.mark.parametrize("listed", [1000, 1])
def test_precomputed_counts_detect_hot_single_and_composite_keys(
    rows, configure, monkeypatch, listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed)
    configure({MAX_GROUP_ROWS.key: 3})
    for keys, counts in zip(
        (["key"], ["key", "value"]), count_hot_keys(rows, "key", "value")
    ):
        precomputed = HotGroups(rows.limit(0), keys, counts=counts)
        expected = HotGroups(rows, keys)
        assert 0 < precomputed.total == expected.total < len(ROWS)
        assert_rows(
            precomputed.with_sizes(rows, "size"),
            map(tuple, expected.with_sizes(rows, "size").collect()),
        )


def test_split_group_is_range_partitioned_into_ordered_chunks(rows, as_if_large):
    chunked_df = RangePartitionedGroups(["key"]).in_chunks(
        rows.filter(F.col("key") == "hot"), "place"
    )
    chunk_ids = [row.chunk for row in chunked_df.orderBy("place").collect()]
    assert chunk_ids == sorted(chunk_ids)
    assert max(map(chunk_ids.count, chunk_ids)) < len(chunk_ids) / 3


def test_chunks_respect_row_limit_under_adaptive_execution(rows, configure):
    configure({MAX_GROUP_ROWS.key: 20})
    chunked_df = apply_by_group_size(
        rows, ["key"], lambda df, groups: groups.in_chunks(df, "place")
    )
    assert (
        chunked_df.groupBy("key", "chunk").count().agg(F.max("count")).first()[0] == 20
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [lookup_join, salted_join])
def test_lookup_and_salted_joins_match_plain_join(spark, rows, any_limit, join, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("single", 3), (None, 4)], "key string, found int"
    )
    assert_rows(
        join(rows, lookup_df, ["key"], how),
        map(tuple, rows.join(lookup_df, "key", how).collect()),
    )


def test_salted_join_spreads_only_hot_keys_across_partitions(
    rows, as_if_large, configure
):
    configure({MAX_GROUP_ROWS.key: 150})
    joined_df = salted_join(rows, rows.select("key").distinct(), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts_df = joined_df.groupBy("key").agg(F.count_distinct("task"))
    assert_rows(
        partition_counts_df,
        [("hot", 4), ("a", 1), ("single", 1), ("without_values", 1)],
    )


def test_salted_join_supports_extra_condition_above_max_listed_groups(
    spark, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 1)
    lookup_df = spark.createDataFrame(
        [("hot", 25), ("hot", 28), ("single", 0)], "key string, bar int"
    )
    matched_df = lookup_join(
        rows, lookup_df, ["key"], "left_semi", also=F.col("value") > F.col("bar")
    )
    assert_rows(
        matched_df,
        [
            row
            for row in ROWS
            if row[0] == "single" or (row[0] == "hot" and (row[2] or 0) > 25)
        ],
    )
