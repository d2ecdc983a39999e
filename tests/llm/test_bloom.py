"""Tests for the Bloom filter, which is built in Spark and probed with NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgauge.llm.bloom import MIN_WORDS, BloomFilter

NON_MEMBER_KEYS = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 1_000_000)


@pytest.mark.parametrize(
    ("count", "max_words", "rate"),
    [(0, 64, 0), (MIN_WORDS, MIN_WORDS, 2e-4), (4096, 1024, 0.01)],
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, count, max_words, rate
):
    members = spark.range(count).select(F.xxhash64("id").alias("member"))
    bloom_filter = BloomFilter.of(members, "member", max_words)
    assert len(bloom_filter.words) == max_words
    assert bloom_filter.passing(
        members.toArrow()["member"].to_numpy()
    ).tolist() == list(range(count))
    assert len(bloom_filter.passing(NON_MEMBER_KEYS)) <= rate * len(NON_MEMBER_KEYS)
