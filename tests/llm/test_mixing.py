"""Tests for source mixing: target sizes, covariate balancing and rounding."""

import numpy as np
import pytest

from airgauge.llm import queries
from airgauge.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.compare import assert_rows, assert_same_table
from tests.llm.texts import table

DOCS_SCHEMA = "doc_id long, text string, source string"


def make_corpus_df(spark, sizes_by_source):
    rows = [
        ("w " * size, source)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    return table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCS_SCHEMA
    )


def make_weights_df(spark, **weights_by_source):
    return table(spark, list(weights_by_source.items()), "source string, weight double")


def assert_near_targets(plan):
    source_stats = plan.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert (
        (source_stats.taken - source_stats.target).abs()
        <= source_stats["size"] / 2 + 1e-6
    ).all()
    assert (
        plan.copies.between(0, 3).all()
        and (plan.taken == plan.copies * plan["size"]).all()
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus_df(spark, dict.fromkeys([None, "😀", "￮", "a", "Z", ""], [1]))
    assert_rows(
        assign_cyclic_weights(docs, (5, 2, 1)),
        [("", 5), ("Z", 2), ("a", 1), ("￮", 5), ("😀", 2), (None, 1)],
    )


def test_iteratively_redistributes_excess_from_capped_sources(spark, any_size):
    docs = make_corpus_df(
        spark, {"a": [10], "b": [20] * 6, "c": [10] * 50, "d": [0], None: [10] * 37}
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).toPandas()
    targets = {"a": 30, "b": 360, "c": 610 / 3, "d": 0, None: 1220 / 3}
    assert dict(zip(plan.source, plan.target)) == pytest.approx(targets)
    assert_near_targets(plan)


def test_upweighting_short_document_source_preserves_mean_length(spark):
    docs = make_corpus_df(
        spark, {"short": [4] * 1600 + [64] * 25, "long": [4] * 400 + [64] * 100}
    )

    def compute_length_shift(settings):
        plan = plan_mix(
            docs, make_weights_df(spark, short=3, long=1), settings
        ).toPandas()
        assert_near_targets(plan)
        log_lengths = np.log2(plan["size"])
        return np.average(log_lengths, weights=plan.rate * plan["size"]) - np.average(
            log_lengths, weights=plan["size"]
        )

    assert compute_length_shift(MixSettings(covariates=())) == pytest.approx(-0.6)
    assert compute_length_shift(MixSettings()) == pytest.approx(0, abs=0.002)


def test_sample_mix_meets_targets_regardless_of_partitioning(spark, sample_data):
    plan = queries.source_mix(spark, str(sample_data / "sf0.01"))
    assert_near_targets(plan.toPandas())
    docs = spark.read.parquet(
        str(sample_data / "sf0.01" / "documents.parquet")
    ).repartition(7)
    assert_same_table(
        plan_mix(docs, assign_cyclic_weights(docs, queries.WEIGHT_PATTERN)), plan
    )


def test_mix_upsamples_and_drops_rows(spark):
    rows = [
        *[(1, "a b", "rare")] * 2,
        (2, None, "rare"),
        (None, "c", "rare"),
        (3, "w " * 200_000, "unweighted"),
    ]
    assert_rows(
        mix_documents(table(spark, rows, DOCS_SCHEMA), make_weights_df(spark, rare=1)),
        [rows[0]] * 6 + [rows[3]] * 3,
    )
