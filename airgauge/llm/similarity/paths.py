"""Recursive bucketing of sets along randomly chosen paths of shared tokens.

Implements Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018), with signature
entries as tokens. A bucket samples ``1 / threshold`` positions on average, and each of its sets is assigned to one
child bucket per position, keyed by its token there. A pair at the threshold thus shares one child in expectation,
while dissimilar pairs separate quickly. Only bucket sizes are aggregated; bucket contents are never collected here.
"""

import logging
import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgauge.functions.columns import sum_columns
from airgauge.llm.similarity.shingles import SIGNATURE_LENGTH
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

# Depth assumed when planning runs. More runs are added if the actual depths leave recall below the target.
_PLANNED_DEPTH = 5

# Splitting cannot shrink a bucket whose mean sampled similarity reaches this fraction of the threshold.
_DENSE_SHARE = 0.85
_DENSITY_SAMPLES = 6


def expected_recall(depths: Sequence[int], threshold: float) -> float:
    """Return the probability that a pair exactly at the threshold shares a bucket in any run, given the runs' depths."""
    match_counts = np.arange(SIGNATURE_LENGTH + 1)
    binomial_coeffs = np.array(
        [float(math.comb(SIGNATURE_LENGTH, count)) for count in match_counts]
    )
    miss_probs = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (SIGNATURE_LENGTH - match_counts)
    )
    extra_child_prob, n_children = math.modf(1 / threshold)
    for depth in depths:
        collision_probs = np.ones(len(match_counts))
        for _ in range(depth):
            child_miss_probs = 1 - collision_probs * match_counts / SIGNATURE_LENGTH
            collision_probs = 1 - child_miss_probs**n_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_probs
            )
        miss_probs = miss_probs * (1 - collision_probs)
    return 1 - miss_probs.sum()


def _split_into_child_buckets(members: DataFrame, threshold: float) -> DataFrame:
    jitter = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
    branches = members.withColumn(
        "branch",
        F.explode(F.sequence(F.lit(1), F.floor(1 / threshold + jitter).cast("int"))),
    )
    position = F.pmod(F.xxhash64("path", "branch"), F.lit(SIGNATURE_LENGTH)).cast("int")
    return branches.withColumn(
        "path", F.xxhash64("path", "branch", F.col("signature")[position])
    ).drop("branch")


def _with_density(members: DataFrame, threshold: float) -> DataFrame:
    """Return each oversized bucket's ``run`` and ``path``, and whether it is ``dense``."""
    sample_cols = [f"sample_{i}" for i in range(_DENSITY_SAMPLES)]
    sample_exprs = (
        F.min_by("signature", F.xxhash64("path", "set_id", F.lit(name))).alias(name)
        for name in sample_cols
    )
    pairs = list(combinations(sample_cols, 2))
    similarity = sum_columns(F.size(F.array_intersect(*pair)) for pair in pairs) / (
        len(pairs) * SIGNATURE_LENGTH
    )
    is_dense = similarity >= _DENSE_SHARE * threshold
    return (
        members.groupBy("run", "path")
        .agg(*sample_exprs)
        .select("run", "path", is_dense.alias("dense"))
    )


def _run_bucket_splits(
    sets: DataFrame, runs: range, threshold: float, limit: int
) -> tuple[list[DataFrame], list[DataFrame], list[int]]:
    """Execute the runs together, level by level, and return their small buckets, dense buckets and depths."""
    roots = sets.select(
        "set_id",
        "signature",
        F.explode(F.sequence(F.lit(runs[0]), F.lit(runs[-1]))).alias("run"),
    )
    members = _split_into_child_buckets(
        roots.withColumn("path", F.xxhash64("run")), threshold
    )
    small, dense, depths, active_runs = [], [], dict.fromkeys(runs, 0), list(runs)
    while active_runs:
        depths.update({run: depths[run] + 1 for run in active_runs})
        oversized = materialize(
            members.groupBy("path")
            .agg(F.count("*").alias("crowd"))
            .filter(F.col("crowd") > limit)
        )
        if not (n_oversized := oversized.count()):
            small.append(members.select("path", "set_id"))
            break
        members = lookup_join(members, oversized, ["path"], "left", at_most=n_oversized)
        small.append(members.filter(F.col("crowd").isNull()).select("path", "set_id"))
        oversized_members = materialize(members.filter(F.col("crowd").isNotNull()))
        density = materialize(_with_density(oversized_members, threshold))
        dense_members, splittable_members = (
            lookup_join(
                oversized_members,
                density.filter(condition).select("path"),
                ["path"],
                "left_semi",
                at_most=n_oversized,
            )
            for condition in ("dense", "NOT dense")
        )
        active_runs_expr = F.collect_set(F.when(~F.col("dense"), F.col("run")))
        active_runs, any_dense = density.agg(
            active_runs_expr, F.bool_or("dense")
        ).first()
        if any_dense:
            dense.append(dense_members.select("path", "set_id", "crowd"))
        if active_runs:
            members = materialize(
                _split_into_child_buckets(splittable_members.drop("crowd"), threshold)
            )
    return small, dense, list(depths.values())


def build_candidate_buckets(
    sets: DataFrame, threshold: float, recall: float, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Add runs until a pair at or above the threshold shares a bucket with a probability of at least ``recall``.

    Returns the small and dense buckets, with one row of ``path`` and ``set_id`` per member. Small buckets have up to
    ``limit`` members. Dense buckets (``None`` if absent) have more, all similar, with the member count in ``crowd``.
    """
    small: list[DataFrame] = []
    dense: list[DataFrame] = []
    depths: list[int] = []
    while expected_recall(depths, threshold) < recall:
        extra_runs = 1
        while (
            expected_recall(depths + [_PLANNED_DEPTH] * extra_runs, threshold) < recall
        ):
            extra_runs += 1
        new_small, new_dense, new_depths = _run_bucket_splits(
            sets, range(len(depths), len(depths) + extra_runs), threshold, limit
        )
        small = small + new_small
        dense = dense + new_dense
        depths = depths + new_depths
    log.info(
        "runs of depths %s find %.5f of the pairs at the threshold",
        depths,
        expected_recall(depths, threshold),
    )
    return reduce(DataFrame.union, small), (
        materialize(reduce(DataFrame.union, dense)) if dense else None
    )
