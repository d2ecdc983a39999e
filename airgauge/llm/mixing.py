"""Mix sources to target weights using entropy balancing (Hainmueller, Political Analysis, 2012).

Finds the sampling rates closest to uniform in relative entropy that meet each source's target word count and preserve
the corpus's word-weighted covariate means. Upweighting a source of short documents therefore does not reduce the
mix's mean document length. The solution has the form ``rate = exp(level[source] + tilt · x)``,
capped at ``max_repeats``. Newton's method finds the intercepts (``level``) and coefficients (``tilt``) by minimising
the convex dual. Rates are then rounded to integer copy counts so each source is within half a document of its target.

Only DataFrame operations are used. Texts are scanned once and per-source state stays distributed, so high-cardinality
and skewed sources are both supported.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgauge.functions.columns import clip, sum_columns
from airgauge.llm.corpus import doc_key, with_row_index, text_or_empty
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize, materialize_and_clean_up

_MAX_NEWTON_STEPS = 30
_TOLERANCE = 1e-3
_MAX_LEVEL_STEP = 5

# A small ridge penalty and a bound on the tilt prevent degenerate rates when the covariates cannot be balanced.
_RIDGE = 1e-3
_MAX_TILT = 1.0

# Rounding splits each source into this many strata, then subdivides the cutoff stratum until it has at most this
# many documents.
_NUM_STRATA = 256
_MAX_STRATA = _NUM_STRATA**6


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix with ``budget`` times the corpus word count and at most ``max_repeats`` copies per document.

    ``covariates`` are SQL expressions over a document's columns and its ``size`` in words. They should have low
    cardinality, because Newton's method runs on totals grouped by source and covariate values. Nulls are treated as 0.
    """

    budget: float = 1.0
    max_repeats: int = 3
    covariates: Sequence[str] = ("floor(log2(size))",)


def _source_key() -> Column:
    """Build a null-safe struct join key for ``source``. Keys sort by code point, nulls last."""
    return F.struct(
        F.isnull("source").alias("missing"),
        F.col("source").cast("string").alias("name"),
    )


def _row_key() -> Column:
    return F.xxhash64(doc_key(), _source_key())


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    ranked_df = with_row_index(
        docs.select("source").distinct(), [_source_key()], "rank"
    )
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    return ranked_df.select(
        "source", weights[(F.col("rank") % len(pattern)).cast("int")].alias("weight")
    )


def _allocate_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its ``max_repeats`` cap."""
    weight = F.col("weight")
    max_words = settings.max_repeats * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_budget = settings.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = next_words_per_weight


def _vector(values: list[Column]) -> Column:
    return F.array(*values).cast("array<double>")


def _solve_linear_system(matrix: list[list[float]], rhs: list[float]) -> list[float]:
    """Solve a small positive definite system by Gauss-Jordan elimination."""
    rows = [[*row, value] for row, value in zip(matrix, rhs)]
    for i in range(len(rows)):
        pivot = [value / rows[i][i] for value in rows[i]]
        rows = [
            pivot if j == i else [a - row[i] * b for a, b in zip(row, pivot)]
            for j, row in enumerate(rows)
        ]
    return [row[-1] for row in rows]


class _NewtonIterate(NamedTuple):
    """An iterate with its dual objective value and next Newton step. ``change`` measures the size of that step."""

    objective: float
    tilt: list[float]
    tilt_step: list[float]
    sources: DataFrame
    change: float


class _DualProblem:
    """The dual problem over ``cells``, the total ``words`` grouped by source and covariate values.

    The Hessian block for the source levels is diagonal, so the levels are eliminated row by row and only a system
    with one equation per covariate is collected to the driver.
    """

    def __init__(self, cells: DataFrame, covariates: Sequence[str], max_repeats: int):
        self.cells, self.max_repeats = cells, max_repeats
        mean_exprs = (
            F.try_divide(F.sum(F.col(name) * F.col("words")), F.sum("words"))
            for name in covariates
        )
        total_words, *means = cells.agg(F.sum("words"), *mean_exprs).first()
        self.ridge = _RIDGE * (total_words or 1)
        self.centred = [
            F.col(name) - (mean or 0.0) for name, mean in zip(covariates, means)
        ]
        self.tilt = [0.0] * len(covariates)
        self.is_free = (F.col("target") > 0) & (
            F.col("target") < max_repeats * F.col("source_size")
        )

    def rate(self) -> Column:
        """Return a document's expected copy count. Excluded and capped sources have a fixed rate."""
        fixed_rate = F.when(F.col("target") > 0, self.max_repeats).otherwise(0)
        return F.when(
            self.is_free, F.least(F.exp(self._exponent()), F.lit(self.max_repeats))
        ).otherwise(fixed_rate)

    def minimise(self, sources: DataFrame) -> DataFrame:
        """Fit the tilt by Newton's method with backtracking, and return the sources with their ``level``."""
        num_sources, best, step_size = sources.count(), None, 1.0
        sources = sources.withColumn(
            "level", F.zeroifnull(F.ln(F.try_divide("target", "source_size")))
        )
        for _ in range(_MAX_NEWTON_STEPS if num_sources else 0):
            trial = self._evaluate(sources, num_sources)
            best, step_size = (
                (best, step_size / 3)
                if best and trial.objective > best.objective
                else (trial, 1.0)
            )
            self.tilt = [
                tilt + step_size * step for tilt, step in zip(best.tilt, best.tilt_step)
            ]
            updated_df = best.sources.withColumn(
                "level", F.col("level") + step_size * F.col("level_step")
            )
            sources = updated_df.select(*sources.columns)
            if step_size * best.change < _TOLERANCE:
                break
        return sources

    def _exponent(self) -> Column:
        return sum_columns(
            ["level", *(x * tilt for x, tilt in zip(self.centred, self.tilt))]
        )

    def _moments(self, sources: DataFrame, num_sources: int) -> DataFrame:
        """Aggregate the ``objective``, gradient (``excess``, ``drift``) and Hessian (remaining terms) per source."""
        expected_words = F.col("words") * self.rate()
        log_cap_ratio = self._exponent() - math.log(self.max_repeats)
        is_uncapped = self.is_free & (log_cap_ratio < 0)
        uncapped_words = F.when(is_uncapped, expected_words).otherwise(0.0)
        by_source = lookup_join(
            self.cells, sources, ["source_key"], at_most=num_sources
        ).groupBy(*sources.columns)
        return by_source.agg(
            (
                F.sum(
                    expected_words + (expected_words - uncapped_words) * log_cap_ratio
                )
                - F.col("level") * F.col("target")
            ).alias("objective"),
            (F.sum(expected_words) - F.col("target")).alias("excess"),
            F.greatest(
                F.sum(uncapped_words), _RIDGE * F.sum(expected_words), F.lit(_RIDGE)
            ).alias("mass"),
            _vector([F.sum(expected_words * x) for x in self.centred]).alias("drift"),
            _vector([F.sum(uncapped_words * x) for x in self.centred]).alias("h1"),
            _vector(
                [
                    F.sum(uncapped_words * x * y)
                    for x in self.centred
                    for y in self.centred
                ]
            ).alias("h2"),
        )

    def _evaluate(self, sources: DataFrame, num_sources: int) -> _NewtonIterate:
        moments = materialize(self._moments(sources, num_sources))
        excess, drift, mass, h1, h2 = map(
            F.col, ("excess", "drift", "mass", "h1", "h2")
        )
        dims = range(len(self.tilt))
        totals = moments.agg(
            F.sum("objective").alias("objective"),
            _vector([F.sum(drift[i] - h1[i] * excess / mass) for i in dims]).alias(
                "gradient"
            ),
            _vector(
                [
                    F.sum(h2[i * len(dims) + j] - h1[i] * h1[j] / mass)
                    for i in dims
                    for j in dims
                ]
            ).alias("hessian"),
            F.max(F.abs(excess) / F.greatest("target", F.lit(1))).alias("miss"),
        ).first()
        hessian = [
            [totals.hessian[i * len(dims) + j] + self.ridge * (i == j) for j in dims]
            for i in dims
        ]
        newton_step = _solve_linear_system(
            hessian, [-totals.gradient[i] - self.ridge * self.tilt[i] for i in dims]
        )
        tilt_step = [
            max(-_MAX_TILT, min(_MAX_TILT, self.tilt[i] + newton_step[i]))
            - self.tilt[i]
            for i in dims
        ]
        level_step = (
            -sum_columns([excess, *(h1[i] * tilt_step[i] for i in dims)]) / mass
        )
        return _NewtonIterate(
            objective=totals.objective
            + self.ridge * sum(tilt**2 for tilt in self.tilt) / 2,
            tilt=self.tilt,
            tilt_step=tilt_step,
            sources=moments.withColumn(
                "level_step", clip(level_step, -_MAX_LEVEL_STEP, _MAX_LEVEL_STEP)
            ),
            change=max([totals.miss, *map(abs, tilt_step)]),
        )


def _find_cutoff_strata(rates_df: DataFrame) -> tuple[DataFrame, int]:
    """Find the ``priority`` stratum in which each source reaches its target.

    Returns each source's stratum index (``border``) and the words still needed from that stratum (``wanted``), along
    with the number of strata, which is increased until every cutoff stratum is small.
    """
    size, base_copies = F.col("size"), F.col("whole")
    sources = rates_df.groupBy("source_key").agg(
        (F.max("target") - F.sum(size * base_copies)).alias("wanted")
    )
    cutoffs = materialize(sources.withColumn("border", F.lit(0)))
    num_strata = 1
    max_docs = _NUM_STRATA + 1
    while max_docs > _NUM_STRATA and num_strata < _MAX_STRATA:
        cutoff_docs = lookup_join(rates_df, cutoffs, ["source_key"]).filter(
            _stratum(num_strata) == F.col("border")
        )
        num_strata *= _NUM_STRATA
        histogram = cutoff_docs.groupBy(
            "source_key", "wanted", _stratum(num_strata).alias("border")
        )
        histogram = histogram.agg(
            F.sum(size).alias("words"), F.count("*").alias("docs")
        )
        prior_words = F.sum("words").over(
            Window.partitionBy("source_key").orderBy("border")
        ) - F.col("words")
        by_source = (
            histogram.withColumn("wanted", F.col("wanted") - prior_words)
            .filter("wanted > 0")
            .groupBy("source_key")
        )
        last_strata = by_source.agg(
            F.max(F.struct("border", "wanted", "docs")).alias("last")
        )
        cutoffs = materialize(last_strata.select("source_key", "last.*"))
        max_docs = cutoffs.agg(F.max("docs")).first()[0] or 0
    return cutoffs, num_strata


def _stratum(num_strata: int) -> Column:
    return F.floor(F.col("priority") * num_strata)


def _round_expected_copies(rates_df: DataFrame) -> DataFrame:
    """Add ``copies``: the floor of the expected count, plus one for the top-ranked documents in each source.

    Ranking uses Pareto sampling, so the probability of an extra copy is close to the fractional part of the expected
    count. Priority histograms locate the cutoff stratum, so only that stratum needs sorting.
    """
    size = F.col("size")
    expected = F.col("rate") * F.col("rows")
    fraction = expected - F.floor(expected)
    uniform = (F.pmod(F.xxhash64("row_key"), F.lit(1 << 50)) + 0.5) / (1 << 50)
    priority = (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + (1 - uniform) * fraction)
    )
    sampling_cols = {
        "whole": F.floor(expected),
        "priority": F.when((fraction > 0) & (size > 0), priority),
    }
    rates_df = materialize(rates_df.withColumns(sampling_cols))
    cutoffs, num_strata = _find_cutoff_strata(rates_df)
    joined_df = lookup_join(rates_df, cutoffs, ["source_key"], "left")

    at_cutoff = F.coalesce(_stratum(num_strata) == F.col("border"), F.lit(False))
    midpoint = (
        F.sum(size).over(
            Window.partitionBy("source_key").orderBy("priority", "row_key")
        )
        - size / 2
    )
    flagged_df = joined_df.filter(~at_cutoff).withColumn(
        "extra", _stratum(num_strata) < F.col("border")
    )
    flagged_df = flagged_df.unionByName(
        joined_df.filter(at_cutoff).withColumn("extra", midpoint <= F.col("wanted"))
    )
    return flagged_df.withColumn(
        "copies",
        F.when(size > 0, F.col("whole") + F.when(F.col("extra"), 1).otherwise(0)),
    )


def _build_sampling_plan(
    docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    covariate_cols = [f"x{i}" for i in range(len(settings.covariates))]
    covariate_exprs = [
        F.zeroifnull(F.expr(sql).cast("double")).alias(name)
        for name, sql in zip(covariate_cols, settings.covariates)
    ]
    word_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    doc_stats = docs.withColumn("size", word_count)
    doc_stats = doc_stats.select(
        "doc_id",
        _row_key().alias("row_key"),
        _source_key().alias("source_key"),
        "size",
        *covariate_exprs,
    )
    key_cols = ["doc_id", "row_key", "source_key", "size"]
    doc_stats = materialize(
        doc_stats.groupBy(*key_cols).agg(
            F.count("*").alias("rows"), *(F.min(x).alias(x) for x in covariate_cols)
        )
    )

    cells = materialize(
        doc_stats.groupBy("source_key", *covariate_cols).agg(
            F.sum(F.col("size") * F.col("rows")).alias("words")
        )
    )
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        cells.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "source_key", "left")
    )
    sources = _allocate_source_targets(
        materialize(sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))),
        settings,
    )

    dual = _DualProblem(cells, covariate_cols, settings.max_repeats)
    rates_df = lookup_join(
        doc_stats, dual.minimise(sources), ["source_key"]
    ).withColumn("rate", dual.rate())
    output_cols = [*key_cols, "rows", "source_size", "target", "rate"]
    return _round_expected_copies(rates_df).select(
        *output_cols, F.zeroifnull("copies").alias("copies")
    )


def _distribute_copies(plan: DataFrame) -> DataFrame:
    """Distribute each document's copies evenly across its duplicate rows."""
    exploded_df = plan.withColumn(
        "occurrence", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    )
    return exploded_df.withColumn("copies", F.expr("(copies + occurrence) DIV rows"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute a copy count for each row of ``docs``, given ``weights`` with ``source`` and ``weight`` columns.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the sampled word count
    (``taken``), ``source``, the balanced ``rate`` and the integer ``copies``. Sampling is hash-based and deterministic.

    Null and empty texts have size 0 and are never sampled; long texts are not truncated. Null is a separate source,
    and sources without a positive weight are excluded. Null IDs are preserved. Duplicate rows are counted individually
    and their copy counts differ by at most one. Other columns are ignored unless a covariate references them. Empty
    input produces empty output.
    """
    return _distribute_copies(
        materialize_and_clean_up(lambda: _build_sampling_plan(docs, weights, settings))
    ).select(
        *("doc_id", "size", "source_size", "target"),
        (F.col("size") * F.col("copies")).alias("taken"),
        F.col("source_key.name").alias("source"),
        F.round("rate", 6).alias("rate"),
        "copies",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns, including the ID.

    Rows with the same ID, text and source are treated as one document, represented by an arbitrary one of them.
    """
    plan = materialize_and_clean_up(
        lambda: _build_sampling_plan(docs, weights, settings)
        .filter("copies > 0")
        .select("row_key", "rows", "copies")
    )
    deduped_df = docs.select(
        _row_key().alias("row_key"), F.struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    copies_df = _distribute_copies(deduped_df.join(plan, "row_key"))
    return copies_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
