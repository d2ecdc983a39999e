"""Fit a PII detector, then detect and redact PII using only DataFrame operations."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgauge.functions.columns import case_when
from airgauge.llm.corpus import select_keyed_texts, text_or_empty
from airgauge.llm.pii.boosting import (
    ObliviousTree,
    fit_calibration,
    fit_trees,
    logistic,
)
from airgauge.llm.pii.candidates import BASE_KINDS, KINDS, generate_candidates

# Seeking to a string offset requires a linear scan, so texts are split into chunks of this length for redaction.
_CHUNK_CHARS = 256


class Detector(NamedTuple):
    """A boosted tree ensemble with calibration parameters and a probability threshold for each kind of PII."""

    trees: Sequence[ObliviousTree]
    scale: float
    shift: float
    thresholds: Mapping[str, float]

    def probability(self) -> Column:
        """Return the calibrated probability that a candidate is PII, based on the ``features`` column."""
        trees_sql = ", ".join(tree.sql("features") for tree in self.trees)
        margin = F.expr(
            f"aggregate(array({trees_sql}), 0D, (total, value) -> total + value)"
        )
        return 1 / (1 + F.exp(-self.scale * margin - self.shift))

    def threshold(self) -> Column:
        """Look up the decision threshold for the ``kind`` column."""
        return case_when(
            (F.col("kind") == kind, threshold)
            for kind, threshold in self.thresholds.items()
        )


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that meets the target precision on held-out candidates."""
    thresholds = (0.5, *np.unique(probs[probs > 0.5]).tolist(), 1.0)
    return next(
        (
            t
            for t in thresholds
            if labels[probs > t].sum() >= precision * (probs > t).sum()
        ),
        1.0,
    )


def fit_detector(
    labelled_df: DataFrame,
    precision: float = 0.95,
    max_candidates: int = 50_000,
    num_trees: int = 40,
    depth: int = 5,
) -> Detector:
    """Fit a detector on ``text`` and ground-truth ``spans``, an array of ``kind``, ``start`` and ``end`` structs.

    Null ``spans`` are treated as empty. A candidate is positive if it exactly matches a ground-truth span. At most
    ``max_candidates`` are sampled by hash and collected to the driver. Candidates from 75% of the texts train the
    trees; the rest are held out to calibrate them and select thresholds that meet ``precision``.
    """
    texts = labelled_df.select(
        F.xxhash64(text_or_empty()).alias("doc_key"),
        text_or_empty().alias("text"),
        "spans",
    )
    true_spans = (
        texts.select("doc_key", F.inline("spans"))
        .select("doc_key", "kind", "start", "end")
        .distinct()
    )
    candidates = generate_candidates(texts.drop("spans")).filter("NOT base")
    joined_df = candidates.join(
        true_spans.withColumn("right", F.lit(True)), true_spans.columns, "left"
    )
    sample = joined_df.select(
        "features",
        F.isnotnull("right"),
        F.pmod("doc_key", 4) == 0,
        F.xxhash64(*true_spans.columns),
    )
    rows = (
        sample.toDF("features", "right", "held_out", "draw")
        .orderBy("draw", "features")
        .take(max_candidates)
    )
    features, labels, held_out = (
        np.array([row[column] for row in rows]) for column in range(3)
    )
    if len(set(held_out)) < 2:
        raise ValueError("too few labelled candidates to fit and calibrate a detector")

    fitted_trees = fit_trees(features[~held_out], labels[~held_out], num_trees, depth)
    features, labels = features[held_out], labels[held_out]
    margins = sum(tree.predict(features) for tree in fitted_trees)
    scale, shift = fit_calibration(margins, labels)
    probs = logistic(scale * margins + shift)
    kind_masks = features.T[: len(KINDS)] == 1
    thresholds = {
        kind: _select_threshold(probs[mask], labels[mask], precision)
        for kind, mask in zip(KINDS, kind_masks)
    }
    return Detector(fitted_trees, scale, shift, thresholds)


def _with_spans(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return keyed texts with their ``spans`` and, per span, the maximum end offset of earlier spans (``reached``)."""
    texts = select_keyed_texts(docs)
    is_base = F.col("base")
    scored_df = generate_candidates(texts).withColumn(
        "probability", F.when(is_base, 1.0).otherwise(detector.probability())
    )
    classified_df = scored_df.withColumn(
        "accepted", is_base | (F.col("probability") > detector.threshold())
    )
    sort_cols = ("start", F.desc("end"), F.desc(is_base), F.desc("probability"), "kind")
    preceding_window = (
        Window.partitionBy("doc_key")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_prior_end = F.zeroifnull(
        F.max(F.when(F.col("accepted"), F.col("end"))).over(preceding_window)
    )
    # Filter after the window; otherwise Spark would inline all feature expressions into every split of every tree.
    accepted_df = classified_df.withColumn("reached", max_prior_end).filter(
        "accepted AND (base OR end > reached)"
    )
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank")
    span = F.struct("kind", "start", "end", "base", "probability").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", rank, span, "reached"))
    )
    spans_df = accepted_df.groupBy("doc_key").agg(
        sorted_spans["span"].alias("spans"), sorted_spans["reached"].alias("reached")
    )
    return texts.join(spans_df, "doc_key", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``base``, ``probability``) for each row.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start, then kind. Valid
    base pattern matches are always included. Other candidates are included if they exceed their kind's threshold
    and are not fully contained in another span.

    Null and empty texts have no spans, and long texts are not truncated. Null IDs and duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    return _with_spans(docs, detector).select("doc_id", "spans")


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract the code point range ``[start, end)`` from a text split into ``chunks``."""
    offset = (start % _CHUNK_CHARS).cast("int")
    length = (end - start).cast("int")
    first_chunk = F.floor(start / _CHUNK_CHARS) + 1
    num_chunks = F.ceil((offset + length) / _CHUNK_CHARS)
    return F.substring(
        F.array_join(
            F.slice(chunks, first_chunk.cast("int"), num_chunks.cast("int")), ""
        ),
        offset + 1,
        length,
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return the :func:`find_personal_data` columns plus ``text`` with each span replaced by a tag like ``[EMAIL]``.

    Overlapping spans share the tag of the first span, or the longest if they start at the same offset. Null text
    becomes an empty string. Runtime scales with text length, regardless of the number of spans.
    """
    chunks = F.col("chunks")

    def redact_span(span: Column, max_prior_end: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.when(
            span.start >= max_prior_end,
            F.concat(_chunked_substring(chunks, max_prior_end, span.start), tag),
        )

    # Wrap in a generator (explode) so the chunks are computed once per text rather than once per span.
    chunks_expr = F.explode(
        F.array(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0))
    )
    suffix = F.substr("text", (F.array_max("spans.end") + 1).cast("int"))
    redacted = F.concat(
        F.array_join(F.zip_with("spans", "reached", redact_span), ""), suffix
    )
    chunked_df = _with_spans(docs, detector).withColumn("chunks", chunks_expr)
    return chunked_df.select(
        "doc_id", F.coalesce(redacted, "text").alias("text"), "spans"
    )


def span_digest(spans_df: DataFrame) -> DataFrame:
    """Return each document's base span counts by kind, base span SHA-256, and all spans as ``kind:start:end,...``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.base & (span.kind == kind)))

    base_spans = F.filter("spans", lambda span: span.base)
    counts = (
        count_base_spans(kind).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    )
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )
