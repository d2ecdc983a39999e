"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Items and documents are normalised to templates (see ``templates``), and their token windows (n-grams) are joined by
hash. Matches at the same offset between document and item form an alignment, which binds each slot value in the item
to one in the document. A re-parameterised question substitutes values consistently: if Tom is replaced by Ann, it is
replaced everywhere. Inconsistent alignments are discarded, and the rest determine the document's coverage of the item.

A bounded-size Bloom filter drops nearly all non-matching windows before they are emitted as rows, so the corpus is
scanned once and only candidate matches are shuffled. Identical texts are deduplicated on both sides, so duplicate
documents and duplicate items do not fan out in the join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgauge.llm.batches import (
    to_list_array,
    ranges,
    slice_text_batches,
    window_hashes,
)
from airgauge.llm.bloom import BloomFilter
from airgauge.llm.corpus import text_or_empty
from airgauge.llm.templates import NUMBER, WORD, Template, build_canonical_views
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize, materialize_and_clean_up

_WINDOWS_SCHEMA = "key long, view int, window long, position int, tokens int, values array<long>, kinds array<byte>"


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching documents to benchmark items.

    A document matches an item if it contains at least ``min_tokens`` of its tokens, or at least the fraction
    ``min_coverage`` of them. Tokens count if they are in matching windows of ``window`` tokens, within an alignment
    whose slot consistency is at least ``min_consistency``. A shorter item forms a single window. Items with fewer
    than ``min_item_tokens`` tokens never match, because they can occur by chance. That minimum is checked before
    adjacent slots are merged. An item that only falls below it after merging, such as a long sum, has too short a
    template and is matched literally.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.9


class _Windows:
    """Sliding token windows over one canonical view of a batch of texts."""

    def __init__(self, keys: pa.Array, view: int, template: Template):
        self.keys = keys
        self.view = view
        self.template = template
        self.first = np.searchsorted(template.owners, np.arange(len(keys) + 1))

    def hashes(self, width: int) -> np.ndarray:
        return window_hashes(self.template.canon, width).view(np.int64)

    def text_tokens(self, starts: np.ndarray | slice) -> np.ndarray:
        return np.diff(self.first)[self.template.owners[starts]]

    def rows(
        self, starts: np.ndarray, hashes: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Build a batch of the windows at ``starts``, dropping any that extend past the end of their text."""
        starts = starts[starts + width <= self.first[self.template.owners[starts] + 1]]
        text_indices = self.template.owners[starts]
        widths = np.full(len(starts), width)
        token_indices = ranges(starts, widths)
        return pa.record_batch(
            {
                "key": self.keys.take(text_indices),
                "view": np.full(len(starts), self.view, np.int32),
                "window": hashes[starts],
                "position": (starts - self.first[text_indices]).astype(np.int32),
                "tokens": self.text_tokens(starts).astype(np.int32),
                "values": to_list_array(
                    self.template.values[token_indices].view(np.int64), widths
                ),
                "kinds": to_list_array(self.template.kinds[token_indices], widths),
            }
        )


def _text_key() -> Column:
    return F.xxhash64(text_or_empty())


def _select_texts(df: DataFrame) -> DataFrame:
    return df.select(_text_key().alias("key"), text_or_empty().alias("text"))


def _iter_view_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[_Windows]]:
    for batch in slice_text_batches(batches):
        yield [
            _Windows(batch["key"], view, template)
            for view, template in enumerate(build_canonical_views(batch["text"]))
        ]


def _build_item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        min_width = min(settings.min_item_tokens, settings.window)
        for with_names, without_names, literal in _iter_view_windows(batches):
            needs_literal_match = (np.diff(with_names.first) < min_width)[
                literal.template.owners
            ]
            for windows, mask in (
                (with_names, True),
                (without_names, True),
                (literal, needs_literal_match),
            ):
                widths = np.minimum(windows.text_tokens(slice(None)), settings.window)
                for width in range(min_width, settings.window + 1):
                    yield windows.rows(
                        np.flatnonzero(mask & (widths == width)),
                        windows.hashes(width),
                        width,
                    )

    windows_df = (
        _select_texts(benchmark)
        .distinct()
        .mapInArrow(generate_windows, _WINDOWS_SCHEMA)
    )
    return windows_df.withColumnsRenamed(
        {name: f"item_{name}" for name in ("key", "position", "tokens", "values")}
    )


def _find_candidate_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    view_widths: Sequence[tuple[int, int]] = item_windows.agg(
        F.collect_set(F.struct("view", F.size("kinds")))
    ).first()[0]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_windows, "window")
    )

    def probe_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for views in _iter_view_windows(batches):
            for view, width in view_widths:
                hashes = views[view].hashes(width)
                yield views[view].rows(
                    bloom_filter.value.passing(hashes), hashes, width
                )

    candidates = (
        _select_texts(docs)
        .mapInArrow(probe_bloom_filter, _WINDOWS_SCHEMA)
        .drop("tokens", "kinds")
    )
    return materialize(candidates.withColumnRenamed("key", "text_key").distinct())


def _binding_consistency(slots: Column) -> Column:
    """Score slot consistency: 1 for one-to-one bindings, decreasing with each conflicting binding.

    Different numbers in the item may legitimately map to the same number, so that is not penalised. One number
    mapping to several gets half the penalty, since it may have represented two different quantities.
    """

    def count_duplicates(bindings: Column, field: str) -> Column:
        return F.size(bindings) - F.size(F.array_distinct(bindings[field]))

    numeric = F.filter(slots, lambda slot: slot.kind == NUMBER)
    non_numeric = F.filter(slots, lambda slot: slot.kind != NUMBER)
    conflicts = (
        F.greatest(
            count_duplicates(non_numeric, "was"), count_duplicates(non_numeric, "now")
        )
        + count_duplicates(numeric, "was") / 2
    )
    return 1 - conflicts / F.greatest(F.size(slots), F.lit(1))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return one row per document text, item text and view that meets the match thresholds."""
    item_windows = materialize(_build_item_windows(benchmark, settings))
    hits = lookup_join(
        _find_candidate_windows(docs, item_windows), item_windows, ["view", "window"]
    )
    tokens = F.arrays_zip(
        F.col("kinds").alias("kind"),
        F.col("item_values").alias("was"),
        F.col("values").alias("now"),
    )
    hits = hits.withColumn("slots", F.filter(tokens, lambda token: token.kind != WORD))
    # A window that is mostly slots, such as a table row, is too generic to count unless its values also match.
    hits = hits.filter(
        (3 * F.size("slots") < 2 * F.size("kinds"))
        | (F.col("values") == F.col("item_values"))
    )

    group_cols = ["text_key", "item_key", "view", "item_tokens"]
    covered_positions = F.sequence(
        "item_position", F.col("item_position") + F.size("kinds") - 1
    )
    alignments = hits.groupBy(
        *group_cols, F.col("position") - F.col("item_position")
    ).agg(
        F.array_distinct(F.flatten(F.collect_set(covered_positions))).alias("covered"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
    )
    alignments = alignments.withColumn(
        "consistency", _binding_consistency(F.col("slots"))
    )
    scored = (
        alignments.filter(F.col("consistency") >= settings.min_consistency)
        .groupBy(*group_cols)
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias(
                "matched_tokens"
            ),
            F.min("consistency").alias("slot_consistency"),
            F.bool_and(F.forall("slots", lambda slot: slot.was == slot.now)).alias(
                "verbatim"
            ),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("item_tokens"))
    )
    return scored.filter(
        (F.col("matched_tokens") >= settings.min_tokens)
        | (F.col("coverage") >= settings.min_coverage)
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    best_match = F.max(
        F.struct("coverage", "verbatim", "matched_tokens", "slot_consistency")
    ).alias("best")
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias(
        "item_ids"
    )

    def aggregate_matches_by_text() -> DataFrame:
        ids = materialize(
            benchmark.groupBy(_text_key().alias("item_key")).agg(
                F.collect_set("item_id").alias("ids")
            )
        )
        matches_with_ids = lookup_join(
            _find_matches(docs, benchmark, settings), ids, ["item_key"]
        )
        return matches_with_ids.groupBy("text_key").agg(item_ids, best_match)

    return materialize_and_clean_up(aggregate_matches_by_text)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Flag whether each row of ``docs`` is ``contaminated`` by ``benchmark`` (``item_id``, ``text``).

    ``item_ids`` lists the matched items. ``coverage``, ``matched_tokens``, ``slot_consistency`` and
    ``reparameterised`` describe the match with the highest coverage.

    Null and empty texts on either side never match. Texts are searched in full, regardless of length. Null IDs and
    duplicate rows in ``docs`` are preserved. Duplicate items count once, and an item with a null ID still flags
    documents but is omitted from ``item_ids``. Other columns are ignored. An empty benchmark flags no documents, and
    an empty ``docs`` produces an empty result.
    """
    matches = _find_contaminated_texts(docs, benchmark, settings)
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), _text_key().alias("text_key")
    )
    return lookup_join(keyed_docs, matches, ["text_key"], "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("best.coverage").alias("coverage"),
        F.zeroifnull("best.matched_tokens").alias("matched_tokens"),
        "best.slot_consistency",
        F.coalesce(~F.col("best.verbatim"), F.lit(False)).alias("reparameterised"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` would flag, preserving all columns."""
    matches = _find_contaminated_texts(docs, benchmark, settings).select(
        "text_key", F.lit(True).alias("contaminated")
    )
    keyed_docs = docs.select(_text_key().alias("text_key"), F.struct("*").alias("row"))
    return (
        lookup_join(keyed_docs, matches, ["text_key"], "left")
        .filter("contaminated IS NULL")
        .select("row.*")
    )
