"""Deduplicate repeated passages using a sparse suffix array.

For each window of ``min_words`` words, the *seed* is its minimiser: the n-gram of ``seed_words`` words with the
lowest hash. Identical windows select the same seed at the same offset, so only suffixes at those positions are
sampled (about one in sixteen), and those with a unique seed are dropped. Each suffix stores its right context in
``ahead`` and its reversed left context in ``behind``, covering the windows that selected it. Spark sorts the
suffixes; comparing neighbours gives each match's extent to the right, and it is then extended left word by word.

Identical suffixes are deduplicated within each batch, and only the earliest is shuffled. Skewed seed groups that are
still too large for one task are split around a pivot, as in multikey quicksort. Barring hash collisions, the result
is the same as comparing all windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgauge.llm.batches import (
    TextBuffer,
    to_list_array,
    ranges,
    mix64,
    slice_text_batches,
    rebatch_by_key,
    window_hashes,
)
from airgauge.llm.corpus import doc_sort_key, select_keyed_texts
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize, materialize_and_clean_up

_SUFFIXES_SCHEMA = "prefix long, doc_order long, doc_key long, position int, behind array<int>, ahead array<int>"
_MATCHES_SCHEMA = "doc_key long, start int, end int, is_later boolean"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, repeated_words long, removed_words long, "
    "removed_spans array<struct<start: long, end: long>>, text string"
)
_CORPUS_ORDER = ("doc_order", "doc_key", "position")
_COMBINED_BYTES = 2 << 20
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. ``min_words`` is the minimum passage length; the others only affect performance."""

    min_words: int = 50
    seed_words: int = 19
    group_limit: int = 4096

    def __post_init__(self):
        if not (0 < self.seed_words < self.min_words and self.group_limit > 0):
            raise ValueError(f"out of range: {self}")

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its seed."""
        return self.min_words - self.seed_words


class _Minimisers:
    """Minimisers for a batch of texts, with their batch-wide word index (``place``) and the extent of their windows."""

    def __init__(self, column: pa.Array, settings: RepeatSettings):
        texts = TextBuffer(column)
        self.words = words = texts.words()
        self.hashes = texts.hashes(words)
        seeds = window_hashes(self.hashes, settings.seed_words)
        rolling_min = (seeds & ~_LOW_32_BITS_MASK) | np.arange(
            len(seeds), dtype=np.uint64
        )
        width = 1
        while step := min(width, settings.reach + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = np.flatnonzero(words.remaining() >= settings.min_words)
        min_indices = (rolling_min[starts] & _LOW_32_BITS_MASK).view(np.int64)
        first = np.flatnonzero(np.diff(min_indices, prepend=-1))
        last = np.flatnonzero(np.diff(min_indices, append=-1))
        self.place = min_indices[first]
        self.seed = seeds[self.place].view(np.int64)
        self.owner = np.searchsorted(words.first, self.place, "right") - 1
        self.position = (self.place - words.first[self.owner]).astype(np.int32)
        self.behind, self.ahead = self.place - starts[first], settings.reach - (
            self.place - starts[last]
        )


def _extract_seeds(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        minimisers = _Minimisers(batch["text"], settings)
        doc_keys = batch["doc_key"].take(minimisers.owner)
        yield pa.record_batch(
            {
                "prefix": minimisers.seed,
                "doc_key": doc_keys,
                "position": minimisers.position,
            }
        )


def _dense_rank(sort_keys: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each row of :data:`_CORPUS_ORDER` values."""
    order = np.lexsort(sort_keys.T[::-1])
    ranks = np.zeros(len(sort_keys), np.int64)
    ranks[order[1:]] = np.cumsum(np.diff(sort_keys[order], axis=0).any(axis=1))
    return ranks


def _flag_duplicates(
    content_hashes: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: rows that have an earlier duplicate, and rows that have a later one."""
    codes, uniques = pd.factorize(content_hashes)
    min_rank = np.full(len(uniques), ranks.max(initial=0))
    max_rank = np.zeros(len(uniques), np.int64)
    np.minimum.at(min_rank, codes, ranks)
    np.maximum.at(max_rank, codes, ranks)
    return ranks > min_rank[codes], ranks < max_rank[codes]


def _extract_suffixes(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes at ``positions``. In-batch duplicates are marked as matches; later copies omit context."""
    for batch in slice_text_batches(batches, _COMBINED_BYTES):
        minimisers = _Minimisers(batch["text"], settings)
        positions = batch["positions"]
        word_indices = (
            minimisers.words.first[positions.value_parent_indices()]
            + positions.flatten().to_numpy()
        )
        selected = np.searchsorted(minimisers.place, word_indices)
        doc_indices = minimisers.owner[selected]
        position = minimisers.position[selected]
        behind = minimisers.behind[selected]
        ahead = minimisers.ahead[selected]
        sort_keys = [
            batch["doc_order"].take(doc_indices),
            batch["doc_key"].take(doc_indices),
            position,
        ]
        windows = window_hashes(minimisers.hashes, settings.min_words)
        boundary_hashes = (
            windows[word_indices - behind],
            windows[word_indices + ahead - settings.reach],
        )
        content_hashes = (
            mix64(boundary_hashes[0] + ahead.view(np.uint64)) + boundary_hashes[1]
        )
        is_later, has_later = _flag_duplicates(
            content_hashes, _dense_rank(np.column_stack(sort_keys))
        )
        word_hashes = minimisers.hashes.astype(np.int32)
        n_behind = behind * ~is_later
        n_ahead = ahead * ~is_later
        yield pa.record_batch(
            {
                "prefix": minimisers.seed[selected],
                **dict(zip(_CORPUS_ORDER, sort_keys)),
                "behind": to_list_array(
                    word_hashes[-ranges(1 - word_indices, n_behind)], n_behind
                ),
                "ahead": to_list_array(
                    word_hashes[ranges(word_indices + settings.seed_words, n_ahead)],
                    n_ahead,
                ),
                "start": (position - behind).astype(np.int32),
                "end": (position + settings.seed_words + ahead).astype(np.int32),
                "is_later": pa.array(is_later, mask=~(is_later | has_later)),
            }
        )


def _build_sparse_suffixes(
    texts: DataFrame, settings: RepeatSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the in-batch matches and the remaining suffixes whose seed hash (``prefix``) occurs more than once."""

    def find_shared_seed_positions() -> DataFrame:
        seeds = materialize(
            texts.mapInArrow(
                partial(_extract_seeds, settings),
                "prefix long, doc_key long, position int",
            )
        )
        shared_seeds = materialize(
            seeds.groupBy("prefix").count().where("count > 1").select("prefix")
        )
        by_document = lookup_join(seeds, shared_seeds, ["prefix"]).groupBy("doc_key")
        return by_document.agg(F.collect_set("position").alias("positions"))

    candidates = texts.withColumn("doc_order", doc_sort_key()).join(
        materialize_and_clean_up(find_shared_seed_positions), "doc_key"
    )
    schema = f"{_SUFFIXES_SCHEMA}, start int, end int, is_later boolean"
    suffixes = materialize(
        candidates.mapInArrow(partial(_extract_suffixes, settings), schema)
    )
    matches = suffixes.where("is_later IS NOT NULL").select(
        "doc_key", "start", "end", "is_later"
    )
    return matches, suffixes.where("is_later IS NOT TRUE").drop(
        "start", "end", "is_later"
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    mismatch = F.array_position(
        F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False
    ).cast("int")
    return F.coalesce(F.nullifzero(mismatch) - 1, F.size(a))


def _split_at_pivots(
    skewed_suffixes: DataFrame, n_groups: int, settings: RepeatSettings
) -> tuple[DataFrame, DataFrame]:
    """Compare each suffix with its group's earliest (the pivot). Return the matches and regrouped unmatched windows.

    Identical windows first differ from the pivot at the same offset and word, so these form the new group key.
    """
    pivots = skewed_suffixes.groupBy("prefix").agg(
        F.min(F.struct(*_CORPUS_ORDER, "behind", "ahead")).alias("pivot")
    )
    behind, ahead, left, right = map(F.col, ("behind", "ahead", "left", "right"))
    pivot = F.col("pivot")
    match_lengths = {
        "left": _common_prefix_length(behind, pivot.behind),
        "right": _common_prefix_length(ahead, pivot.ahead),
    }
    compared = materialize(
        lookup_join(skewed_suffixes, pivots, ["prefix"], at_most=n_groups).withColumns(
            match_lengths
        )
    )
    is_not_pivot = F.struct(*_CORPUS_ORDER) != F.struct(
        *(f"pivot.{name}" for name in _CORPUS_ORDER)
    )

    def select_matches(col_prefix: str, is_later: bool) -> DataFrame:
        position = F.col(f"{col_prefix}position")
        span = (position - left).alias("start"), (
            position + settings.seed_words + right
        ).alias("end")
        matching = compared.where(is_not_pivot & (left + right >= settings.reach))
        return matching.select(
            f"{col_prefix}doc_key", *span, F.lit(is_later).alias("is_later")
        )

    def regroup(
        words: Column,
        match_length: Column,
        side: str,
        max_behind: Column,
        max_ahead: Column,
    ) -> DataFrame:
        prefix = F.xxhash64(
            "prefix", F.lit(side), match_length, F.get(words, match_length)
        ).alias("prefix")
        lengths = {"behind": max_behind, "ahead": max_ahead}
        trimmed = (
            F.slice(name, 1, F.greatest(length, F.lit(0))).alias(name)
            for name, length in lengths.items()
        )
        regrouped = compared.where(F.size(words) > match_length).select(
            prefix, *_CORPUS_ORDER, *trimmed
        )
        return regrouped.where(F.size(behind) + F.size(ahead) >= settings.reach)

    max_context = settings.reach - 1
    right_mismatches = regroup(
        ahead, right, "right", max_context - right, F.size(ahead)
    )
    left_mismatches = regroup(
        behind, left, "left", F.size(behind), F.least(right, max_context - left)
    )
    return select_matches("", True).union(
        select_matches("pivot.", False)
    ), right_mismatches.union(left_mismatches)


def _to_padded_matrix(lists: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists as a matrix, each row padded with its own unique sentinel, along with their lengths."""
    lengths = np.diff(lists.offsets)
    matrix = np.repeat((1 << 32) + np.arange(len(lists))[:, None], width, axis=1)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix, lengths


def _compare_neighbours(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the matches among suffixes that are sorted by ``prefix`` and ``ahead``."""
    reach = settings.reach
    for batch, offsets in rebatch_by_key(batches, "prefix"):
        (ahead, n_ahead), (behind, n_behind) = (
            _to_padded_matrix(batch[name], reach + 1) for name in ("ahead", "behind")
        )
        lcp = np.concatenate([[-1], (ahead[1:] != ahead[:-1]).argmax(axis=1)])
        lcp[offsets[:-1]] = -1
        sort_keys = np.column_stack([batch[name].to_numpy() for name in _CORPUS_ORDER])
        ranks = _dense_rank(sort_keys)

        is_later, has_later = np.zeros((2, len(batch), reach + 1), bool)
        left_hashes = np.zeros(len(batch), np.uint64)
        for left in range(reach + 1):
            run_ids = np.cumsum(lcp < reach - left).view(np.uint64)
            rows = np.flatnonzero((left <= n_behind) & (reach - left <= n_ahead))
            is_later[rows, left], has_later[rows, left] = _flag_duplicates(
                (run_ids + left_hashes)[rows], ranks[rows]
            )
            left_hashes = mix64(left_hashes + behind[:, left].view(np.uint64))

        for later, window_mask in ((True, is_later), (False, has_later & ~is_later)):
            rows = np.flatnonzero(window_mask.any(axis=1))
            start = sort_keys[rows, 2] - reach + window_mask[rows, ::-1].argmax(axis=1)
            end = (
                sort_keys[rows, 2]
                + settings.min_words
                - window_mask[rows].argmax(axis=1)
            )
            columns = [
                sort_keys[rows, 1],
                start.astype(np.int32),
                end.astype(np.int32),
                np.full(len(rows), later),
            ]
            yield pa.record_batch(columns, ["doc_key", "start", "end", "is_later"])


def _find_matches(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each document's repeated word ranges, which may overlap. ``is_later`` is false for first occurrences."""
    batch_matches, suffixes = _build_sparse_suffixes(texts, settings)
    small_groups, matches = [], [batch_matches]
    while True:
        hot_keys = materialize(
            suffixes.groupBy("prefix")
            .count()
            .where(F.col("count") > settings.group_limit)
        )
        if not (n_hot_keys := hot_keys.count()):
            break
        with_counts = lookup_join(
            suffixes, hot_keys, ["prefix"], "left", at_most=n_hot_keys
        )
        small_groups.append(with_counts.where("count IS NULL").drop("count"))
        pivot_matches, suffixes = _split_at_pivots(
            with_counts.where("count IS NOT NULL").drop("count"), n_hot_keys, settings
        )
        matches.append(pivot_matches)
    partitioned = reduce(DataFrame.unionByName, small_groups, suffixes).repartition(
        "prefix"
    )
    ordered = partitioned.sortWithinPartitions("prefix", "ahead")
    all_matches = reduce(
        DataFrame.unionByName,
        matches,
        ordered.mapInArrow(partial(_compare_neighbours, settings), _MATCHES_SCHEMA),
    )
    return all_matches.groupBy("doc_key").agg(
        F.collect_set(F.struct("start", "end", "is_later")).alias("matches")
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = TextBuffer(batch["text"])
        matches = batch["matches"].flatten()
        words = texts.words()
        base = words.first[batch["matches"].value_parent_indices()]
        starts = base + matches.field("start").to_numpy()
        ends = base + matches.field("end").to_numpy()
        is_later = matches.field("is_later").to_numpy(zero_copy_only=False)
        is_removed = _coverage_mask(starts[is_later], ends[is_later], len(words.start))
        word_doc_idx = words.owners()

        runs = np.where(is_removed, word_doc_idx, -1)
        first = np.flatnonzero(is_removed & (np.diff(runs, prepend=-1) != 0))
        last = np.flatnonzero(is_removed & (np.diff(runs, append=-1) != 0))
        span_doc_idx = word_doc_idx[first]
        byte_ends = np.minimum(
            np.append(words.start, len(texts.bytes))[last + 1],
            texts.offsets[span_doc_idx + 1] - 1,
        )
        keep_mask = np.ones(len(texts.bytes), bool)
        keep_mask[ranges(words.start[first], byte_ends - words.start[first])] = (
            keep_mask[texts.offsets[1:] - 1]
        ) = False
        removed_bytes = (
            np.bincount(
                span_doc_idx, byte_ends - words.start[first], len(batch)
            ).astype(np.int64)
            + 1
        )
        offsets = (
            texts.offsets - np.concatenate([[0], np.cumsum(removed_bytes)])
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            np.array([first, last + 1]) - words.first[span_doc_idx], ["start", "end"]
        )
        deduplicated = pa.StringArray.from_buffers(
            len(batch), pa.py_buffer(offsets), pa.py_buffer(texts.bytes[keep_mask])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "repeated_words": words.sum_by_text(
                    _coverage_mask(starts, ends, len(words.start))
                ),
                "removed_words": words.sum_by_text(is_removed),
                "removed_spans": to_list_array(
                    spans, np.bincount(span_doc_idx, minlength=len(batch))
                ),
                "text": deduplicated,
            }
        )


def remove_repeated_passages(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from the ``text`` of each row in ``docs``.

    A word and its trailing whitespace are removed if it falls in a window of ``min_words`` words that also occurs in a
    document with a lower id or earlier in the same document. Words are split on ASCII whitespace and compared
    exactly. Also returns ``n_words``, ``removed_words``, ``removed_spans`` (0-based word ranges), and
    ``repeated_words``, which includes first occurrences.

    Null and empty texts produce an empty string, and texts are never truncated. Duplicate rows count as one document
    and get the same result. Null ids sort last, and texts sharing an id are ordered by hash. Other columns are
    ignored, and empty input produces no rows.
    """
    texts = select_keyed_texts(docs)
    matches = materialize_and_clean_up(lambda: _find_matches(texts, settings))
    return texts.join(matches, "doc_key", "left").mapInArrow(
        _remove_matched_spans, _RESULT_SCHEMA
    )
