"""Vectorised helpers for tokenising and hashing text in Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of roughly this size so intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


WHITE_SPACE = build_byte_mask(b" \t\n\v\f\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    combined = np.full(len(hashes), width, np.uint64)
    for offset in range(width):
        combined *= _HASH_MULTIPLIER
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


class Spans(NamedTuple):
    """Ordered byte ranges in a :class:`TextBuffer`. ``first[i]`` is the index of the first span of text ``i``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """For each span, return the number of spans remaining in its text, including itself."""
        return np.repeat(self.first[1:], self.counts()) - np.arange(len(self.start))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values for each text."""
        return np.diff(lengths_to_offsets(values)[self.first])


class TextBuffer:
    """Non-null texts packed into one UTF-8 byte array, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        num_bytes = self.offsets[-1]
        padded = np.zeros(num_bytes + 8, np.uint8)
        padded[:num_bytes] = np.frombuffer(terminated.buffers()[2], np.uint8, num_bytes)
        self.bytes = padded[:num_bytes]
        self._eight_from = np.ndarray(num_bytes + 1, "<u8", padded, strides=(1,))

    def spans(self, start: np.ndarray, end: np.ndarray) -> Spans:
        """Assign ordered byte ranges to their texts."""
        return Spans(start, end, np.searchsorted(start, self.offsets))

    def words(self, word_byte_mask: np.ndarray = ~WHITE_SPACE) -> Spans:
        """Return the maximal runs of bytes in ``word_byte_mask``, which must exclude the newline byte."""
        boundaries = np.flatnonzero(
            np.diff(word_byte_mask.take(self.bytes), prepend=False)
        )
        return self.spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Return one span per line, including empty lines."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        return self.spans(np.concatenate([[0], ends + 1])[:-1], ends)

    def whole(self) -> Spans:
        """Return each text as a single span."""
        return self.spans(self.offsets[:-1], self.offsets[1:] - 1)

    def byte_counts(self) -> np.ndarray:
        """Return a 256-bin byte histogram for each text, including its trailing newline."""
        num_texts = len(self.offsets) - 1
        bin_indices = (
            np.repeat(np.arange(num_texts) * 256, np.diff(self.offsets)) + self.bytes
        )
        return np.bincount(bin_indices, minlength=num_texts * 256).reshape(
            num_texts, 256
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        lengths = spans.end - spans.start
        chunk_counts = np.maximum((lengths + 7) >> 3, 1)
        offsets = ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        remaining = np.repeat(lengths, chunk_counts) - offsets
        chunks = (
            self._eight_from[np.repeat(spans.start, chunk_counts) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = np.cumsum(
            mix64(chunks + remaining.view(np.uint64) * _HASH_MULTIPLIER)
        )
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))

    def strings(self, spans: Spans) -> pa.StringArray:
        """Return the text of each span. Spans must not overlap or split a multi-byte character."""
        offsets = np.append(
            np.column_stack([spans.start, spans.end]), len(self.bytes)
        ).astype(np.int32)
        with_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.bytes)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices with roughly ``slice_bytes`` bytes of ``text``."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        split_points = np.flatnonzero(np.diff(starts // slice_bytes, prepend=-1))
        for start, end in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so no group spans batches. Yield each batch with its group offsets."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        offsets = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        pending = [batch.slice(offsets[-1])]
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
    if pending and len(pending[0]):
        yield pending[0], np.array([0, len(pending[0])])
