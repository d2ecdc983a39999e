"""A blocked Bloom filter for 64-bit hashes, built with a Spark aggregation and probed in batches inside tasks.

All bits for a hash are in one 64-bit word, so a probe needs one memory access (Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters", 2007). The hash's low bits select the word, and its high bits select the
bit positions within it.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Allocate one word per hash, within these bounds (512 KB to 32 MB).
MIN_WORDS, MAX_WORDS = 1 << 16, 1 << 22

_BIT_INDEX_SHIFTS = (34, 40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """A filter with no false negatives and a false positive rate of about 1 in 10,000 until it reaches maximum size."""

    words: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, column: str, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter from a materialised DataFrame's hash column. Collects at most one row per word."""
        size = 1 << (min(max(df.count(), MIN_WORDS), max_words) - 1).bit_length()
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
                for shift in _BIT_INDEX_SHIFTS
            )
        )
        word_bits = (
            df.groupBy(F.pmod(column, F.lit(size)).alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        words = self.words.take(hashes & (len(self.words) - 1))
        for shift in _BIT_INDEX_SHIFTS:
            hits = np.flatnonzero((words >> ((hashes >> shift) & 63)) & 1)
            indices = indices[hits]
            words = words[hits]
            hashes = hashes[hits]
        return indices
