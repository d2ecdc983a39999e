"""Word n-gram (shingle) sets of documents, and the fixed-size MinHash signatures used for candidate search."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airgauge.llm.batches import (
    TextBuffer,
    to_list_array,
    lengths_to_offsets,
    ranges,
    mix64,
    slice_text_batches,
    window_hashes,
)

SIGNATURE_LENGTH = 128

_SIGNATURES_SCHEMA = "doc_id long, doc_key long, bytes long, set_id long, signature array<int>, sketch binary"

_PERMUTATIONS = mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)) | np.uint64(
    1
)


def compute_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hashes of each text's distinct ``width``-word shingles, and the count per text.

    A text with fewer than ``width`` words, including an empty one, yields its whole word sequence as a single shingle.
    """
    texts = TextBuffer(column)
    words = texts.words()
    starts = words.first[:-1] + width * np.arange(len(column))
    padded_hashes = np.zeros(len(words.start) + width * len(column), np.uint64)
    padded_hashes[ranges(starts, words.counts())] = texts.hashes(words)
    counts = np.maximum(words.counts() - width + 1, 1)
    shingles = window_hashes(padded_hashes, width)[ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_new[offsets[:-1]] = True
    return shingles[is_new], np.diff(lengths_to_offsets(is_new)[offsets])


def compute_minhash_signatures(texts: DataFrame, width: int) -> DataFrame:
    """Compute the hash (``set_id``) and MinHash ``signature`` of each keyed text's shingle set.

    Two signatures match at a position with a probability equal to the sets' Jaccard similarity. ``sketch`` holds one
    byte per position, and ``bytes`` is the size of the text.
    """

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            starts = lengths_to_offsets(sizes)[:-1]
            min_hashes = np.column_stack(
                [
                    np.minimum.reduceat(shingles * factor, starts)
                    for factor in _PERMUTATIONS
                ]
            )
            signatures = mix64(min_hashes).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_key": batch["doc_key"],
                    "bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "set_id": np.add.reduceat(shingles, starts).view(np.int64),
                    "signature": to_list_array(
                        signatures.ravel(), np.full(len(batch), SIGNATURE_LENGTH)
                    ),
                    "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
                }
            )

    return texts.mapInArrow(minhash_batches, _SIGNATURES_SCHEMA)
