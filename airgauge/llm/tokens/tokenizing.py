"""Tokenization with the ``tokenizers`` library, using a per-task cache to avoid re-encoding repeated words."""

import json
import os
import string
from array import array
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airgauge.llm.batches import (
    WHITE_SPACE,
    Spans,
    TextBuffer,
    build_byte_mask,
    lengths_to_offsets,
    ranges,
)

MAX_REMEMBERED_BYTES = 48 << 20

# The representation of a space in byte-level BPE vocabularies.
_BPE_SPACE = "Ġ"

# UTF-8 leading bytes that can start neither whitespace nor a special token such as <|endoftext|>.
_WORD_START_BYTES = build_byte_mask(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
) & ~build_byte_mask(b"<")
_ALPHANUMERIC = build_byte_mask((string.ascii_letters + string.digits).encode())
_PUNCTUATION = build_byte_mask(b",.!?;:")


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Check for the standard byte-level split pattern, which ensures no token crosses a ``_pretokenize`` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    special_tokens_supported = all(
        token["content"] == "<|endoftext|>"
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config.get("added_tokens", ())
    )
    return is_standard and special_tokens_supported and not config.get("normalizer")


def _pretokenize(texts: TextBuffer) -> Spans:
    """Split texts before the whitespace that precedes a word and before the punctuation that follows one."""
    data = texts.bytes
    candidates = np.flatnonzero(data[:-1] < ord("@"))
    prev_bytes = data.take(candidates - 1)
    current_bytes = data.take(candidates)
    next_bytes = data[1:].take(candidates)
    is_before_word = WHITE_SPACE.take(current_bytes) & _WORD_START_BYTES.take(
        next_bytes
    )
    is_after_word = _PUNCTUATION.take(current_bytes) & _ALPHANUMERIC.take(prev_bytes)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[candidates] = is_before_word | is_after_word
    text_ends = texts.offsets[1:] - 1
    is_boundary[texts.offsets[:-1]] = is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    is_span_start = np.ones(len(boundaries), bool)
    is_span_start[np.searchsorted(boundaries, text_ends)] = False
    return texts.spans(boundaries[is_span_start], boundaries[1:][is_span_start[:-1]])


def _estimate_cache_entry_bytes(piece: str) -> int:
    return 120 + 2 * len(piece)


class CachingTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, using a size-bounded cache."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._by_words = _uses_byte_level_pretokenizer(json.loads(tokenizer_json))
        self._starts_with_space = np.zeros(1 << 16, bool)
        self._starts_with_space[
            [
                i
                for token, i in self._tokenizer.get_vocab().items()
                if token[:1] == _BPE_SPACE
            ]
        ] = True
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 16-bit token ids of all texts and the token count of each text."""
        texts = TextBuffer(column)
        pieces = _pretokenize(texts) if self._by_words else texts.whole()
        dict_encoded = texts.strings(pieces).dictionary_encode()
        packed_ids = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        dict_lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 2
        dict_indices = dict_encoded.indices.to_numpy()
        lengths = dict_lengths[dict_indices]
        ids = np.frombuffer(b"".join(packed_ids), np.uint16)[
            ranges(lengths_to_offsets(dict_lengths)[dict_indices], lengths)
        ]
        return ids, pieces.sum_by_text(lengths)

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if self._known_bytes > MAX_REMEMBERED_BYTES:
            self._forget_latest()
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        self._learn_words(
            [
                piece
                for i in cache_misses
                if (piece := pieces[i])[:1] == " " and piece[1:].isalpha()
            ]
        )
        for i in cache_misses:
            packed_ids[i] = self._known.get(pieces[i]) or self._learn(pieces[i])
        self._known_bytes += sum(
            _estimate_cache_entry_bytes(pieces[i]) for i in cache_misses
        )
        return packed_ids

    def _forget_latest(self) -> None:
        """Evict entries in LIFO order. Frequent words are cached early, so the newest are least likely to recur."""
        while self._known_bytes > MAX_REMEMBERED_BYTES * 3 // 4:
            self._known_bytes -= _estimate_cache_entry_bytes(self._known.popitem()[0])

    def _learn(self, piece: str) -> bytes:
        self._known[piece] = array(
            "H", self._tokenizer.encode(piece, add_special_tokens=False).ids
        ).tobytes()
        return self._known[piece]

    def _learn_words(self, words: list[str]) -> None:
        """Encode and cache plain words. It is faster to concatenate them and split the ids at space-prefixed tokens."""
        if not (self._by_words and words):
            return
        texts = ["".join(batch) for batch in batched(words, 64)]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        packed_ids = b"".join(array("H", encoding.ids) for encoding in encodings)
        word_offsets = 2 * np.flatnonzero(
            self._starts_with_space[np.frombuffer(packed_ids, np.uint16)]
        )
        ids_per_word = (
            packed_ids[start:end]
            for start, end in pairwise([*word_offsets.tolist(), len(packed_ids)])
        )
        self._known.update(zip(words, ids_per_word, strict=True))
