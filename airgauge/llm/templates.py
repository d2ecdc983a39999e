"""Normalize texts into templates: fold case, strip punctuation, and replace numbers, units and names with typed slots.

Names are detected by capitalization, which a copy in a different case loses. Each text therefore has two views: one
with slots for numbers and units only, and one that also has slots for names. Adjacent tokens of the same type merge
into one slot, so "1,250", "twenty five" and "Mary Ann" are each a single value. A third, literal view has no slots
and merges no tokens.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airgauge.llm.batches import Spans, TextBuffer, build_byte_mask

WORD, NUMBER, UNIT, NAME = range(4)

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()

# Treated as units only directly after a number, with an optional plural "s".
UNITS = (
    "mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet ft "
    "yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon pint quart cup sec second min "
    "minute h hr hour day week month year cent dollar euro yen rupee peso usd eur percent degree mph kph acre hectare"
).split()

# Words that are capitalized at the start of English sentences and questions but are not names.
SENTENCE_OPENERS = (
    "a after all an and answer are as at before but by calculate can compute determine did do does each every find for "
    "from given he her his how i if in is it its let my no now of on or our question she so solve suppose that the "
    "their then there these they this to was we were what when where which while who why will with you your"
).split()

_TOKEN_BYTES = build_byte_mask(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
_NAME_SEPARATOR_BYTES = build_byte_mask(b" -")
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\pL\pN\pM]+"


class Template(NamedTuple):
    """One view of a batch's tokens. ``canon`` masks the ``values`` of slots; ``owners`` is each token's text index."""

    canon: np.ndarray
    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray


def _merge_adjacent_slots(
    texts: TextBuffer, tokens: Spans, values: np.ndarray, kinds: np.ndarray
) -> Template:
    """Merge adjacent slots of the same type. Name parts merge only if separated by a single space or hyphen."""
    text_indices = tokens.owners()
    candidates = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD)) + 1
    prev_ends = tokens.end[candidates - 1]
    has_name_separator = (
        tokens.start[candidates] == prev_ends + 1
    ) & _NAME_SEPARATOR_BYTES[texts.bytes[prev_ends]]
    is_start = np.ones(len(kinds), bool)
    is_start[candidates] = (
        text_indices[candidates] != text_indices[candidates - 1]
    ) | ((kinds[candidates] == NAME) & ~has_name_separator)
    starts = np.flatnonzero(is_start)
    values = np.diff(
        np.cumsum(values)[np.append(starts, len(is_start))[1:] - 1],
        prepend=np.uint64(0),
    )
    kinds = kinds[starts]
    return Template(
        np.where(kinds == WORD, values, kinds.astype(np.uint64)),
        values,
        kinds,
        text_indices[starts],
    )


def build_canonical_views(column: pa.Array) -> tuple[Template, Template, Template]:
    """Return three views of the texts: templates that keep names, templates with name slots, and literal tokens."""
    texts = TextBuffer(pc.replace_substring_regex(column, _NON_ASCII_PUNCTUATION, " "))
    tokens = texts.words(_TOKEN_BYTES)
    encoded = texts.strings(tokens).dictionary_encode()
    vocab = encoded.dictionary
    vocab_indices = encoded.indices.to_numpy()
    text_indices = tokens.owners()
    lower_vocab = pc.utf8_lower(pc.replace_substring(vocab, "ß", "ss"))

    def to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False)

    def hash_words(words: pa.Array) -> np.ndarray:
        buffer = TextBuffer(words)
        return buffer.hashes(buffer.whole())

    vocab_hashes = hash_words(lower_vocab)

    def match_vocab(words: list[str]) -> np.ndarray:
        return to_numpy_mask(
            pc.is_in(vocab_hashes, pa.array(hash_words(pa.array(words))))
        )

    is_number = (to_numpy_mask(pc.utf8_is_numeric(vocab)) | match_vocab(NUMBER_WORDS))[
        vocab_indices
    ]
    is_unit = match_vocab([unit + suffix for unit in UNITS for suffix in ("", "s")])[
        vocab_indices
    ]
    is_unit[1:] &= is_number[:-1] & (text_indices[1:] == text_indices[:-1])
    is_unit[:1] = False
    is_name = (
        (to_numpy_mask(pc.utf8_is_title(vocab)) & ~match_vocab(SENTENCE_OPENERS))[
            vocab_indices
        ]
        & ~is_number
        & ~is_unit
    )
    values = vocab_hashes[vocab_indices]
    kinds = is_number * np.int8(NUMBER) + is_unit * np.int8(UNIT)
    literal = Template(values, values, np.full_like(kinds, WORD), text_indices)
    return (
        _merge_adjacent_slots(texts, tokens, values, kinds),
        _merge_adjacent_slots(texts, tokens, values, kinds + is_name * np.int8(NAME)),
        literal,
    )
