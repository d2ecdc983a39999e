"""Match a text block against license templates: rank them by conditional compression, then align their words."""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import zstandard

from airgauge.llm.licenses.wordings import Template

# Shorter templates must match exactly. Longer ones allow differences, such as the names of copyright holders.
MIN_FUZZY_MATCH_WORDS = 20
MIN_SIMILARITY = 0.85

# Keep "CC0" as one token: "0" is a stop word, and "CC" alone would match any Creative Commons license.
_WORD_RE = re.compile(r"[Cc][Cc][ -]?0(?!\d)|[^\W\d_]+|\d+")
_STOP_WORDS = frozenset("0 a an gnu of terms the v version".split())
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "noderivs": "noderivatives",
} | {f"{name}v": name for name in ("gpl", "lgpl", "agpl")}
_CANONICAL_SPELLINGS |= {"cc 0": "cc0", "cc-0": "cc0"}
_NEGATIONS = frozenset("neither never no nor not".split())
_SENTENCE_END_RE = re.compile(r"[.!?][\"')]?\s|\n\s*\n")

# Adding or removing any of these words changes the license terms.
_CRITICAL_WORDS = _NEGATIONS | frozenset(
    "commercial except may must non only prohibited shall unless without".split()
)


def normalize_words(text: str) -> list[tuple[str, int, int]]:
    """Return lowercase, canonically spelled words with their start and end code point offsets, excluding stop words."""
    tokens = ((match[0].lower(), match) for match in _WORD_RE.finditer(text))
    return [
        (_CANONICAL_SPELLINGS.get(word, word), *match.span())
        for word, match in tokens
        if word not in _STOP_WORDS
    ]


def find_negated_positions(
    text: str, words: Sequence[tuple[str, int, int]]
) -> list[int]:
    """Return the indices of ``words`` that are one or two words after a negation in the same sentence."""
    return [
        idx
        for negation_idx, (word, _, end) in enumerate(words)
        if word in _NEGATIONS
        for idx in range(negation_idx + 1, min(negation_idx + 3, len(words)))
        if not _SENTENCE_END_RE.search(text, end, words[idx][1])
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=11,
        chain_log=11,
        search_log=3,
        min_match=6,
    )
    # Pad the dictionary because the match finder does not index its last eight bytes.
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _align_template(template_words: list[str], words: list[str | None]) -> dict | None:
    """Return the span and differences of the template's best match in ``words``, or None if similarity is too low."""
    longest_match = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).find_longest_match()
    margin = len(template_words) // 6
    offset = max(0, longest_match.b - longest_match.a - margin)
    candidate_words = words[
        offset : longest_match.b - longest_match.a + len(template_words) + margin
    ]
    runs = SequenceMatcher(
        None, template_words, candidate_words, autojunk=False
    ).get_matching_blocks()[:-1]
    if not runs:
        return None
    template_indices = {run.a + step for run in runs for step in range(run.size)}
    candidate_indices = {run.b + step for run in runs for step in range(run.size)}
    missing = [
        word for idx, word in enumerate(template_words) if idx not in template_indices
    ]
    added = [
        candidate_words[idx] or ""
        for idx in range(min(candidate_indices), max(candidate_indices))
        if idx not in candidate_indices
    ]
    similarity = len(template_indices) / (len(template_words) + len(added))
    if similarity < (
        1 if len(template_words) < MIN_FUZZY_MATCH_WORDS else MIN_SIMILARITY
    ):
        return None
    is_modified = not _CRITICAL_WORDS.isdisjoint(missing + added) or any(
        map(str.isdigit, missing)
    )
    return {
        "first_word": offset + min(candidate_indices),
        "last_word": offset + max(candidate_indices),
        "weight": len(template_indices) - len(missing) - len(added),
        "verdict": (
            "modified" if is_modified else "reworded" if missing or added else "exact"
        ),
        "similarity": similarity,
        "missing": missing,
        "added": added,
    }


class LicenseMatcher:
    """Matches text blocks against license templates, using one dictionary compressor per template."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        self._wordings = [
            [word for word, _, _ in normalize_words(template.text)]
            for template in templates
        ]
        self._compressors = [
            _build_compressor(_encode_words(template_words))
            for template_words in self._wordings
        ]
        self._unaided = _build_compressor(b"")

    def ranking(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return ``(bytes_saved, template_idx)`` for each template, in descending order of bytes saved."""
        block = _encode_words(words) + bytes(8)
        baseline_size = len(self._unaided.compress(block))
        savings = (
            baseline_size - len(compressor.compress(block))
            for compressor in self._compressors
        )
        return sorted(
            (
                (bytes_saved, template_idx)
                for template_idx, bytes_saved in enumerate(savings)
            ),
            reverse=True,
        )

    def findings(self, words: list[str]) -> Iterator[dict]:
        """Yield every template match confirmed by word alignment.

        Compression savings are used only for ranking, since the savings for a one-line notice are indistinguishable
        from noise. A template is skipped only if the block has too few of its words to reach ``MIN_SIMILARITY``.
        """
        is_present = set(words).__contains__
        is_candidate = [
            sum(map(is_present, template_words)) >= MIN_SIMILARITY * len(template_words)
            for template_words in self._wordings
        ]
        if not any(is_candidate):
            return
        for rank, (bytes_saved, template_idx) in enumerate(self.ranking(words), 1):
            if not is_candidate[template_idx]:
                continue
            template_words, template, unmatched_words = (
                self._wordings[template_idx],
                self._templates[template_idx],
                list(words),
            )
            while alignment := _align_template(template_words, unmatched_words):
                start = alignment["first_word"]
                end = alignment["last_word"] + 1
                unmatched_words[start:end] = [None] * (end - start)
                license_info = {
                    "license": template.license,
                    "category": template.category,
                }
                yield alignment | license_info | {
                    "is_short": len(template_words) < MIN_FUZZY_MATCH_WORDS,
                    "rank": rank,
                    "saved": bytes_saved,
                }
