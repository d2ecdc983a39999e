"""Document quality rules, with failures stored as a bitmask in a ledger table.

Texts are scanned once to compute metrics. Each rule is a predicate on those metrics and maps to one bit of
``failed_rules``. A policy is a mask over those bits, so evaluating another policy or running a rule ablation only
reads the stored ledger.

Null text is treated as empty and fails ``too_short``. Rows are evaluated independently, so null and duplicate ids
pass through, and empty input produces an empty ledger. Texts are never truncated.
"""

import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from airgauge.llm.batches import (
    WHITE_SPACE,
    Spans,
    TextBuffer,
    build_byte_mask,
    lengths_to_offsets,
    mix64,
    slice_text_batches,
    window_hashes,
)
from airgauge.llm.corpus import text_or_empty
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize


class Rule(NamedTuple):
    """A SQL predicate that marks a document as failed. ``bit`` is persisted in ledgers and must never be reused."""

    bit: int
    name: str
    fails_if: str


# Most thresholds follow Rae et al., "Scaling language models" (2021), appendix A.
RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        4,
        "repeated_lines",
        "100 * n_dup_lines > 50 * n_lines OR 100 * n_dup_line_words > 30 * n_words",
    ),
    Rule(5, "few_letters", "100 * n_letters < 60 * word_chars"),
    Rule(6, "shouting", "100 * n_capitals > 50 * n_letters"),
    Rule(7, "many_digits", "100 * n_digits > 25 * word_chars"),
    Rule(
        8, "bullet_list", "n_bullet_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines"
    ),
    Rule(
        9,
        "teaser_lines",
        "n_ellipsis_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines",
    ),
    Rule(10, "placeholder_text", "n_placeholders > 0"),
    Rule(11, "insults", "n_insults > 1 AND 1000 * n_insults > 2 * n_words"),
)


class Policy(NamedTuple):
    """A versioned bitmask of the rules that reject a document."""

    version: int
    mask: int

    def revised(
        self,
        add: Sequence[str] = (),
        drop: Sequence[str] = (),
        rules: Sequence[Rule] = RULES,
    ) -> "Policy":
        """Return the next policy version, with the named rules enabled or disabled."""
        flag_by_name = {rule.name: 1 << rule.bit for rule in rules}
        mask = (self.mask | sum({flag_by_name[name] for name in add})) & ~sum(
            {flag_by_name[name] for name in drop}
        )
        return Policy(self.version + 1, mask)

    def violations(self) -> Column:
        """Return ``failed_rules`` masked to the rules enabled in this policy."""
        return F.col("failed_rules").bitwiseAND(F.lit(self.mask))

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return self.violations() == 0


BASE_POLICY = Policy(0, 0).revised(["too_short", "repeated_phrases"])
PROSE_POLICY = BASE_POLICY.revised(
    [
        "many_symbols",
        "odd_word_length",
        "repeated_lines",
        "few_letters",
        "shouting",
        "many_digits",
    ]
)
CURRENT_POLICY = PROSE_POLICY.revised(
    ["bullet_list", "teaser_lines", "placeholder_text", "insults"]
)

# Common English insults. Some have harmless uses, so the rule requires multiple matches.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum scumbag "
    "stupid trash worthless"
).split()

# Thresholds for learning additional insults: the minimum count and share of toxic documents among those with the term.
MIN_TOXIC_DOCS, MIN_TOXIC_SHARE = 5, 0.7

_LEAD_BYTES = build_byte_mask(range(0xC0, 0x100))

# Characters are counted by their first UTF-8 byte. All non-ASCII characters count as caseless letters.
_CHARACTER_COUNTS = {
    "word_chars": (build_byte_mask(range(0x80)) & ~WHITE_SPACE) | _LEAD_BYTES,
    "n_symbols": build_byte_mask(b"#*$%&|<>"),
    "n_letters": build_byte_mask(string.ascii_letters.encode()) | _LEAD_BYTES,
    "n_capitals": build_byte_mask(string.ascii_uppercase.encode()),
    "n_digits": build_byte_mask(string.digits.encode()),
}
_PATTERN_COUNTS = {
    "n_bullet_lines": r"(?m)^[ \t]*[-*•‣◦][ \t].*",
    "n_ellipsis_lines": r"(?m)(\.\.\.|…)[ \t\r]*$",
    "n_placeholders": r"(?i)lorem ipsum",
    "n_insults": rf"(?i)\b({'|'.join(INSULTS)})s?\b",
}
MEASUREMENTS = (
    *("n_words", "n_repeat_words", "n_lines", "n_dup_lines", "n_dup_line_words"),
    *_CHARACTER_COUNTS,
    *_PATTERN_COUNTS,
)

_PHRASE_WORDS = 3


def _flag_duplicate_spans(
    hashes: np.ndarray, spans: Spans, eligible: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of eligible spans duplicated within a text: all occurrences but one, and all occurrences."""
    indices = np.flatnonzero(eligible)
    keys = (hashes + mix64(spans.owners().view(np.uint64)))[indices]
    order = np.argsort(keys)
    keys, indices = keys[order], indices[order]
    pairs = np.flatnonzero(keys[1:] == keys[:-1])
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[indices[pairs + 1]] = True
    in_duplicate_group = is_duplicate.copy()
    in_duplicate_group[indices[pairs]] = True
    return is_duplicate, in_duplicate_group


def _extract_terms(column: pa.Array) -> pa.Table:
    """Tokenise texts into one row per lowercase alphanumeric ``term``, with its source row index as ``owner``."""
    term_lists = pc.split_pattern_regex(pc.utf8_lower(column), r"[^\pL\pM\pN]+")
    return pa.table(
        {
            "term": pc.list_flatten(term_lists),
            "owner": pc.list_parent_indices(term_lists),
        }
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        doc_terms = (
            _extract_terms(batch["text"])
            .group_by(["term", "owner"], use_threads=False)
            .aggregate([])
        )
        doc_terms = doc_terms.append_column(
            "toxic", pc.take(batch["toxic"], doc_terms["owner"])
        )
        counts = doc_terms.group_by("term", use_threads=False).aggregate(
            [("toxic", "sum"), ("toxic", "count")]
        )
        counts = counts.select(["term", "toxic_sum", "toxic_count"])
        yield from counts.rename_columns(["term", "toxic", "n"]).to_batches()


def learn_insults(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Return terms, in any language, associated with ``docs`` marked toxic in ``labels`` (``doc_id``, ``toxic``).

    All labelled documents are counted, and only the selected terms are collected to the driver. A document is toxic
    if any of its labels is. Null ids and null labels are ignored, and empty ``labels`` produce an empty list.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("long")).alias("toxic"))
        .dropna()
    )
    labelled = lookup_join(
        docs.select("doc_id", text_or_empty().alias("text")),
        materialize(doc_labels),
        ["doc_id"],
    )
    counts = labelled.select("text", "toxic").mapInArrow(
        _count_terms, "term string, toxic long, n long"
    )
    totals = (
        counts.filter("term != ''")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    )
    toxic_terms = totals.filter(
        (F.col("toxic") >= MIN_TOXIC_DOCS)
        & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n"))
    )
    return sorted(row.term for row in toxic_terms.select("term").collect())


def _measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBuffer(column)
    words = texts.words()
    lines = texts.lines()
    byte_counts = texts.byte_counts()
    words_per_line = np.diff(np.searchsorted(words.start, lines.end), prepend=0)
    is_duplicate_line, _ = _flag_duplicate_spans(
        texts.hashes(lines), lines, words_per_line > 0
    )
    ngram_hashes = window_hashes(texts.hashes(words), _PHRASE_WORDS)
    _, is_repeat_start = _flag_duplicate_spans(
        ngram_hashes, words, words.remaining() >= _PHRASE_WORDS
    )
    repeat_cumsum = lengths_to_offsets(
        np.concatenate([np.zeros(_PHRASE_WORDS - 1, bool), is_repeat_start])
    )
    return {
        "n_words": words.counts(),
        "n_repeat_words": words.sum_by_text(
            repeat_cumsum[_PHRASE_WORDS:] > repeat_cumsum[:-_PHRASE_WORDS]
        ),
        "n_lines": lines.sum_by_text(words_per_line > 0),
        "n_dup_lines": lines.sum_by_text(is_duplicate_line),
        "n_dup_line_words": lines.sum_by_text(is_duplicate_line * words_per_line),
        **{
            name: byte_counts[:, byte_mask].sum(axis=1)
            for name, byte_mask in _CHARACTER_COUNTS.items()
        },
        **{
            name: pc.count_substring_regex(column, pattern).to_numpy()
            for name, pattern in _PATTERN_COUNTS.items()
        },
    }


def _measure_batches(
    learned: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extra_insults = pa.array(
        [
            term
            for term in learned
            if not re.fullmatch(_PATTERN_COUNTS["n_insults"], term)
        ],
        pa.string(),
    )
    for batch in slice_text_batches(batches):
        metrics = _measure_texts(batch["text"])
        if len(extra_insults):
            terms = _extract_terms(batch["text"])
            doc_indices = (
                terms["owner"].filter(pc.is_in(terms["term"], extra_insults)).to_numpy()
            )
            metrics["n_insults"] = metrics["n_insults"] + np.bincount(
                doc_indices, minlength=len(batch)
            )
        yield pa.record_batch(
            {
                "row": batch["row"],
                **{name: metrics[name].astype(np.int64) for name in MEASUREMENTS},
            }
        )


def _evaluate(
    docs: DataFrame, passthrough: Column, rules: Sequence[Rule], learned: Sequence[str]
) -> DataFrame:
    """Compute text metrics and ``failed_rules``, preserving the ``passthrough`` struct as ``row``."""
    texts = docs.select(passthrough.alias("row"), text_or_empty().alias("text"))
    schema = StructType(
        [texts.schema["row"], *(StructField(name, LongType()) for name in MEASUREMENTS)]
    )
    bitmask_sql = " | ".join(
        f"IF({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules
    )
    return texts.mapInArrow(partial(_measure_batches, learned), schema).withColumn(
        "failed_rules", F.expr(bitmask_sql)
    )


def write_ledger(
    docs: DataFrame,
    path: str | None = None,
    rules: Sequence[Rule] = RULES,
    learned: Sequence[str] = (),
) -> DataFrame:
    """Write each row's ``doc_id``, metrics and ``failed_rules`` to a new table, and return that table.

    Writes to scratch storage if ``path`` is omitted. No shuffle is required. The ``learned`` terms from
    :func:`learn_insults` extend the built-in English insults.
    """
    ledger = _evaluate(docs, F.struct("doc_id"), rules, learned).select(
        "row.doc_id", *MEASUREMENTS, "failed_rules"
    )
    if path is None:
        return materialize(ledger)
    ledger.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``policy_version``, the ``kept`` flag, and the names of the violated rules as ``reasons``."""
    reasons = [
        F.when(F.bit_get(policy.violations(), F.lit(rule.bit)) == 1, rule.name)
        for rule in rules
    ]
    return ledger.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(),
            "reasons": F.array_compact(F.array(*reasons)),
        }
    )


def compute_rule_ablation(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each rule, count the documents that fail it and those whose outcome changes if only that rule is toggled.

    The ledger is pre-aggregated to one row per distinct ``failed_rules`` value.
    """
    mask_counts = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    flags = [
        F.struct(F.lit(rule.name).alias("rule"), F.expr(f"{1 << rule.bit}L AS flag"))
        for rule in rules
    ]
    flag = F.col("flag")
    fails_rule = F.col("failed_rules").bitwiseAND(flag) != 0
    changes_outcome = fails_rule & (
        policy.violations().bitwiseAND(F.bitwise_not(flag)) == 0
    )
    by_rule = mask_counts.select("*", F.inline(F.array(*flags)))
    return by_rule.groupBy(
        "rule", (flag.bitwiseAND(F.lit(policy.mask)) != 0).alias("in_policy")
    ).agg(
        F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failing_docs"),
        F.sum(F.when(changes_outcome, F.col("docs")).otherwise(0)).alias(
            "decided_docs"
        ),
        F.sum(F.when(changes_outcome, F.col("words")).otherwise(0)).alias(
            "decided_words"
        ),
        F.bit_and(F.when(fails_rule, F.col("failed_rules").bitwiseXOR(flag))).alias(
            "always_fails_with"
        ),
    )


def drop_rejected(
    docs: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
    learned: Sequence[str] = (),
) -> DataFrame:
    """Filter ``docs`` to the rows that pass the policy, preserving all columns, in one scan without a shuffle."""
    return (
        _evaluate(docs, F.struct("*"), rules, learned)
        .filter(policy.keeps())
        .select("row.*")
    )
