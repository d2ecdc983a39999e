"""Scan a corpus for licenses: extract candidate blocks, match each distinct block once, and aggregate by document."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgauge.llm.batches import slice_text_batches
from airgauge.llm.corpus import select_keyed_texts
from airgauge.llm.licenses.matching import (
    LicenseMatcher,
    find_negated_positions,
    normalize_words,
)
from airgauge.llm.licenses.wordings import CATEGORIES, TEMPLATES, Template
from airgauge.operators.skew import lookup_join
from airgauge.session import shuffle_partitions
from airgauge.sources.scratch import materialize, materialize_and_clean_up

# Word prefixes that signal a possible license statement. Every template must contain at least one.
CUE_PATTERN = r"licen[cs]|copyright|rights|permission|redistribut|warrant|domain|commons|unlicense|apache|cc|bsd|mpl|[al]?gpl"

_BLOCKS_SCHEMA = (
    "doc_key long, block string, starts array<int>, ends array<int>, negated array<int>"
)
_EVIDENCE_FIELDS = "verdict string, rank int, saved int, similarity double, missing array<string>, added array<string>"
_EXTENT_FIELDS = "first_word int, last_word int, weight int, is_short boolean"
_FINDINGS_SCHEMA = f"block_key long, license string, category string, {_EXTENT_FIELDS}, {_EVIDENCE_FIELDS}"


def _find_cue_positions(words: Sequence[tuple[str, int, int]]) -> np.ndarray:
    is_cue = re.compile(CUE_PATTERN).match
    return np.array(
        [idx for idx, (word, _, _) in enumerate(words) if is_cue(word)], np.int64
    )


def _get_block_margin_and_overlap(templates: Sequence[Template]) -> tuple[int, int]:
    """Return the margin around cues and the overlap between blocks, in words, needed to fit any template in a block."""
    margin = max_length = 0
    for template in templates:
        words = normalize_words(template.text)
        if not len(cues := _find_cue_positions(words)):
            raise ValueError(
                f"a template of {template.license} holds none of the cue words"
            )
        margin = max(
            margin, cues[0], len(words) - cues[-1], np.diff(cues).max(initial=0) // 2
        )
        max_length = max(max_length, len(words))
    return int(margin) + 10, max_length + max_length // 4


def extract_candidate_blocks(
    texts: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Extract blocks of normalized words around each cue cluster, with word offsets and negated positions."""
    margin, overlap = _get_block_margin_and_overlap(templates)
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS_SCHEMA))

    def iter_document_blocks(doc_key: int, text: str) -> Iterator[dict]:
        words = normalize_words(text)
        cues = _find_cue_positions(words)
        for cluster in filter(
            len, np.split(cues, np.flatnonzero(np.diff(cues) > 2 * margin) + 1)
        ):
            context = words[max(0, cluster[0] - margin) : cluster[-1] + margin]
            for start in range(0, max(1, len(context) - overlap), overlap):
                chunk = context[start : start + 2 * overlap]
                (block, starts, ends), negated = zip(*chunk), find_negated_positions(
                    text, chunk
                )
                yield {
                    "doc_key": doc_key,
                    "block": " ".join(block),
                    "starts": starts,
                    "ends": ends,
                    "negated": negated,
                }

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            candidates = batch.filter(
                pc.match_substring_regex(
                    batch["text"], rf"(?i)(^|[^a-z])({CUE_PATTERN})"
                )
            )
            yield pa.RecordBatch.from_pylist(
                [
                    block
                    for row in candidates.to_pylist()
                    for block in iter_document_blocks(**row)
                ],
                schema,
            )

    return (
        texts.select("doc_key", "text")
        .mapInArrow(extract_blocks, _BLOCKS_SCHEMA)
        .withColumn("block_key", F.xxhash64("block"))
    )


def match_license_templates(
    blocks: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Return the matching templates for each distinct block, ranked by compression savings."""
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))

    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates)
        for batch in batches:
            pairs = zip(batch["block_key"].to_pylist(), batch["block"].to_pylist())
            rows = [
                {"block_key": key, **finding}
                for key, block in pairs
                for finding in matcher.findings(block.split(" "))
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    # Blocks are small but expensive to match, so repartition for full parallelism regardless of data size.
    distinct_blocks = (
        blocks.select("block_key", "block")
        .distinct()
        .repartition(shuffle_partitions(blocks.sparkSession))
    )
    return distinct_blocks.mapInArrow(match_blocks, _FINDINGS_SCHEMA)


def _collect_document_findings(
    texts: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Aggregate ``findings`` by document, keeping the highest-weight match in each group of overlapping spans."""
    blocks = materialize(extract_candidate_blocks(texts, templates))
    matches = lookup_join(
        blocks.drop("block"),
        materialize(match_license_templates(blocks, templates)),
        ["block_key"],
    )
    # Drop short notices that closely follow a negation, since they do not declare a license.
    matches = matches.where(
        ~(F.col("is_short") & F.array_contains("negated", F.col("first_word")))
    )
    start = F.col("starts")[F.col("first_word")].alias("start")
    end = F.col("ends")[F.col("last_word")].alias("end")
    evidence_cols = StructType.fromDDL(_EVIDENCE_FIELDS).names
    matches = matches.select(
        "doc_key", "weight", start, end, "license", "category", *evidence_cols
    ).distinct()
    finding = F.struct(*matches.columns[2:])

    doc_window = Window.partitionBy("doc_key").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.withColumn(
        "opens", F.when(F.col("start") >= F.zeroifnull(prev_max_end), F.col("start"))
    )
    overlap_groups = matches.withColumn(
        "place", F.max("opens").over(doc_window)
    ).groupBy("doc_key", "place")
    best_matches = overlap_groups.agg(
        F.max_by(finding, F.struct("weight", finding)).alias("finding")
    )
    return best_matches.groupBy("doc_key").agg(
        F.sort_array(F.collect_list("finding")).alias("findings")
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Detect the ``licenses`` in each row of ``docs`` and report the strictest as ``license`` and ``category``.

    "All rights reserved" is selected only if nothing else is found, since open licenses often follow it. Each entry
    in ``findings`` has ``start`` and ``end`` code point offsets, the bytes ``saved`` by its template and the resulting
    ``rank``, the ``missing`` and ``added`` words, and a ``verdict``: "exact", "reworded", or "modified" if a
    difference changes the license terms.

    Null and empty texts produce nulls and empty arrays. Texts are scanned in full regardless of length. Ties are
    broken by the license name that sorts last. Null ids and duplicate rows are preserved, other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    texts = select_keyed_texts(docs)
    scanned = texts.drop("text").join(
        materialize_and_clean_up(lambda: _collect_document_findings(texts, templates)),
        "doc_key",
        "left",
    )
    category_order = F.array(*map(F.lit, CATEGORIES[:-1]))
    strictest = F.array_max(
        F.transform(
            "findings",
            lambda x: F.struct(
                F.array_position(category_order, x.category), x.license, x.category
            ),
        )
    ).cast("struct<strictness: long, license: string, category: string>")
    return scanned.select(
        *(
            "doc_id",
            strictest["license"].alias("license"),
            strictest["category"].alias("category"),
        ),
        F.coalesce(F.sort_array(F.array_distinct("findings.license")), F.array()).alias(
            "licenses"
        ),
        F.coalesce("findings", F.array()).alias("findings"),
    )
