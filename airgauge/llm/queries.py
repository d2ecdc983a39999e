"""Jobs that run each corpus operator on the tables in a data directory, using production settings."""

import os

from pyspark.sql import DataFrame, SparkSession

from airgauge.llm import pii, quality
from airgauge.llm.corpus import read_table
from airgauge.llm.decontamination import find_contamination
from airgauge.llm.html_text import extract_main_text
from airgauge.llm.licenses import scan_licenses
from airgauge.llm.mixing import assign_cyclic_weights, plan_mix
from airgauge.llm.quotations import link_replies, build_transcripts
from airgauge.llm.repeats import remove_repeated_passages
from airgauge.llm.similarity import similarity_classes
from airgauge.llm.tokens import read_token_blocks, token_digest, write_token_blocks
from airgauge.sources.folder import Folder
from airgauge.sources.scratch import work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"

# Mixing weights, assigned cyclically to the sources in name order.
WEIGHT_PATTERN = (5, 2, 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, either verbatim or re-parameterised."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def store_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token ids under ``output``, read them back, and return each document's location and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = (work_folder(docs.sparkSession, output) / "token_blocks").path
    write_token_blocks(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return token_digest(read_token_blocks(docs.sparkSession, path))


def token_blocks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store all documents as range-coded token ids, then read them back and return a digest of each."""
    return store_tokens(read_table(spark, data_dir, "documents"), output, tokenizer_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times to sample each document for a corpus-sized mix that matches the source weights."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, WEIGHT_PATTERN))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the PII spans in each document, using a detector fitted on the built-in examples."""
    detector = pii.fit_detector(pii.labelled_examples(spark))
    return pii.span_digest(
        pii.find_personal_data(read_table(spark, data_dir, "documents"), detector)
    )


def learn_insults_from_labels(spark: SparkSession, data_dir: str) -> list[str]:
    """Return terms associated with documents labelled toxic, or an empty list if there is no ``labels`` table."""
    if not (Folder(spark, data_dir) / "labels.parquet").exists():
        return []
    return quality.learn_insults(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def _build_quality_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return quality.write_ledger(
        docs, output, learned=learn_insults_from_labels(spark, data_dir)
    )


def quality_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and outcomes under the base and current policies."""
    evaluated = quality.apply_policy(_build_quality_ledger(spark, data_dir, output))
    evaluated = evaluated.withColumn("base_failed", ~quality.BASE_POLICY.keeps())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, count the documents that fail it and those rejected by that rule alone."""
    return quality.compute_rule_ablation(_build_quality_ledger(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that occurs earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as chat markup in reply order, with quotations removed."""
    return build_transcripts(link_replies(read_table(spark, data_dir, "conversations")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with supporting evidence."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
