"""Tests for the corpus pipeline, including edge-case inputs to each stage and the other document operators."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airgauge.llm import queries
from airgauge.llm.corpus import with_row_index
from tests.compare import assert_rows
from tests.llm.texts import generate_text, table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "doc_key row row_key size kept copies rows n_words failed_rules contaminated key count prefix block".split()
A = generate_text(60, "a")
B = generate_text(60, "b")
LONG = generate_text(60_000, "long")
ITEM = generate_text(20, "item")
EDGE_CASE_ROWS = [
    (1, A, "en", "s"),
    (1, A, "en", "s"),
    (None, B, None, "s"),
    (2, None),
    (3, ""),
    (4, LONG, "en", "s"),
]

# Expected output doc_ids of each stage and query for EDGE_CASE_ROWS.
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [1, 1, None, 4],
    "near_duplicates": [1, None, 2, 4],
    "decontamination": [1, 1, None, 2, 3, 4],
    "source_mix": [1, 1, None, 4],
    "token_blocks": [1, 1, None, 2, 3, 4],
}
EXPECTED_IDS_BY_QUERY = {
    **dict.fromkeys(
        [
            "benchmark_contamination",
            "source_mix",
            "quality_ledger",
            "repeated_passages",
            "license_scan",
        ],
        [1, 1, None, 2, 3, 4],
    ),
    "near_duplicate_classes": [1, None, 2, 3, 4],
}


def write_corpus(spark, data_dir, rows):
    docs_df = table(spark, rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    table(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, []], ids=["awkward", "empty"])
def corpus(request, spark, tmp_path_factory):
    """Write a test corpus and return ``(data_dir, has_rows)``."""
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), request.param), bool(
        request.param
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases(spark, corpus, name, stage):
    data_dir, has_rows = corpus
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df, data_dir)
    assert_rows(
        result_df.select("doc_id"),
        [(doc_id,) for doc_id in EXPECTED_IDS_BY_STAGE[name] if has_rows],
    )
    if name != "token_blocks":
        assert result_df.dtypes == docs_df.dtypes and set(result_df.collect()) <= set(
            docs_df.collect()
        )


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_QUERY)
def test_queries_handle_edge_cases(spark, corpus, name):
    data_dir, has_rows = corpus
    actual_ids = [
        row.doc_id for row in getattr(queries, name)(spark, data_dir).collect()
    ]
    assert sorted(actual_ids, key=str) == sorted(
        EXPECTED_IDS_BY_QUERY[name] if has_rows else [], key=str
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    rows = [(0, A), (1, f"{A} more"), (2, "too short"), (3, f"{B} {ITEM}")]
    rows = [(*row, "en", "heavy") for row in rows] + [
        (n, generate_text(60, n), "en", "light") for n in range(10, 16)
    ]
    actual = (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
        .orderBy("start")
        .collect()
    )
    assert [min(row.doc_id, 10) for row in actual] == [0, 0, 0, 10, 10, 10, 10]
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]


def test_row_index_is_consecutive_across_partitions(spark, as_if_large):
    assert_rows(
        with_row_index(spark.range(500), [F.desc("id")], "place"),
        [(n, 499 - n) for n in range(500)],
    )
