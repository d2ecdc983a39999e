"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

import re

from airgauge.llm import queries
from airgauge.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_rows, read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
    table,
)

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market while {1} rides {4} {6} to the harbour. "
    "How much farther than {2} does the rider travel on that day?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Sara", "Tom", 3, 12, "miles", "miles")
SHORT_BENCHMARK_ITEM = "why is the evening sky red"


def make_benchmark_df(spark, *rows):
    return table(spark, list(rows), "item_id long, text string")


def test_detects_only_consistent_parameter_substitutions(spark, any_size):
    cases = {
        BENCHMARK_ITEM: (True, False),
        BENCHMARK_ITEM.upper().replace(" ", "\n "): (True, False),
        f"“{BENCHMARK_ITEM.lower().replace('.', ' —')}”": (True, False),
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Li", "Mary Ann", "1,250.5", "twenty five", "km", "km"
        ): (True, True),
        QUESTION_TEMPLATE.format("Tom", "Sara", "Tom", 4, 4, "miles", "miles"): (
            True,
            True,
        ),
        QUESTION_TEMPLATE.format("Ann", "Li", "Bob", 5, 7, "km", "km"): (False, False),
        QUESTION_TEMPLATE.format("Ann", "Ann", "Ann", 5, 7, "km", "km"): (False, False),
        QUESTION_TEMPLATE.format("Ann", "Li", "Ann", 5, 7, "km", "hours"): (
            False,
            False,
        ),
        " ".join(BENCHMARK_ITEM.split()[2:15]): (True, False),
        " ".join(BENCHMARK_ITEM.split()[2:14]): (False, False),
        f"{SHORT_BENCHMARK_ITEM}?": (True, False),
        "why is the evening sky blue": (False, False),
    }
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(20, case)} End. {case} {generate_text(20, 0)}"
            for case in cases
        ],
    )
    results = collect_sorted_by_id(
        find_contamination(
            docs,
            make_benchmark_df(spark, (1, BENCHMARK_ITEM), (2, SHORT_BENCHMARK_ITEM)),
        )
    )
    assert {
        case: (row.contaminated, row.reparameterised)
        for case, row in zip(cases, results)
    } == cases


def test_handles_edge_case_items_and_contamination_at_end_of_long_text(spark):
    items = make_benchmark_df(
        spark,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (None, SHORT_BENCHMARK_ITEM),
        *enumerate(EDGE_CASE_TEXTS, 10),
    )
    halves = [
        " ".join(SHORT_BENCHMARK_ITEM.split()[:3]),
        " ".join(SHORT_BENCHMARK_ITEM.split()[3:]),
    ]
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(150_000, 0)} {BENCHMARK_ITEM}",
            SHORT_BENCHMARK_ITEM,
            *halves,
            *EDGE_CASE_TEXTS[:-1],
        ],
    )
    results = (
        find_contamination(docs, items)
        .select("contaminated", "item_ids", "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:2] for row in results] == [
        (True, [1, 2]),
        (True, []),
        *[(False, [])] * 8,
    ]


def test_mostly_numeric_item_is_matched_literally(spark):
    arithmetic_item = "What is 48213 * 7719 - 3304 / 28 + 915?"
    sequence_item = "Continue: 3, 17, 41, 75, 119, 173, 237, 311, 395"
    cases = {
        arithmetic_item: [1],
        f"{generate_text(20, 0)} {arithmetic_item.upper()} {generate_text(20, 1)}": [1],
        f"12. {arithmetic_item} 372156944": [1],
        f"{sequence_item}, 489": [2],
        "What is 5?": [],
        "What is 48213 * 7719 - 3304 / 28 + 916?": [],
        "What is 915 * 28 - 3304 / 7719 + 48213?": [],
    }
    results = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, list(cases)),
            make_benchmark_df(spark, (1, arithmetic_item), (2, sequence_item)),
        )
    )
    assert {case: row.item_ids for case, row in zip(cases, results)} == cases
    assert not any(row.reparameterised for row in results)


def test_matches_many_duplicate_documents_to_many_duplicate_items(spark):
    items = make_benchmark_df(spark, *enumerate([BENCHMARK_ITEM] * 5000))
    result_df = find_contamination(
        make_documents_df(spark, [f"Here it is. {BENCHMARK_ITEM}"] * 5000), items
    )
    assert_rows(
        result_df.selectExpr("size(item_ids) AS items").groupBy("items").count(),
        [(5000, 5000)],
    )


def test_empty_benchmark_keeps_all_documents(spark):
    assert_rows(
        drop_contaminated(
            make_documents_df(spark, [BENCHMARK_ITEM, None]), make_benchmark_df(spark)
        ),
        [(0, BENCHMARK_ITEM), (1, None)],
    )


def test_sample_contamination_matches_substring_search(spark, sample_data):
    def normalize_texts(texts):
        return [" ".join(re.findall(r"\w+", text.casefold())) for text in texts]

    docs, items = (
        read_table(sample_data / "sf0.01", name) for name in ("documents", "benchmark")
    )
    normalized_items = normalize_texts(items.text)
    expected = [
        (doc_id, any(item in text for item in normalized_items))
        for doc_id, text in zip(docs.doc_id, normalize_texts(docs.text))
    ]
    result_df = queries.benchmark_contamination(spark, str(sample_data / "sf0.01"))
    assert_rows(result_df.select("doc_id", "contaminated"), expected)
