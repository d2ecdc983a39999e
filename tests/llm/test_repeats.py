"""Tests for repeated-passage removal against a brute-force comparison of all word n-grams."""

import random
import re
from collections import defaultdict

import pytest

from airgauge.llm import queries
from airgauge.llm.repeats import RepeatSettings, remove_repeated_passages
from tests.compare import assert_rows, read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
    table,
)


def remove_repeats_brute_force(texts, ngram_size):
    tokenized = [
        re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text or "")
        for text in texts
    ]
    occurrences = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id, tokens in enumerate(tokenized):
        for start in range(len(tokens) - ngram_size + 1):
            occurrences[
                tuple(word for word, _ in tokens[start : start + ngram_size])
            ].append((doc_id, start))
    for first, *duplicates in occurrences.values():
        for doc_id, start in duplicates:
            removed[doc_id].update(range(start, start + ngram_size))
            repeated[first[0]].update(range(first[1], first[1] + ngram_size))
    for doc_id, tokens in enumerate(tokenized):
        deduped_text = "".join(
            "".join(token) for i, token in enumerate(tokens) if i not in removed[doc_id]
        )
        indent = re.match(r"[\x20\x09-\x0D]*", texts[doc_id] or "")[0]
        yield doc_id, len(tokens), len(repeated[doc_id] | removed[doc_id]), len(
            removed[doc_id]
        ), indent + deduped_text


def test_matches_brute_force_on_sample_data(spark, sample_data):
    texts = (
        read_table(sample_data / "sf0.001", "documents")
        .sort_values("doc_id")
        .text.tolist()
    )
    result_df = queries.repeated_passages(spark, str(sample_data / "sf0.001"))
    assert_rows(result_df.drop("removed_spans"), remove_repeats_brute_force(texts, 50))


@pytest.mark.parametrize(
    "group_limit", [100_000, 40], ids=["sorted", "split at pivots"]
)
def test_matches_brute_force_on_repetitive_random_texts(spark, configure, group_limit):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aaabbé", k=rng.randrange(60))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 200,
        "p q r\n" * 40,
        *[generate_text(12, 0)] * 60,
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), RepeatSettings(9, 3, group_limit)
    )
    assert_rows(result_df.drop("removed_spans"), remove_repeats_brute_force(texts, 9))


def test_fifty_word_threshold_is_exact_at_end_of_long_text(spark):
    at_threshold = generate_text(50, "long")
    below_threshold = generate_text(49, "short")
    texts = [
        f"{generate_text(150_000, 0)} {at_threshold} x {below_threshold}",
        f"A {at_threshold} B",
        f"A {below_threshold} B",
    ]
    first, second, third = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert (first.text, first.repeated_words, third.text, third.repeated_words) == (
        texts[0],
        50,
        texts[2],
        0,
    )
    assert (second.text, second.removed_spans) == ("A B", [(1, 51)])


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(60, 0)
    result_df = remove_repeated_passages(
        table(spark, [(None, text), (5, text), (5, text)])
    )
    assert_rows(result_df.select("doc_id", "text"), [(5, text), (5, text), (None, "")])
