"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from airgauge.llm import pii
from airgauge.llm.pii import candidates
from tests.compare import assert_rows, read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
    table,
)


def extract_digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def compute_baseline_digest(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(BASELINE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    counts = (
        sum(span[1] == rank for span in spans)
        for rank in range(len(BASELINE_DETECTORS))
    )
    return (
        *counts,
        hashlib.sha256(
            ",".join(span[2] for span in sorted(spans)).encode()
        ).hexdigest(),
    )


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(pii.labelled_examples(spark))


def test_base_spans_match_regex_baseline(spark, sample_data, detector):
    rng = random.Random(0)
    fragments = [
        *"  ..--+@()a😀\n0123",
        "25",
        "256",
        "007",
        "1.2.",
        "a@b.c",
        "4111",
        "4111111111111111",
        "+49 ",
        "000000",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, *read_table(sample_data / "sf0.01", "documents").text]
    result_df = pii.span_digest(
        pii.find_personal_data(make_documents_df(spark, texts), detector)
    ).drop("spans")
    assert_rows(
        result_df,
        [(doc_id, *compute_baseline_digest(text)) for doc_id, text in enumerate(texts)],
    )


def test_trigger_prefilter_drops_no_candidates(spark, sample_data, monkeypatch):
    texts = [
        f"kim{at}example.com"
        for at in (" at ", " At ", " AT ", "[At]", " (aT) ", " @ ")
    ]
    texts += [
        "kim at example [dot] com",
        "PATIENT Kim Lee",
        "DR. Lee",
        "Kim Lee",
        "aa-bb-cc-dd-ee-ff",
    ]
    rows = enumerate([*texts, *read_table(sample_data / "sf0.01", "documents").text])
    docs_df = table(spark, list(rows), "doc_key long, text string")
    prefiltered_rows = (
        candidates.generate_candidates(docs_df).drop("features").collect()
    )
    monkeypatch.setattr(
        candidates,
        "GENERATORS",
        [gen._replace(triggers=("",)) for gen in candidates.GENERATORS],
    )
    assert sorted(prefiltered_rows) == sorted(
        candidates.generate_candidates(docs_df).drop("features").collect()
    )
    assert {row.doc_key for row in prefiltered_rows} >= set(range(len(texts)))


def test_redacts_names_after_uppercase_cues_and_obfuscated_emails(spark, detector):
    redactions = {
        "DEAR Kim Lee, hello": "DEAR [NAME], hello",
        "write to kim at example [dot] com": "write to [EMAIL]",
    }
    actual = collect_sorted_by_id(
        pii.redact(make_documents_df(spark, list(redactions)), detector)
    )
    assert [row.text for row in actual] == list(redactions.values())


def test_redaction_depends_on_context_and_format(spark, detector):
    redactions = {
        "😀 mail kim@example.org or +1 (202) 555-0147 now": "😀 mail [EMAIL] or [PHONE] now",
        "Reach us on (202) 555-0147 today": "Reach us on [PHONE] today",
        "Her phone number is 2025550147.": "Her phone number is [PHONE].",
        "write to kim [at] example [dot] org": "write to [EMAIL]",
        "SSN: 078-05-1120, born on 12.03.1985": "SSN: [NATIONAL_ID], born on [BIRTH_DATE]",
        "pay to DE89 3704 0044 0532 0130 00 please": "pay to [IBAN] please",
        "both 4111111111111111 5500000000000004 work": "both [CARD] [CARD] work",
        "from 2001:db8::8a2e:370:7334 at 12 Maple Street": "from [IP] at [ADDRESS]",
    }
    non_pii_texts = [
        "Your order number is 2025550147.",
        "released on 12.03.1985 and sold 1 250 000 times in 1990-2005",
        "we meet at 10:30:45, see 4111111111111112 and 10.300.1.1",
        generate_text(200, 0),
    ]
    actual = collect_sorted_by_id(
        pii.redact(make_documents_df(spark, [*redactions, *non_pii_texts]), detector)
    )
    assert [row.text for row in actual] == [*redactions.values(), *non_pii_texts]


def test_redacts_secrets_and_names_but_not_hashes_or_places(spark, detector):
    # These keys and passwords are fake test values, not real credentials.
    digest = hashlib.sha1(b"made up").hexdigest()
    redactions = {
        f'token = "{digest}" as before': 'token = "[SECRET]" as before',
        f"export API_KEY={digest.upper()}": "export API_KEY=[SECRET]",
        "my password is Sample42$, keep it": "my password is [SECRET], keep it",
        f"use AKIA{'MADEUPXY' * 2} or ghp_{'MadeUp123' * 4}": "use [SECRET] or [SECRET]",
        f"-----BEGIN RSA PRIVATE KEY-----\n{'MadeUp12' * 20}\n-----END RSA PRIVATE KEY-----": "[SECRET]",
        "Dear Kim Sample, thanks": "Dear [NAME], thanks",
        "my name is Zoë A. Muster and I saw Dr. Example": "my name is [NAME] and I saw Dr. [NAME]",
    }
    non_pii_texts = [
        f"fixed in commit {digest}",
        "the password is required for model XR2000plus",
        "The name of the long river that runs past New York is well known",
        "its name was never printed in the Intercontinental Encyclopedia",
        "we miss our dear friends.\nNew York is far",
        "it has a name that few readers know.\nBiblioteca Politécnica",
    ]
    actual = collect_sorted_by_id(
        pii.redact(make_documents_df(spark, [*redactions, *non_pii_texts]), detector)
    )
    assert [row.text for row in actual] == [*redactions.values(), *non_pii_texts]


def test_detector_accuracy_on_holdout_examples(spark, detector):
    holdout_df = pii.labelled_examples(spark, 10_000).join(
        pii.labelled_examples(spark), "text", "left_anti"
    )
    expected = holdout_df.select(
        F.xxhash64("text").alias("doc_id"), "text", "spans"
    ).collect()
    predicted = dict(pii.find_personal_data(table(spark, expected), detector).collect())
    n_correct = sum(
        [span[1:3] for span in predicted[row.doc_id]]
        == [span[1:] for span in row.spans]
        for row in expected
    )
    assert n_correct / len(expected) > 0.95


def test_long_repeated_patterns_avoid_stack_overflow_and_quadratic_time(
    spark, detector
):
    texts = [
        f"{fragment * 300_000} ; kim@example.org"
        for fragment in ("7", "a", "1 ", "a.", "ab:")
    ]
    result_df = pii.span_digest(
        pii.find_personal_data(make_documents_df(spark, texts), detector)
    )
    assert [row.spans for row in collect_sorted_by_id(result_df)] == [
        f"email:{len(text) - 15}:{len(text)}" for text in texts
    ]


def test_redacts_every_span_in_long_text(spark, detector):
    separators = [f" {'é😀' * (i % 300)}\n" for i in range(10_000)]
    [actual] = pii.redact(
        make_documents_df(spark, ["kim@example.org".join(["", *separators, ""])]),
        detector,
    ).collect()
    assert actual.text.split("[EMAIL]") == ["", *separators, ""]


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark, detector):
    rows = [
        (1, "a@b.cd", "x"),
        (1, "a@b.cd", "y"),
        (1, " 1.2.3.4", None),
        (None, "a@b.cd", "x"),
        (2, None, "x"),
    ]
    docs_df = table(spark, rows, "doc_id long, text string, spans string")
    expected = [
        (1, "email:0:6"),
        (1, "email:0:6"),
        (1, "ip:1:8"),
        (None, "email:0:6"),
        (2, ""),
    ]
    assert_rows(
        pii.span_digest(pii.find_personal_data(docs_df, detector)).select(
            "doc_id", "spans"
        ),
        expected,
    )
    assert_rows(pii.redact(docs_df.limit(0), detector), [])


def test_fit_detector_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few labelled"):
        pii.fit_detector(pii.labelled_examples(spark, 0))
