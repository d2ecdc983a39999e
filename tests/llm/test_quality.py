"""Tests for the quality ledger against a reference implementation. The low-quality and toxic texts are synthetic."""

import re
from collections import Counter

from airgauge.llm import quality, queries
from tests.compare import assert_rows, read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
    table,
    words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, 1),
    "repeated_phrases": f"{generate_text(30, 2)} {generate_text(30, 2)}",
    "many_symbols": " ".join(f"{word}#" for word in words(60, 3)),
    "odd_word_length": " ".join(word * 3 for word in words(60, 4)),
    "repeated_lines": generate_text(60, 5) + "\nhome" * 4,
    "few_letters": " ".join(f"{word[:4]}!?!" for word in words(60, 6)),
    "shouting": generate_text(60, 7).upper(),
    "many_digits": " ".join(f"{word}123" for word in words(60, 8)),
    "bullet_list": "\n".join(f"- {generate_text(20, line)}" for line in range(3)),
    "teaser_lines": "\n".join(f"{generate_text(20, line)}..." for line in range(3)),
    "placeholder_text": f"Lorem ipsum {generate_text(60, 9)}",
    "insults": f"{generate_text(60, 10)} you stupid idiot.",
}


def measured(text):
    tokens = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        "x\nx\n \n \nx\r\nx",
        f"{generate_text(150_000, 0)} <|> {generate_text(9, 0)}",
    ]
    ledger_df = quality.write_ledger(make_documents_df(spark, texts))
    metrics_df = ledger_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(
        metrics_df, [(doc_id, *measured(text)) for doc_id, text in enumerate(texts)]
    )


def test_sample_metrics_match_reference_and_filtering_matches_labels(
    spark, sample_data
):
    data_dir = sample_data / "sf0.01"
    ledger_pdf = (
        queries.quality_ledger(spark, str(data_dir))
        .toPandas()
        .merge(read_table(data_dir, "documents"))
    )
    assert [tuple(row) for row in ledger_pdf.iloc[:, 1:6].to_numpy()] == list(
        map(measured, ledger_pdf.text)
    )
    assert ledger_pdf.base_failed.equals(
        (ledger_pdf.n_words < 50) | (2 * ledger_pdf.n_repeat_words > ledger_pdf.n_words)
    )
    labelled_pdf = ledger_pdf.merge(read_table(data_dir, "labels"))
    assert not labelled_pdf.query("quality == 0 or base_failed").kept.any()
    assert labelled_pdf.query(
        "quality == 1 and toxic == 0 and not base_failed"
    ).kept.all()


def test_learns_non_english_insults_from_labels(spark, tmp_path):
    toxic = [
        f"{generate_text(60, seed)} Espèce de CRÉTIN, « abruti »!" for seed in range(7)
    ]
    non_toxic = [f"{generate_text(60, -seed)} espèce de fleur" for seed in range(1, 8)]
    make_documents_df(
        spark, [*toxic, *non_toxic, f"{generate_text(60, 20)} crétin"]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(doc_id, int(doc_id < 7)) for doc_id in range(1, 13)] + [
        (None, 1),
        (13, None),
    ]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    actual = collect_sorted_by_id(queries.quality_ledger(spark, str(tmp_path)))
    assert [(row.n_insults, row.reasons) for row in actual] == [
        (2, ["insults"])
    ] * 7 + [(0, [])] * 7 + [(1, [])]


def test_each_rule_rejects_only_its_low_quality_example(spark):
    result_df = quality.apply_policy(
        quality.write_ledger(
            make_documents_df(
                spark, [*LOW_QUALITY_TEXTS.values(), generate_text(50, 0)]
            )
        )
    )
    assert [(row.kept, row.reasons) for row in collect_sorted_by_id(result_df)] == [
        *((False, [name]) for name in LOW_QUALITY_TEXTS),
        (True, []),
    ]


def test_policies_and_ablations_need_only_the_stored_ledger(spark, tmp_path):
    texts = [
        generate_text(60, 0),
        LOW_QUALITY_TEXTS["shouting"],
        LOW_QUALITY_TEXTS["insults"],
        generate_text(10, 0).upper(),
    ]
    quality.write_ledger(make_documents_df(spark, texts), str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    lenient_policy = quality.CURRENT_POLICY.revised(drop=["shouting"])
    for policy, expected_ids in [
        (quality.BASE_POLICY, [0, 1, 2]),
        (quality.PROSE_POLICY, [0, 2]),
        (lenient_policy, [0, 1]),
    ]:
        accepted_df = (
            quality.apply_policy(ledger_df, policy)
            .where("kept")
            .select("doc_id", "policy_version")
        )
        assert_rows(accepted_df, [(doc_id, policy.version) for doc_id in expected_ids])
    assert_rows(
        quality.compute_rule_ablation(ledger_df, quality.PROSE_POLICY).where(
            "failing_docs > 0"
        ),
        [
            ("shouting", True, 2, 1, 60, 0),
            ("too_short", True, 1, 0, 0, 1 << 6),
            ("insults", False, 1, 1, 63, 0),
        ],
    )
