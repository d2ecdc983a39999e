"""Tests for license scanning. The documents and modified license texts are synthetic."""

import textwrap

import pytest

from airgauge.llm import queries
from airgauge.llm.licenses import TEMPLATES, Template, scan_licenses
from airgauge.llm.licenses.matching import LicenseMatcher, normalize_words
from tests.compare import assert_rows, read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
)


def get_license_text(name):
    return " ".join(
        max(
            (template.text for template in TEMPLATES if template.license == name),
            key=len,
        ).split()
    )


def test_detects_every_template_in_wrapped_comment_with_surrounding_text(spark):
    comments = [
        textwrap.indent(textwrap.fill(template.text.upper(), 60), " * ")
        for template in TEMPLATES
    ]
    texts = [
        f"{generate_text(3 * n % 200, n)}\n{comment}\n{generate_text(n, -n)}"
        for n, comment in enumerate(comments)
    ]
    results = collect_sorted_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [
        [(finding.license, finding.verdict) for finding in row.findings]
        for row in results
    ] == [[(template.license, "exact")] for template in TEMPLATES]


def test_reports_and_classifies_wording_differences(spark):
    texts = [
        get_license_text("BSD-3-Clause").replace(
            "the copyright holder", "Example Works"
        ),
        get_license_text("MIT").replace("sublicense, and/or sell", "but not sell"),
        " ".join(get_license_text("MIT").split()[::-1]),
    ]
    results = collect_sorted_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [
        [
            (finding.license, finding.verdict, finding.missing, finding.added)
            for finding in row.findings
        ]
        for row in results
    ] == [
        [("BSD-3-Clause", "reworded", ["copyright", "holder"], ["example", "works"])],
        [("MIT", "modified", ["sublicense", "and", "or"], ["but", "not"])],
        [],
    ]


def test_selects_most_restrictive_license_and_ignores_mentions(spark):
    cases = {
        "Released under the MIT License or under the GPLv3.": "GPL-3.0",
        f"Copyright Example Works. All rights reserved. {get_license_text('BSD-2-Clause')}": "BSD-2-Clause",
        "Licenced under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 licence": "CC-BY-NC-ND-3.0",
        "This is not licensed under the MIT License.": None,
        "Believe it or not. All rights reserved.": "all-rights-reserved",
        "She renewed her driving license and gave permission to reserve all seats.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    assert [
        row.license
        for row in collect_sorted_by_id(
            scan_licenses(make_documents_df(spark, list(cases)))
        )
    ] == list(cases.values())


def test_reports_offsets_of_every_notice_in_long_text(spark):
    text = (
        f"😀 {generate_text(100_000, 0)} " + "Some words. All rights reserved. " * 300
    )
    ((*_, findings),) = scan_licenses(make_documents_df(spark, [text])).collect()
    assert [text[finding.start : finding.end] for finding in findings] == [
        "All rights reserved"
    ] * 300


def test_rejects_template_without_cue_words(spark):
    with pytest.raises(ValueError, match="none of the cue words"):
        scan_licenses(
            make_documents_df(spark, []),
            [Template("own", "permissive", "do as you please")],
        )


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("All rights reserved.", "all-rights-reserved"),
        ("Released under the MIT License.", "MIT"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("Released under CC0.", "CC0"),
        ("Released under the GNU GPL.", "GPL"),
    ],
)
def test_detects_short_notice_after_arbitrary_text(sample_data, notice, name):
    matcher = LicenseMatcher(
        [template for template in TEMPLATES if template.license == name]
    )
    texts = read_table(sample_data / "sf0.1", "documents").text[:3000]
    blocks = (
        [word for word, _, _ in normalize_words(f"{text[-400:]} Last line. {notice}")]
        for text in texts
    )
    assert sum(not any(matcher.findings(block)) for block in blocks) == 0


def test_unspecified_creative_commons_license_is_not_cc0(spark):
    cases = {
        "under a CC license": None,
        "under CC0": "CC0",
        "under CC-0": "CC0",
        "under CC0 1.0": "CC0-1.0",
    }
    assert [
        row.license
        for row in collect_sorted_by_id(
            scan_licenses(make_documents_df(spark, list(cases)))
        )
    ] == list(cases.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_licenses_match_embedded_notices(spark, sample_data, scale):
    notices = {
        "under cc by-nc 4.0": "CC-BY-NC-4.0",
        "general public license, version 3": "GPL-3.0",
        "under the mit license": "MIT",
        "apache license, version 2.0": "Apache-2.0",
        "all rights reserved": "all-rights-reserved",
    }
    docs = read_table(sample_data / scale, "documents")
    texts = docs.text.str.lower()
    expected = (
        next((name for notice, name in notices.items() if notice in text), None)
        for text in texts
    )
    result_df = queries.license_scan(spark, str(sample_data / scale)).select(
        "doc_id", "license"
    )
    assert_rows(result_df, zip(docs.doc_id, expected))
