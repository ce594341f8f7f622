import re
import textwrap

import pytest

from pinfold.llm import queries
from pinfold.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from pinfold.llm.licenses import find_licenses
from tests.helpers import assert_same_rows
from tests.llm.samples import evaluate, tokenize_alphanumeric, generate_text

FILLER_TEXT = generate_text(0, 60, "fr")


def full_text(name: str) -> str:
    return next(
        template.text for template in STANDARD_TEMPLATES if template.license == name
    )


def collect_license_matches(
    spark, texts: list[str | None], **options
) -> list[list[tuple]]:
    results = evaluate(spark, texts, find_licenses("text", **options))
    return [
        [(match.license, match.wording, *match.differences) for match in row]
        for row in results
    ]


def test_each_template_matches_only_its_license_regardless_of_formatting(spark):
    def format_as_comment(text: str) -> str:
        return textwrap.indent(textwrap.fill(text.upper(), 50), " * ")

    texts = [
        f"{FILLER_TEXT}\n{format_as_comment(template.text)}\n{FILLER_TEXT}"
        for template in STANDARD_TEMPLATES
    ]
    expected = [[(template.license, "exact")] for template in STANDARD_TEMPLATES]
    assert collect_license_matches(spark, texts) == expected


def test_spans_are_code_point_offsets_into_original_text(spark):
    text = "İ😀 é. Released under the MIT\nLicense. ß All Rights Reserved"
    [_, matches] = evaluate(spark, ["ééé", text], find_licenses("text"))
    spans = [text[match.start : match.end] for match in matches]
    assert spans == ["under the MIT\nLicense", "All Rights Reserved"]
    assert all(match.saved_bytes > 0 for match in matches)


def test_wording_differences_are_reported_and_classified(spark):
    # Synthetic edits to real licenses.
    renamed = full_text("BSD-3-Clause").replace(
        "the copyright holder nor", "Acme Ltd nor"
    )
    restricted = full_text("MIT").replace("and/or sell", "but not sell")
    assert collect_license_matches(spark, [renamed, restricted]) == [
        [("BSD-3-Clause", "variant", "-the copyright holder", "+acme ltd")],
        [("MIT", "altered", "-and or", "+but not")],
    ]


def test_superficially_similar_text_does_not_match(spark):
    texts = [
        full_text("MIT")[:400],
        "Licensed under the Apache License, Version 1.1.",
        "They studied under the MIT professor and hold all rights to a reserved seat.",
        " ".join(reversed(full_text("ISC").split(","))),
    ]
    assert collect_license_matches(spark, texts) == [[]] * len(texts)


def test_detects_short_notice_within_legal_boilerplate(spark):
    disclaimer = full_text("BSD-2-Clause")[-500:]
    assert collect_license_matches(spark, [f"{disclaimer} CC0 1.0 {disclaimer}"]) == [
        [("CC0-1.0", "exact")]
    ]


def test_detects_adjacent_licenses_in_order(spark):
    names = [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
        "BSD-2-Clause",
        "CC-BY-4.0",
        "ISC",
    ] * 4
    [matches] = collect_license_matches(spark, [" ".join(map(full_text, names))])
    assert matches == [(name, "exact") for name in names]


def test_license_detection_handles_edge_cases_and_long_texts(spark):
    notice = "Licensed under CC BY-NC 4.0. "
    expected = [("CC-BY-NC-4.0", "exact")]
    text_with_trailing_notice = f"{generate_text(1, 300_000)} {notice}"
    texts = [
        None,
        "",
        "all rights",
        notice,
        notice,
        text_with_trailing_notice,
        notice * 900,
    ]
    assert collect_license_matches(spark, texts) == [
        [],
        [],
        [],
        expected,
        expected,
        expected,
        expected * 900,
    ]
    assert collect_license_matches(spark, []) == []


def test_supports_custom_templates_and_breaks_ties_by_order(spark):
    templates = [
        LicenseTemplate(name, "Nur für den Dienstgebrauch")
        for name in ("first", "second")
    ]
    texts = ["NUR FÜR DEN DIENSTGEBRAUCH!"]
    assert collect_license_matches(spark, texts, templates=templates) == [
        [("first", "exact")]
    ]
    with pytest.raises(ValueError):
        find_licenses("text", [LicenseTemplate("short", "two words")])


def test_license_findings_query_matches_plain_text_search(
    spark, corpus_dir, corpus_texts
):
    notices = {
        "MIT": "under the mit license",
        "Apache-2.0": "apache license version 2 0",
        "GPL-3.0-only": "gnu general public license version 3",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
    }
    expected = []
    for doc_id, text in corpus_texts.items():
        normalized = f" {' '.join(tokenize_alphanumeric(text))} "
        names = [
            name
            for name, notice in notices.items()
            for _ in re.findall(f" {notice} ", normalized)
        ]
        expected += [(doc_id, name) for name in names or [None]]
    findings_df = queries.license_findings(spark, corpus_dir)
    assert_same_rows(findings_df.select("doc_id", "license"), expected)
