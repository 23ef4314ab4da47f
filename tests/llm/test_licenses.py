"""Tests for license scanning."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    get_physical_plan,
    read_sample_rows,
    write_table,
)
from tierflow.llm.licenses import TEMPLATES, LicenseTemplate, scan_licenses
from tierflow.llm.queries import license_scan

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MIT_NOTICE = next(
    template.words()
    for template in TEMPLATES
    if template.label == "mit" and not template.exact
)


def expected_base_result(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(tokens))
        if tokens[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_matches_base_phrases_on_consecutive_tokens(spark, tmp_path, data_root):
    texts = [
        "CC_BY cc-by cc\n\nBY cc cc by",
        "General Public",
        "all rights x reserved",
        "écc by",
    ]
    texts += ["ALL all rights, reserved general public license", "cc by " * 5_000]
    rows = [*read_sample_rows(data_root), *EDGE_CASE_ROWS, *enumerate(texts, 800)]
    rows += [(800, texts[0]), (800, "cc by")]
    result_df = license_scan(spark, write_table(tmp_path, "documents", rows))
    result_rows = result_df.collect()
    expected = Counter((row[0], *expected_base_result(row[1])) for row in rows)
    assert Counter(row[:6] for row in result_rows) == expected
    for row in result_rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_matches_edited_notice_but_not_scattered_or_reordered_words(spark):
    edited = [*MIT_NOTICE[:9], "two", "more", *MIT_NOTICE[9:20], *MIT_NOTICE[21:]]
    scattered = [*MIT_NOTICE[:15], *["filler"] * 40, *MIT_NOTICE[15:]]
    reordered = MIT_NOTICE[15:] + MIT_NOTICE[:15]
    texts = [["intro", *MIT_NOTICE, *MIT_NOTICE], edited, scattered, reordered]
    result_rows = scan_licenses(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    spans_by_id = {
        row.doc_id: [(*span[:3], span.score) for span in row.spans]
        for row in result_rows
    }
    num_words = len(MIT_NOTICE)
    assert spans_by_id == {
        0: [
            (1, num_words + 1, "mit", 1.0),
            (num_words + 1, 2 * num_words + 1, "mit", 1.0),
        ],
        1: [(0, num_words + 1, "mit", (num_words - 1) / (num_words + 1))],
        2: [],
        3: [],
    }


def test_supports_custom_templates(spark):
    docs = documents(spark, [(1, "Strictly CONFIDENTIAL!")])
    custom_templates = [LicenseTemplate("closed", "confidential", exact=True)]
    assert scan_licenses(docs, custom_templates).first().labels == ["closed"]
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs, [LicenseTemplate("none", "...")])
