"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    digest,
    documents,
    read_sample_rows,
    write_table,
)
from tierflow.llm.queries import secret_scan
from tierflow.llm.secrets import MAX_LINK_DISTANCE, scan_secrets

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "MadeUp0Key" * 4


def expected_base_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def test_base_spans_match_reference_regex_search(spark, tmp_path, data_root):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "Password",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "\n\n",
    ]
    fragments += [
        "𝔘",
        "é",
        "abc",
        "abcdef012345",
        "AKIA",
        "MADEUP00",
        "token=",
        "passwd: ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "token=token: abcdefg",
        f"secret={ACCESS}",
        f"{ACCESS} token=madeup " * 4_000,
    ]
    rows = [
        *read_sample_rows(data_root),
        *EDGE_CASE_ROWS,
        *enumerate(texts, 1_000),
        *[(800, "token=madeup")] * 2,
    ]

    def build_expected_row(doc_id: int | None, spans: list[str]) -> tuple:
        counts = (
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_RULES
        )
        return doc_id, *counts, digest(",".join(spans))

    scanned = secret_scan(spark, write_table(tmp_path, "documents", rows)).collect()
    assert Counter(row[:5] for row in scanned) == Counter(
        build_expected_row(row[0], expected_base_spans(row[1])) for row in rows
    )
    for row in scanned:
        base_spans = re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
        assert digest(",".join(base_spans)) == row.base_sha256


def test_assignment_span_includes_name_and_min_length_applies_to_value(spark, tmp_path):
    cases = {
        "𝔘 Token = 'madeup'": "assign:2:17",
        "password = short": "",
        f"api_key:{'0a' * 12}": "assign:0:32,hex:8:32",
        f"secret={ACCESS}": "assign:0:27,access:7:27",
    }
    data_dir = write_table(tmp_path, "documents", list(enumerate(cases)))
    scanned = sorted(secret_scan(spark, data_dir).collect())
    assert [row.spans for row in scanned] == list(cases.values())
    assert [row.base_sha256 for row in scanned] == list(map(digest, cases.values()))


def test_weak_matches_are_reported_only_near_complementary_match(spark):
    cases = {
        KEY: [],
        "user=ann https://db.example": [],
        f"{KEY} pwd=abc": [],
        ACCESS: [("access", False)],
        f"{ACCESS}\n{KEY}": [("access", True), ("key", True)],
        f"{ACCESS}\n \n{KEY}": [("access", False)],
        f"{ACCESS}\n[other]\n{KEY}": [("access", False)],
        f"{KEY}{' ' * MAX_LINK_DISTANCE}{ACCESS}": [("key", True), ("access", True)],
        f"{KEY}{' ' * MAX_LINK_DISTANCE} {ACCESS}": [("access", False)],
        "host: db\nuser: ann\npwd: abc": [
            ("endpoint", True),
            ("user", True),
            ("pass", True),
        ],
        f"{ACCESS} {KEY.lower()}": [("access", False)],
    }
    scanned = sorted(scan_secrets(documents(spark, enumerate(cases))).collect())
    matches = [[(span.kind, span.linked) for span in row.spans] for row in scanned]
    assert dict(zip(cases, matches, strict=True)) == cases


def test_connection_string_components_are_detected_and_linked(spark):
    credentials = {
        "url_user": "ann",
        "url_pass": "m4de:up!",
        "endpoint": "db.example:5432",
    }
    cases = {
        "𝔘 postgres://ann:m4de:up!@db.example:5432/shop": credentials,
        "redis://:madeup@cache.example": {
            "url_pass": "madeup",
            "endpoint": "cache.example",
        },
        "ssh://ann@db.example and http://db.example:8080": {},
        "http://db.example:8080?mail=ann@db.example": {},
        "://" + "a:" * 50_000: {},
    }
    scanned = sorted(scan_secrets(documents(spark, enumerate(cases))).collect())
    for text, row in zip(cases, scanned, strict=True):
        assert {span.kind: text[span.start : span.end] for span in row.spans} == cases[
            text
        ]
        assert all(span.linked for span in row.spans)
