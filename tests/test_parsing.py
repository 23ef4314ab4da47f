"""Tests for timestamp and number parsing, text normalization and hash keys."""

from __future__ import annotations

import hashlib
import json
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from tierflow.functions.keys import hash_key
from tierflow.functions.parsing import (
    normalize_text,
    parse_int,
    parse_number,
    parse_time,
)
from tierflow.runtime.frames import create_small_df
from tierflow.runtime.session import overridden


def parse_texts(spark, expression, texts) -> dict:
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid_timestamps = [
        None,
        "",
        "2023-02-29T01:02:03.004",
        "2024-03-05T24:00:00.000",
        "2024-03-05T01:02:03",
        "2024-03-05T01:02:03.4",
        "2024-03-05 01:02:03.004",
        "2024-03-05T01:02:03.004Z",
        "2024-03-05T01:02:03.004\n",
        " 2024-03-05T01:02:03.004",
        "0000-03-05T01:02:03.004",
    ]
    expected = {
        "2024-02-29T01:02:03.004": "2024-02-29 01:02:03.004",
        **dict.fromkeys(invalid_timestamps),
    }
    assert parse_texts(spark, parse_time("text").cast("string"), expected) == expected


def test_parse_int_accepts_only_signed_32_bit_integers(spark):
    expected = {"+2": 2, "02": 2, " -1\t": -1, "-2147483648": -(2**31)}
    expected |= dict.fromkeys([None, "", "+", "2.0", "1e2", "2147483648", "1 2", "١"])
    assert parse_texts(spark, parse_int("text"), expected) == expected


def test_parse_number_accepts_only_decimal_or_scientific_notation(spark):
    expected = {" 44.3 ": 44.3, "-.5": -0.5, "5.": 5.0, "1E-2": 0.01}
    expected |= dict.fromkeys([None, "", ".", "44,3", "NaN", "Infinity", "1f", "0x1p3"])
    assert parse_texts(spark, parse_number("text"), expected) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-.e ", max_size=12), min_size=50, max_size=50))
def test_number_parsing_matches_python(spark, texts):
    def try_parse(parser, text):
        try:
            return parser(text)
        except ValueError:
            return None

    expected_ints = {text: try_parse(int, text) for text in texts}
    expected_ints = {
        t: n if n is not None and -(2**31) <= n < 2**31 else None
        for t, n in expected_ints.items()
    }
    assert parse_texts(spark, parse_int("text"), texts) == expected_ints
    assert parse_texts(spark, parse_number("text"), texts) == {
        t: try_parse(float, t) for t in texts
    }


def test_normalize_text(spark):
    expected = {" görjor st ": "GÖRJOR ST", "  ": None, "": None, None: None}
    assert parse_texts(spark, normalize_text("text"), expected) == expected


def test_hash_key_hashes_compact_json_regardless_of_session_config(spark):
    groups = [
        ("SCENE", "INJURY", date(2024, 3, 5)),
        (None, "NO_INJURY", date(2023, 12, 31)),
        ('DÉ"P\\Ô/T 😀\n', "", None),
        (None, None, None),
    ]
    df = create_small_df(
        spark, groups, "report_type string, crash_type string, crash_date date"
    )
    with overridden(spark, {"spark.sql.jsonGenerator.ignoreNullFields": "false"}):
        keys = [key for (key,) in df.select(hash_key(*df.columns)).collect()]

    def compute_expected_key(group):
        fields = {
            name: str(value)
            for name, value in zip(df.columns, group)
            if value is not None
        }
        text = json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
        return hashlib.sha1(text.encode()).hexdigest()

    assert keys == list(map(compute_expected_key, groups))
    assert keys[0] == "979a07807da93111328c6e6af732fbcc859da177"
