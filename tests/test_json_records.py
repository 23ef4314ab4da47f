"""Tests for parsing JSON pages and records. The malformed inputs are synthetic."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.builders import create_df
from tierflow.functions.json_text import (
    extract_array_objects,
    infer_field_types,
    parse_point,
)
from tierflow.sources.records import (
    discover_fields,
    parse_records,
    normalize_column_names,
)

TRICKY_TEXT = st.text('ab {}[]":,\\é\n', max_size=5) | st.sampled_from(
    ["true", "1", '{"a":1}']
)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-99, 99) | st.just(1.5) | TRICKY_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TRICKY_TEXT, children, max_size=3),
    max_leaves=6,
)
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def evaluate(spark, expression, texts) -> list:
    df = create_df(spark, [{"text": text} for text in texts])
    return [row[0] for row in df.select(expression).collect()]


def test_page_must_be_single_valid_json_array(spark):
    invalid_pages = [
        None,
        "",
        "null",
        "{}",
        '"[]"',
        '[{"a":1}',
        '[{"a":1}] x',
        "[][]",
        "[]]",
        "[1,]",
    ]
    invalid_pages += [
        "[{'a':1}]",
        '[{"a":NaN}]',
        '[{"a":1},x]',
        '[],"seal":1}',
        '[],"value":[]',
        "[],[]",
    ]
    pages = evaluate(spark, extract_array_objects("text"), [" [ ]\n", *invalid_pages])
    assert pages == [[]] + [None] * len(invalid_pages)


def test_object_like_strings_are_not_extracted_as_records(spark):
    pages = ['["{}", {"a":"{"}, 7, null, [{}]]', '["\\u007b}", {}]']
    assert evaluate(spark, extract_array_objects("text"), pages) == [
        ['{"a":"{"}'],
        ["{}"],
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(JSON_VALUES | st.dictionaries(TRICKY_TEXT, JSON_VALUES), max_size=4),
        min_size=8,
    )
)
def test_page_parsing_matches_python_json(spark, pages):
    parsed_pages = evaluate(
        spark,
        extract_array_objects("text"),
        [json.dumps(page, indent=1) for page in pages],
    )
    expected = [[item for item in page if isinstance(item, dict)] for page in pages]
    assert [[json.loads(text) for text in page] for page in parsed_pages] == expected

    texts = [text for page in parsed_pages for text in page] or ["{}"]
    assert [
        dict(field_types)
        for field_types in evaluate(spark, infer_field_types("text"), texts)
    ] == [
        {
            name: JSON_TYPE_NAMES.get(type(value), "nested")
            for name, value in json.loads(text).items()
        }
        for text in texts
    ]


def test_duplicate_json_keys_keep_last_value(spark):
    text = '{"a":"x","b":1,"a":null,"b":"2"}'
    assert dict(evaluate(spark, infer_field_types("text"), [text])[0]) == {
        "a": "null",
        "b": "string",
    }
    assert len(evaluate(spark, infer_field_types("text"), [text])[0]) == 2
    assert parse_records(create_df(spark, [{"record": text}])).first().asDict() == {
        "a": None,
        "b": "2",
    }


def test_records_with_different_fields_parse_to_string_columns(spark):
    records_df = create_df(
        spark, [{"record": '{"n":2.0,"never":null}'}, {"record": '{"at":{"x":[1]}}'}]
    )
    assert discover_fields(records_df) == ["at", "n", "never"]
    assert list(map(tuple, parse_records(records_df).collect())) == [
        (None, "2.0", None),
        ('{"x":[1]}', None, None),
    ]


def test_preserves_original_number_formatting(spark):
    numbers = [
        "2.50",
        "1e2",
        "1E400",
        "20000000.5",
        "-0",
        "-0.0",
        "0",
        "17",
        "1" * 40,
        "0.1e-07",
    ]
    raw_records = [
        f'{{"n":{n},"in":[{n},{{"x":{n}}}],"s":"\\\\\\"{n}"}}' for n in numbers
    ]
    (records,) = evaluate(
        spark, extract_array_objects("text"), [f"[1.0, {' , '.join(raw_records)}]"]
    )
    assert records == raw_records
    parsed_df = parse_records(
        create_df(spark, [{"record": text} for text in raw_records]), ["n", "in", "s"]
    )
    assert parsed_df.collect() == [
        (n, f'[{n},{{"x":{n}}}]', f'\\"{n}') for n in numbers
    ]
    invalid_pages = [
        "[{1.5:2}]",
        '[{"a":01.5}]',
        '[{"a":1.}]',
        '[{"a":1.5.5}]',
        '[{"a":-}]',
    ]
    assert evaluate(spark, extract_array_objects("text"), invalid_pages) == [
        None
    ] * len(invalid_pages)


def test_preserves_decimals_of_varying_precision(spark):
    integer_expr = "pmod(xxhash64(id), bigint(pow(10, id % 10)))"
    decimal_expr = (
        f"{integer_expr} || '.' || right(string(xxhash64(id, 1)), int(1 + id % 11))"
    )
    records_df = spark.range(200_000).selectExpr(
        f"'{{\"n\" : ' || {decimal_expr} || '}}' AS record"
    )
    parsed_df = records_df.select(
        "record", extract_array_objects(expr("'[' || record || ']'"))[0].alias("read")
    )
    assert parsed_df.filter("NOT read <=> replace(record, ' ')").isEmpty()


def test_colliding_column_names_are_merged_or_disambiguated(spark):
    text = '{":@zone":"1","zone":null,"Kind":"odd","kind":"usual","stamp":"theirs","":"blank"}'
    records_df = parse_records(create_df(spark, [{"record": text}]))
    row = (
        normalize_column_names(records_df, established=["kind"], reserved=["stamp"])
        .first()
        .asDict()
    )
    assert (row.pop("zone"), row.pop("kind")) == ("1", "usual")
    assert {name[:-9]: value for name, value in row.items()} == {
        "Kind": "odd",
        "stamp": "theirs",
        "": "blank",
    }


def test_parse_point(spark):
    expected = {
        '{"coordinates": [1, 2.5, 3], "type": "Point", "fix": 1}': (
            "Point",
            [1.0, 2.5, 3.0],
        ),
        '{"type": "Point", "coordinates": [-38.41299, 44.1]}': (
            "Point",
            [-38.41299, 44.1],
        ),
        '{"type":"Point","coordinates":[1.10000000000000009,-2.0]}': (
            "Point",
            [1.1, -2.0],
        ),
        '{"type": "Point", "coordinates": [01.5, 2.5]}': (None, None),
        '{"type": "Point", "coordinates": [1.5, 2.5]}]': (None, None),
        '{"coordinates": ["a"], "type": "Point"}': ("Point", None),
        '{"type": "Point", "coordinates": [1, null]}': ("Point", None),
        '{"coordinates": [1, 2], "coordinates": "x", "type": 1.50}': ("1.50", None),
        '{"coordinates": "[1, 2]"}': (None, None),
        '{"type": "Point"} x': (None, None),
        '{"type": "Point"}, {}': (None, None),
        "[1, 2]": (None, None),
        "": (None, None),
        None: None,
    }
    assert evaluate(spark, parse_point("text"), expected) == list(expected.values())
