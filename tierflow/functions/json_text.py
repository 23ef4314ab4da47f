"""Strict JSON parsing expressions.

`from_json` ignores trailing content after the first value. When reading values as strings, it loses
their original JSON types and round-trips numbers through a double. `_parse_strict_json`,
`_mark_strings` and `_quote_numbers` work around these limitations without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from tierflow.functions.basics import ColumnOrName, column, let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_VALUE_TYPES = ("string", "number", "boolean", "nested", "null")
RAW_POINT_SCHEMA = "struct<type: string, coordinates: string>"
# Prefix for numbers encoded as strings. U+FDD0 is a Unicode noncharacter reserved for internal use.
NUMBER_SENTINEL = "\ufdd0number\ufdd0"
# Fast precheck for number-like values that may not survive a round trip through a double. Safe
# values are 0, or have up to seven integer digits and up to eight decimals, the last one nonzero.
LOSSY_NUMBER_PRECHECK_PATTERN = (
    r'[:,\[](?<![^"\s]:)\s*+(?=[-\d])'
    r"(?!(?:0|-?[1-9]\d{0,6}+(?:\.\d{0,7}[1-9])?)(?![\d.eE]))"
)
# Captures the text before the next number that may not round-trip, then the number itself.
LOSSY_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?:-?[1-9]\d{0,17}+|0)(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
# The GeoJSON point format used by almost all feed records.
_DEGREES_PATTERN = r"-?[1-9]\d{0,2}\.\d{1,17}"
SIMPLE_POINT_PATTERN = rf'\A\{{"type": ?"Point", ?"coordinates": ?\[{_DEGREES_PATTERN}, ?{_DEGREES_PATTERN}\]\}}\z'


def extract_array_objects(json_col: ColumnOrName) -> Column:
    """Extract a JSON array's top-level objects as compact strings, preserving numbers verbatim.

    Non-object elements are skipped. Returns null unless the input is exactly one complete array.
    """
    json_text = column(json_col)
    elements = _parse_strict_json(
        json_text, "array<string>", '["%s"]', lambda sentinel: get(sentinel, 0)
    )
    # A string starting with a brace looks like an object. Only pages that may have one are reparsed.
    is_ambiguous = json_text.contains('"{') | json_text.contains('"\\u007')
    marked_elements = from_json(
        _mark_strings(json_text), "array<string>", STRICT_JSON_OPTIONS
    )
    verified_objects = zip_with(
        elements,
        marked_elements,
        lambda item, marked: when(marked.startswith("{"), item),
    )
    items = when(is_ambiguous, verified_objects).otherwise(elements)
    return transform(
        F.filter(items, lambda item: item.startswith("{")), _unquote_numbers
    )


def extract_fields_as_text(
    json_col: ColumnOrName, field_names: Sequence[str]
) -> Column:
    """Extract fields of a JSON object into a struct of strings, preserving numbers verbatim."""
    schema = StructType([StructField(name, StringType()) for name in field_names])
    # Field names may differ only in case, so access the fields by position.
    positional_schema = StructType(
        [StructField(str(i), StringType()) for i in range(len(field_names))]
    )

    def restore_fields(fields: Column) -> Column:
        return struct(
            *(
                _unquote_numbers(fields[str(i)]).alias(name)
                for i, name in enumerate(field_names)
            )
        )

    return let(
        from_json(_quote_numbers(column(json_col)), schema).cast(positional_schema),
        restore_fields,
    )


def infer_field_types(json_col: ColumnOrName) -> Column:
    """Return an array of (`field`, `kind`) structs for an object from `extract_array_objects`.

    `kind` is one of `JSON_VALUE_TYPES`. For duplicate keys, the last value is used.
    """
    values = from_json(
        _mark_strings(column(json_col)), "map<string,string>", STRICT_JSON_OPTIONS
    )
    return transform(
        let(values, _deduplicate_map_entries),
        lambda entry: struct(
            _unmark(entry["key"]).alias("field"), _kind(entry["value"]).alias("kind")
        ),
    )


def parse_point(json_col: ColumnOrName) -> Column:
    """Parse a GeoJSON point into a struct of `type` and `coordinates`.

    Null input returns null. Missing or malformed fields are null, and input that is not a single
    JSON object returns a struct of nulls. `coordinates` is null unless every element is numeric.
    For duplicate keys, the last value is used.
    """
    location = column(json_col)

    def validate_point(point: Column) -> Column:
        marked = from_json(_mark_strings(location), "` coordinates` string")[
            " coordinates"
        ]
        coordinates = from_json(
            _unquote_numbers(point["coordinates"]), "array<double>", STRICT_JSON_OPTIONS
        )
        is_numeric_array = marked.startswith("[") & forall(
            coordinates, lambda x: x.isNotNull()
        )
        return struct(
            _unquote_numbers(point["type"]).alias("type"),
            when(is_numeric_array, coordinates).alias("coordinates"),
        )

    point = _parse_strict_json(
        location, RAW_POINT_SCHEMA, '{"type":"%s"}', lambda sentinel: sentinel["type"]
    )
    fast_path = when(
        location.rlike(SIMPLE_POINT_PATTERN), _parse_simple_point(location)
    )
    return fast_path.when(location.isNotNull(), let(point, validate_point))


def _parse_simple_point(location: Column) -> Column:
    """Parse a `SIMPLE_POINT_PATTERN` match by substring, which is much faster than `from_json`."""
    coordinates_text = substring_index(substring_index(location, "[", -1), "]", 1)
    coordinates = (
        substring_index(coordinates_text, ",", side).cast("double") for side in (1, -1)
    )
    return struct(lit("Point").alias("type"), array(*coordinates).alias("coordinates"))


def _parse_strict_json(
    json_text: Column,
    data_type: str,
    sentinel_template: str,
    extract_digest: Callable[[Column], Column],
) -> Column:
    """Apply `_quote_numbers` and parse as `data_type`; null unless the input is one JSON value.

    The input is parsed as the first element of a two-element array. The second is a sentinel of the
    same type containing a hash of the input. Truncated input or trailing content displaces the
    sentinel, so the hash check fails.
    """
    digest = xxhash64(json_text).cast("string")
    prefix, suffix = sentinel_template.split("%s")
    sentinel = concat(lit(prefix), digest, lit(suffix))
    wrapped_json = concat(
        lit("["), _quote_numbers(json_text), lit(","), sentinel, lit("]")
    )
    return let(
        from_json(wrapped_json, f"array<{data_type}>", STRICT_JSON_OPTIONS),
        lambda pair: when(extract_digest(get(pair, 1)) == digest, get(pair, 0)),
    )


def _quote_numbers(json_text: Column) -> Column:
    """Encode numbers that the parser might alter as strings prefixed with `NUMBER_SENTINEL`."""
    quoted = regexp_replace(json_text, LOSSY_NUMBER_PATTERN, f'$1"{NUMBER_SENTINEL}$2"')
    return when(json_text.rlike(LOSSY_NUMBER_PRECHECK_PATTERN), quoted).otherwise(
        json_text
    )


def _unquote_numbers(value: Column) -> Column:
    """Reverse `_quote_numbers` on a number or nested JSON value that was parsed as a string."""
    restored = regexp_replace(
        value, rf'"{NUMBER_SENTINEL}([^"]*+)"|\A{NUMBER_SENTINEL}', "$1"
    )
    return when(value.contains(NUMBER_SENTINEL), restored).otherwise(value)


def _mark_strings(json_text: Column) -> Column:
    """Add a space after each quote so only parsed strings start with one. The JSON stays valid."""
    return replace(json_text, lit('"'), lit('" '))


def _unmark(marked: Column) -> Column:
    return replace(substr(marked, lit(2)), lit('" '), lit('"'))


def _kind(marked: Column) -> Column:
    return (
        when(marked.startswith(" "), "string")
        .when(marked.isNull(), "null")
        .when(marked.startswith("{") | marked.startswith("["), "nested")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _deduplicate_map_entries(values: Column) -> Column:
    """Return the last entry for each map key, since `from_json` preserves duplicate keys."""
    keys = map_keys(values)
    entries = map_entries(values)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )
