"""Parse JSON records with varying fields into a DataFrame of string columns."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    inline,
    json_object_keys,
    lit,
    size,
    when,
)

from tierflow.functions.basics import quoted
from tierflow.functions.json_text import extract_fields_as_text
from tierflow.runtime.frames import collect_bounded

# Prefix that the source feed adds to the names of its computed fields.
COMPUTED_PREFIX = ":@"
MAX_FIELDS = 10_000
MAX_RECORD_FIELDS = 1_000


def discover_fields(records: DataFrame) -> list[str]:
    """Return the sorted top-level field names in `record`, including always-null fields."""
    return sorted(_collect_field_names(records, json_object_keys("record")))


def parse_records(
    records: DataFrame, fields: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns followed by one string column per field of `record`.

    Fields keep their source names and are discovered if not provided. Missing fields become null,
    numbers and booleans keep their original text, and objects and arrays become JSON strings.
    """
    fields = discover_fields(records) if fields is None else fields
    if not fields:
        return records.select(*keep)
    return records.select(
        *keep, inline(array(extract_fields_as_text("record", fields)))
    )


def parse_and_split_oversized(
    records: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Apply `parse_records`, splitting off records with more than `MAX_RECORD_FIELDS` fields.

    Returns the parsed records and the oversized ones (None if there are none). Without the split,
    a single oversized record would fail its pull on every retry.
    """
    json_keys = json_object_keys("record")
    is_oversized = size(json_keys) > MAX_RECORD_FIELDS
    fields = _collect_field_names(
        records, when(is_oversized, lit([None])).otherwise(json_keys)
    )
    if None not in fields:
        return parse_records(records, sorted(fields), keep), None
    parsed_df = parse_records(
        records.filter(~is_oversized), sorted(fields - {None}), keep
    )
    return parsed_df, records.filter(is_oversized)


def _collect_field_names(records: DataFrame, json_keys: Column) -> set[str | None]:
    names_df = records.select(explode(json_keys)).distinct()
    return {name for (name,) in collect_bounded(names_df, "field names", MAX_FIELDS)}


def normalize_column_names(
    df: DataFrame, established: Iterable[str] = (), reserved: Collection[str] = ()
) -> DataFrame:
    """Rename columns to avoid conflicts with the existing columns in `established`.

    Strips the computed-field prefix and coalesces columns that then share a name. Spark column
    names are case-insensitive, so a name that differs from another only in case is suffixed with
    its CRC32 hash. Reserved and empty names are suffixed in the same way.
    """
    canonical_names = {name.lower(): name for name in (*established, *reserved)}
    sources_by_name = defaultdict(list)
    for position, raw_name in enumerate(df.columns):
        name = raw_name.removeprefix(COMPUTED_PREFIX)
        if (
            not name
            or name in reserved
            or canonical_names.setdefault(name.lower(), name) != name
        ):
            name = f"{name}_{zlib.crc32(name.encode()):08x}"
        sources_by_name[name].append(f"field_{position}")
    if list(sources_by_name) == df.columns:
        return df
    positional_df = df.toDF(
        *(f"field_{position}" for position in range(len(df.columns)))
    )
    return positional_df.selectExpr(
        *(
            f"coalesce({', '.join(cols)}) AS {quoted(name)}"
            for name, cols in sources_by_name.items()
        )
    )
