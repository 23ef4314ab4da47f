"""Compare Spark results with DuckDB reference queries over the same archive."""

from __future__ import annotations

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the archive."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that schema and rows match the query's, in any row order and within float tolerance."""
    with connect(data_dir) as connection:
        relation = connection.sql(query)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in relation.types
        ]
        assert result_df.dtypes == list(zip(relation.columns, expected_types))
        expected = _sorted_rows(relation.to_arrow_table())
    actual = _sorted_rows(result_df.toArrow())
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(
        *(_normalize_column_values(name, table[name]) for name in table.column_names)
    )
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _normalize_column_values(name: str, values: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.timestamp("us"))
    return (
        [*map(_normalize_json, values.to_pylist())]
        if name == "location"
        else values.to_pylist()
    )


def _normalize_json(text: str | None) -> str | None:
    """Normalize JSON whitespace, key order and number format. Invalid JSON is returned as is."""
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _sort_key(value: object) -> tuple:
    return value is None, float(f"{value:.9g}") if isinstance(value, float) else value


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right
