"""Projections that add, convert, rename or reorder columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, to_date, to_json
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tierflow.errors import SchemaError
from tierflow.functions.basics import column, alias_columns, quoted
from tierflow.functions.parsing import parse_int, parse_number, parse_time
from tierflow.spec import INGEST_DATE, RUN_ID
from tierflow.times import utc


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `SchemaError` if any of the given columns is missing."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise SchemaError(f"Missing required column: {', '.join(missing_cols)}")


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any of the given columns that a sparse batch is missing, as null string columns."""
    existing_cols = set(df.columns)
    null_exprs = {
        name: lit(None).cast("string") for name in columns if name not in existing_cols
    }
    return df.withColumns(null_exprs) if null_exprs else df


def with_columns_no_pushdown(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns like `withColumns`, but block pushdown of later filters on them.

    Spark pushes a filter below a projection by inlining the expression at every reference. It can't
    do that past a generator, so the values are produced by a single-row `explode`.
    """
    values = explode(array(struct(*alias_columns(expressions))))
    field_exprs = {name: col("_values")[name] for name in expressions}
    return df.withColumn("_values", values).withColumns(field_exprs).drop("_values")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, filling missing ones with typed nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(field.name)
                if field.name in existing_cols
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            )
            for field in schema
        )
    )


def add_audit_columns(
    df: DataFrame, *, ingested_at: datetime | None = None, run_id: str | None = None
) -> DataFrame:
    """Add audit columns for the ingestion time and run ID, where provided."""
    if ingested_at is not None:
        df = df.withColumn(INGEST_DATE, lit(utc(ingested_at)))
    if run_id is not None:
        df = df.withColumn(RUN_ID, lit(run_id))
    return df


def stringify(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to string (JSON for nested types), keeping nulls and skipping absent columns."""
    requested_cols = set(columns)
    return df.withColumns(
        {f.name: _cast_to_string(f) for f in df.schema if f.name in requested_cols}
    )


def _cast_to_string(field: StructField) -> Column:
    if isinstance(field.dataType, (StructType, ArrayType, MapType)):
        return to_json(column(field.name))
    return column(field.name).cast("string")


def parse_numbers(
    df: DataFrame, int_cols: Iterable[str], double_cols: Iterable[str]
) -> DataFrame:
    """Parse the given string columns into integers and doubles."""
    return df.withColumns(
        {name: parse_int(name) for name in int_cols}
        | {name: parse_number(name) for name in double_cols}
    )


def parse_time_columns(df: DataFrame, timestamp_cols: Mapping[str, str]) -> DataFrame:
    """Parse each raw column into its mapped timestamp column, then replace it with its date."""
    parsed_df = df.withColumns(
        {ts_col: parse_time(raw_col) for raw_col, ts_col in timestamp_cols.items()}
    )
    return parsed_df.withColumns(
        {raw_col: to_date(ts_col) for raw_col, ts_col in timestamp_cols.items()}
    )


def move_columns_to_front(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    ordered_cols = [*columns, *(name for name in df.columns if name not in columns)]
    return df.selectExpr(*map(quoted, ordered_cols))
