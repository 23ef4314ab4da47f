"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, transform

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names from the feed may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | None) -> str:
    """Format a value as a SQL literal, for statements that cannot be parameterized."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select`, `groupBy` or `agg`."""
    return [expression.alias(name) for name, expression in expressions.items()]


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as an exact top-level column name."""
    return col(quoted(value)) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` only once even if `body` reuses it."""
    return transform(array(value), lambda x: body(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return _tree_reduce(list(conditions) or [lit(False)], operator.or_)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return _tree_reduce(list(conditions) or [lit(True)], operator.and_)


def _tree_reduce(
    terms: list[Column], combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce terms as a balanced tree, since chaining thousands of them overflows the stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(
        _tree_reduce(terms[:middle], combine), _tree_reduce(terms[middle:], combine)
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column(value), lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(column(value)))
