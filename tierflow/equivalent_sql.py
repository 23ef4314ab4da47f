"""Equivalent DuckDB SQL for the built-in queries, used to verify their results independently.

Each query's SQL is in a file of the same name in its package's `sql` directory. It may reference
the views in `shared_views.sql` and expects each archive table to be registered under its own name.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make a SQL statement self-contained."""
    views_sql = (
        files(__package__).joinpath("shared_views.sql").read_text(encoding="utf-8")
    )
    return f"{views_sql}\nSELECT * FROM (\n{statement}\n)"


def equivalent_sql(query: Callable) -> str | None:
    """Return the SQL for a query function, or None if it has no fixed result (e.g. an estimate)."""
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package).joinpath("sql").joinpath(f"{query.__name__}.sql")
    return (
        with_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
