"""Tests for invariants shared by all queries, regardless of operator."""

from __future__ import annotations

import inspect

import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpus import write_table
from tierflow.equivalent_sql import equivalent_sql
from tierflow.llm import queries

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)] * 2], ids=["no rows", "only nulls"]
)
@pytest.mark.parametrize("query", QUERIES)
def test_preserves_row_count_for_empty_or_all_null_input(spark, tmp_path, query, rows):
    write_table(tmp_path, "pages", rows)
    assert len(query(spark, write_table(tmp_path, "documents", rows)).collect()) == len(
        rows
    )


@pytest.mark.parametrize("query", list(filter(equivalent_sql, QUERIES)))
def test_query_matches_equivalent_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)
