"""Tests that each deterministic built-in query matches its equivalent DuckDB SQL."""

from __future__ import annotations

import inspect

import pytest

from tests.comparing import assert_matches_sql
from tierflow.equivalent_sql import equivalent_sql
from tierflow.geo import queries as geo
from tierflow.maintenance import queries as maintenance
from tierflow.models import queries as models
from tierflow.plans import queries as jobs
from tierflow.plans import step_queries as steps
from tierflow.quality import queries as quality
from tierflow.records import queries as records
from tierflow.reports import queries as reports
from tierflow.streaming import queries as streaming


def find_queries_with_sql(*modules) -> list:
    return [
        query
        for module in modules
        for _, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and equivalent_sql(query)
    ]


@pytest.mark.parametrize(
    "query",
    find_queries_with_sql(
        reports, quality, geo, models, steps, jobs, records, maintenance, streaming
    ),
)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), equivalent_sql(query), awkward_dir)


@pytest.mark.parametrize(
    "query",
    [
        jobs.daily_summary,
        jobs.curate_silver,
        jobs.present_gold,
        *find_queries_with_sql(reports, geo),
    ],
)
def test_query_matches_sql_on_recorded_data(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)
