"""Helpers for building small test inputs, inspecting job output and simulating job failures."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from tierflow.functions.basics import quoted
from tierflow.runtime.frames import create_small_df
from tierflow.times import utc

COLUMN_TYPES = {
    "ingest_date": "timestamp",
    "pulled_at": "timestamp",
    "delivery_id": "bigint",
    "response_id": "bigint",
    "attempt": "int",
    "status": "int",
}


def day(day_of_month: int) -> datetime:
    """Return a UTC load or pull timestamp for the given day of April 2024."""
    return utc(datetime(2024, 4, day_of_month))


def record(
    key, on="2024-03-05", report="SCENE", crash="INJURY", fatal=0, hurt=1, **others
) -> dict:
    """Build a raw crash record whose month and day of week are derived from its date."""
    crash_date = date.fromisoformat(on)
    return {
        "crash_record_id": key,
        "crash_date": f"{on}T08:00:00.000",
        "crash_month": str(crash_date.month),
        "crash_day_of_week": str(crash_date.isoweekday() % 7 + 1),
        "report_type": report,
        "crash_type": crash,
        "injuries_fatal": None if fatal is None else str(fatal),
        "injuries_total": None if hurt is None else str(hurt),
        **others,
    }


# Tests that use these two batches compare the gold output with hand-computed values.
FIRST_BATCH = [
    record("a", hurt=2),
    record("b", fatal=1, hurt=3),
    record("c", "2023-12-31", None, "NO_INJURY", hurt=0),
    record("d", "2024-03-06", "DESK", "NO_INJURY", None, None),
]
SECOND_BATCH = [
    record("b", fatal=9, hurt=9, weather="RAIN"),
    record("e", weather="RAIN"),
    record("f", "2024-03-06", "DESK", "NO_INJURY", hurt=4, weather="FOG"),
    record("g", "2024-03-07", "DESK", weather=None),
]


def create_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts. Columns not listed in `COLUMN_TYPES` are strings."""
    columns = list(dict.fromkeys(name for row in rows for name in row))
    schema = ", ".join(
        f"{quoted(name)} {COLUMN_TYPES.get(name, 'string')}" for name in columns
    )
    return create_small_df(
        spark, [[row.get(name) for name in columns] for row in rows], schema
    )


def create_responses_df(
    spark: SparkSession, *bodies, pulled_at: datetime = day(1)
) -> DataFrame:
    """Create one HTTP 200 response per body, each for a separate page. Lists are JSON-encoded."""
    rows = [
        {
            "response_id": pulled_at.day * 100 + page_number,
            "pulled_at": pulled_at,
            "url": f"https://feed.invalid/?page={page_number}",
            "attempt": 1,
            "status": 200,
            "body": json.dumps(body) if isinstance(body, list) else body,
        }
        for page_number, body in enumerate(bodies, start=1)
    ]
    return create_df(spark, rows)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (default: all) as a multiset. A single column yields scalars."""
    selected_df = df.select(*map(quoted, columns or sorted(df.columns)))
    return Counter(
        row[0] if len(row) == 1 else tuple(row) for row in selected_df.collect()
    )


def list_data_files(location: str | Path) -> set[Path]:
    """List the Parquet files under `location`, excluding hidden paths that readers ignore."""
    root = Path(str(location).removeprefix("file:"))
    return {
        path
        for path in root.rglob("*.parquet")
        if not any(part.startswith(("_", ".")) for part in path.relative_to(root).parts)
    }


class SimulatedCrash(BaseException):
    """A simulated process crash. Extends `BaseException` to bypass `except Exception` cleanup."""


@contextmanager
def stopping_at(owner: type, method: str) -> Iterator[None]:
    """Patch `method` to raise `SimulatedCrash` and assert that the block raises it."""
    with patch.object(owner, method, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield
