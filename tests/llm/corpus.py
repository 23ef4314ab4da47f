"""Small test corpora and helpers. All texts in this module are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tierflow.runtime.frames import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row row_key key hash line block bits twice size kept score spans host failed rule verdict "
    "root node digest signature keep_id group_size n_words n_lines dropped ids stream shard turn "
    "string gram accepted part start label template"
).split()
LONG_TEXT = "\n".join(" ".join(f"wörd{n}x{i}" for i in range(12)) for n in range(5_000))
EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\v\f", "a"),
    (903, "ÉCOLE École\u00a0école 𝔘nicode \x00 nul\x1cseparator İI", "é"),
    (904, "the same row twice over with more than ten words in it", "b"),
    (904, "the same row twice over with more than ten words in it", "b"),
    (None, "a row that has no id at all and more than ten words", "b"),
    (None, None, None),
    (905, LONG_TEXT, "b"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) or (id, text, source) rows."""
    return create_small_df(
        spark, [(*row, "a")[:3] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def write_table(output_dir: Path, table: str, rows: Sequence[Sequence]) -> str:
    """Write rows as the `documents` or `pages` table, adding all `CONFLICTING_COLUMNS`."""
    column_names = (
        ("doc_id", "text", "source")
        if table == "documents"
        else ("page_id", "url", "html")
    )
    rows = [(*row, "a")[:3] for row in rows]
    columns = {
        name: pa.array([row[i] for row in rows], pa.string() if i else pa.int64())
        for i, name in enumerate(column_names)
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    pq.write_table(
        pa.table(columns | extra_columns),
        output_dir / f"{table}.parquet",
        row_group_size=50,
    )
    return str(output_dir)


def read_sample_rows(data_root: Path, table: str = "documents") -> list[tuple]:
    """Read a table from the smallest archive (sf0.001) in the row format `write_table` expects."""
    column_names = (
        ["doc_id", "text", "source"]
        if table == "documents"
        else ["page_id", "url", "html"]
    )
    rows = pq.read_table(
        data_root / "sf0.001" / f"{table}.parquet", columns=column_names
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_unique_words(seed: int, num_words: int) -> list[str]:
    """Generate random words that never overlap with those of another seed."""
    rng = random.Random(seed)
    return [f"s{seed}w{rng.randrange(10**9)}" for _ in range(num_words)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
