"""Incremental exact deduplication of a corpus using an index of text digests.

The index is a Parquet directory, bucketed and sorted by digest. Each batch is reduced to its
distinct digests, repartitioned to match the buckets and sort-merge joined to the index; new digests
are appended. Neither the texts nor the index, which may be far larger than the batch, are shuffled.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, sha2, unhex

from tierflow.functions.basics import sql_literal
from tierflow.llm.rows import doc_id
from tierflow.llm.texts import ascii_lower, text_or_empty
from tierflow.operators.joins import lookup_join
from tierflow.runtime.files import Directory
from tierflow.runtime.scratch import Workspace, materialize
from tierflow.runtime.session import configure

LAYOUT_FILE = "_layout.json"
DIGESTS_PER_BUCKET = 4_000_000
MIN_BUCKETS = 16


def estimate_bucket_count(expected_docs: int) -> int:
    """Return a suitable bucket count for an index that will grow to `expected_docs` documents."""
    return max(MIN_BUCKETS, math.ceil(expected_docs / DIGESTS_PER_BUCKET))


class DigestIndex:
    """Persistent index mapping each text digest to the id of the retained document.

    `buckets` applies only when the index is created. It is stored in the index directory, so no
    metastore is needed. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = MIN_BUCKETS
    ) -> None:
        self._spark = configure(spark)
        index_dir = Directory(spark, path)
        if LAYOUT_FILE not in index_dir.names():
            index_dir.write_text(LAYOUT_FILE, json.dumps({"buckets": buckets}))
        self.buckets = int(json.loads(index_dir.read_text(LAYOUT_FILE))["buckets"])
        self._table = Workspace(spark).table("digests")
        spark.sql(
            f"CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION {sql_literal(index_dir.qualified())}"
        )

    def read(self) -> DataFrame:
        """Return one row of `digest` and `keep_id` per distinct text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index. Input digests must be unique."""
        return self._merged(digests, "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return `doc_id`, `keep_id`, `kept` and `text_sha256` for each row.

        Texts are compared after ASCII lowercasing, with null treated as an empty string. Among
        duplicates, the document with the largest id in the earliest batch is retained; null ids
        sort lowest. Identical rows get identical results. The operation is idempotent: replaying a
        batch, e.g. after a failure, inserts only missing digests and returns the same results.
        """
        digest = unhex(sha2(ascii_lower(text_or_empty()), 256)).alias("digest")
        doc_digests = materialize(docs.select(doc_id(), digest))
        distinct_digests = materialize(
            doc_digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        self.unknown(distinct_digests).write.insertInto(self._table)

        index_entries = self._merged(distinct_digests.select("digest"), "inner")
        return lookup_join(doc_digests, index_entries, ["digest"]).select(
            "doc_id",
            "keep_id",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def _merged(self, digests: DataFrame, how: str) -> DataFrame:
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.read().hint("merge"), "digest", how)


def with_group_sizes(dedup_results: DataFrame) -> DataFrame:
    """Add `group_size`, the row count per text digest, to the results of one or more batches."""
    dedup_results = materialize(dedup_results)
    group_sizes = dedup_results.groupBy("text_sha256").agg(
        count("*").alias("group_size")
    )
    duplicate_groups = group_sizes.filter(col("group_size") > 1)
    return lookup_join(dedup_results, duplicate_groups, ["text_sha256"]).fillna(
        {"group_size": 1}
    )
