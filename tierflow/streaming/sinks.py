"""Idempotent micro-batch writes that are safe to retry."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierflow.errors import RunStateError
from tierflow.storage.layout import Layout
from tierflow.storage.ledger import Ledger
from tierflow.storage.stores import Store, open_store
from tierflow.storage.tracked import TableSpec, TrackedTable

BATCH_NO = "batch_no"
# During a micro-batch, Spark sets this local property to the query id stored in the checkpoint.
QUERY_ID_KEY = "sql.streaming.queryId"


@contextmanager
def claimed(store: Store, stream_name: str) -> Iterator[None]:
    """Write a batch only if no stream with another checkpoint has used that name in the store.

    A new checkpoint numbers its batches from 0 again, and they would pass for ones that are done.
    """
    ledger = Ledger(store, "streams")
    query_id = store.spark.sparkContext.getLocalProperty(QUERY_ID_KEY)
    existing_claim = ledger.find(stream_name)
    if existing_claim and ledger.details(existing_claim)["query_id"] != query_id:
        raise RunStateError(
            f"{store.name} has batches of {stream_name} from another checkpoint; "
            "resume from that one, or choose a new name or target"
        )
    try:
        yield
    finally:
        if not existing_claim and store.location():
            ledger.note(stream_name, query_id=query_id)


def make_batch_name(stream_name: str, batch_id: int) -> str:
    """Return a batch's run or commit id. A stream with a new checkpoint needs a new name."""
    return f"{stream_name}-{batch_id}"


def open_batch_log(
    spark: SparkSession, target: str, schema: str | None = None
) -> Store:
    """Open a store partitioned by batch id. A stream with a new checkpoint needs a new store."""
    stored_schema = None if schema is None else f"{schema}, {BATCH_NO} int"
    return open_store(spark, target, Layout({BATCH_NO: "int"}), stored_schema)


def write_batch(batch_df: DataFrame, batch_log: Store, batch_id: int) -> None:
    """Overwrite the batch's partition, replacing any rows from a previous attempt."""
    with claimed(batch_log, "stream"):
        batch_log.replace(
            [(batch_id,)], batch_df.withColumn(BATCH_NO, lit(batch_id)), shuffle=False
        )


def merge_batch(
    updates_df: DataFrame,
    target: str,
    table_spec: TableSpec,
    stream_name: str,
    batch_id: int,
) -> None:
    """Upsert the updated rows of a streaming aggregation into the target table."""
    table = TrackedTable(updates_df.sparkSession, target, table_spec)
    with claimed(table.store, stream_name):
        table.recover()
        if table.find(commit_id := make_batch_name(stream_name, batch_id)):
            # The batch is already committed, but Spark saves state only if the rows are computed.
            updates_df.write.format("noop").mode("overwrite").save()
        else:
            table.merge(commit_id, updates_df)
