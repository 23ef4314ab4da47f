"""A current-state table, maintained by upserting the latest delivery for each record ID."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tierflow.errors import RunStateError
from tierflow.functions.keys import is_valid_key
from tierflow.operators.key_sets import KeySet, key_metrics
from tierflow.plans.bronze import bronze_layout, to_bronze_format
from tierflow.records.amendments import get_latest_deliveries
from tierflow.runtime.scratch import materialize_with_metrics, scratch_scope
from tierflow.runtime.session import configure
from tierflow.sources.pulls import BY_PULL, PULL, pull_name
from tierflow.spec import INGEST_DATE, RECORD_ID
from tierflow.storage.layout import Layout
from tierflow.storage.ledger import Ledger
from tierflow.storage.rewrite import finish_pending_rewrites, rewrite_without_keys
from tierflow.storage.stores import get_companion_target, open_store

ACTION, ID_BUCKET = "action", "id_bucket"
ID_BUCKETS = 4
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class CurrentRecords:
    """Current raw records, partitioned like bronze and then by ID bucket.

    Deliveries without a valid record ID go to a companion quarantine table. Each row stores its
    source `delivery_id` and an `action` (kept, updated or inserted) relative to the initial load.

    A pull rewrites only the affected ID buckets within each month, so use many `buckets` for a
    large table; the setting applies only when the table is created. The table holds the only copy
    of its rows, so they are staged before being overwritten.
    """

    def __init__(
        self, spark: SparkSession, target: str, buckets: int = ID_BUCKETS
    ) -> None:
        layout = Layout({**bronze_layout().partition_by, ID_BUCKET: "int"})
        self.store = open_store(configure(spark), target, layout)
        self.quarantine = open_store(
            spark, get_companion_target(target, "quarantine"), BY_PULL
        )
        self._buckets = (Ledger(self.store, "layout").last_details() or {}).get(
            "buckets", buckets
        )

    def start_from(self, bronze_df: DataFrame) -> None:
        """Initialize a new table with the bronze rows as is. Repeated calls are no-ops."""
        ledger = Ledger(self.store, "start")
        if ledger.done():
            return
        if not ledger.steps() and self.store.read_if_exists() is not None:
            raise RunStateError(
                f"{self.store.target} has started from deliveries alone"
            )
        lineage_columns = {"delivery_id": lit(None).cast("bigint"), ACTION: lit(KEPT)}
        initial_df = self._create_for(
            self._bucketed(bronze_df).withColumns(lineage_columns)
        )
        step = ledger.begin("bronze")
        self.store.replace([], initial_df)
        ledger.finish(step)

    @scratch_scope()
    def apply_pull(self, deliveries_df: DataFrame, pulled_at: datetime) -> None:
        """Upsert each record's latest delivery, replacing all its stored rows if it is newer.

        Pulls can therefore be applied out of order or replayed. Only a record's old and new
        partitions are rewritten. The deliveries are often a filter over many pulls, so they are
        materialized to scan the source only once.
        """
        finish_pending_rewrites(self.store)
        deliveries_df, delivery_metrics = materialize_with_metrics(
            deliveries_df, **key_metrics(RECORD_ID)
        )
        pull_id = pull_name(pulled_at)
        invalid_key_df = deliveries_df.filter(~is_valid_key(RECORD_ID)).withColumn(
            PULL, lit(pull_id)
        )
        self.quarantine.replace([(pull_id,)], invalid_key_df, shuffle=False)

        stored_df = self.store.read_if_exists()
        incoming_df = self._bucketed(
            to_bronze_format(get_latest_deliveries(deliveries_df))
        )
        incoming_df = incoming_df.withColumnRenamed("pulled_at", INGEST_DATE)
        if stored_df is None:
            self.store.append(
                self._create_for(incoming_df.withColumn(ACTION, lit(INSERTED)))
            )
            return

        version = when(
            col("delivery_id").isNotNull(), struct(INGEST_DATE, "delivery_id")
        )
        stored_state_df = (
            KeySet(deliveries_df, RECORD_ID, stored_df, delivery_metrics)
            .matching(stored_df)
            .groupBy(RECORD_ID)
            .agg(
                F.max(version).alias("_edition"),
                count("*").alias("_copies"),
                bool_or(col(ACTION) != INSERTED).alias("_from_start"),
                collect_set(self._partition()).alias("_leaves"),
            )
        )
        stored_version = col("_edition")
        # A write interrupted between two partitions leaves a stale duplicate of the record.
        has_stale_duplicate = (version == stored_version) & (col("_copies") > 1)
        upserts_df, upsert_metrics = materialize_with_metrics(
            incoming_df.join(stored_state_df, RECORD_ID, "left")
            .filter(
                stored_version.isNull()
                | (version > stored_version)
                | has_stale_duplicate
            )
            .withColumn(ACTION, when(col("_from_start"), UPDATED).otherwise(INSERTED))
            .drop("_edition", "_copies", "_from_start"),
            **key_metrics(RECORD_ID),
        )
        if upsert_metrics["rows"]:
            self._swap_in(stored_df, upserts_df, upsert_metrics)

    def _swap_in(
        self,
        stored_df: DataFrame,
        upserts_df: DataFrame,
        upsert_metrics: dict[str, int],
    ) -> None:
        """Rewrite the upserted rows' target partitions and their previous ones (`_leaves`)."""
        layout = self.store.layout
        target_partition = self._partition()
        row_partitions = coalesce(
            array_append("_leaves", target_partition), array(target_partition)
        )
        affected_partitions = layout.partitions_of(
            upserts_df.select(inline(row_partitions))
        )
        replaced_keys = KeySet(
            upserts_df,
            RECORD_ID,
            stored_df.filter(layout.within(affected_partitions)),
            upsert_metrics,
        )
        rewrite_without_keys(
            self.store,
            affected_partitions,
            stored_df,
            replaced_keys,
            upserts_df.drop("_leaves"),
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        bucket = pmod(xxhash64(RECORD_ID), lit(self._buckets))
        return df.withColumn(ID_BUCKET, bucket.cast("int"))

    def _create_for(self, df: DataFrame) -> DataFrame:
        """Prepare the table for its first write and persist its bucket count."""
        df = self.store.prepare(df)
        ledger = Ledger(self.store, "layout")
        if not ledger.done():
            ledger.note("created", buckets=self._buckets)
        return df

    def _partition(self) -> Column:
        return struct(*self.store.layout.partition_by)
