"""Distinct record and address counts, estimated from HyperLogLog sketches per load and partition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from tierflow.functions.basics import zero_if_null, total
from tierflow.functions.keys import is_valid_key
from tierflow.runtime.session import configure
from tierflow.spec import INGEST_DATE, RECORD_ID, TRAFFIC_SPEC
from tierflow.storage.digests import BY_MONTH_OF_LANDING, LANDED_IN, update_digest
from tierflow.storage.layout import Layout
from tierflow.storage.stores import Store, open_store

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14
ROLLUP_LEVELS = {
    "month": (TRAFFIC_SPEC.year, TRAFFIC_SPEC.month),
    "year": (TRAFFIC_SPEC.year,),
    "all": (),
}
SKETCH_SCHEMA = (
    "ingest_date timestamp, crash_year int, crash_month int, stored_rows bigint, "
    f"ids binary, addresses binary, {LANDED_IN} int"
)


def open_sketches(spark: SparkSession, target: str) -> Store:
    """Open the sketch store at the given table name or path, which may not exist yet."""
    return open_store(
        configure(spark), target, Layout(BY_MONTH_OF_LANDING), SKETCH_SCHEMA
    )


def sketch_new_loads(landed: DataFrame, sketch_store: Store) -> None:
    """Build and store sketches for new or changed loads."""
    update_digest(
        landed, sketch_store, _sketch_loads, compare_by=ROLLUP_LEVELS["month"]
    )


def _sketch_loads(landed: DataFrame) -> DataFrame:
    has_address = col("street_name").isNotNull() & col("street_no").isNotNull()
    id_hash = when(is_valid_key(RECORD_ID), xxhash64(RECORD_ID))
    address_hash = when(has_address, xxhash64("street_name", "street_no"))
    group_cols = (LANDED_IN, INGEST_DATE, *ROLLUP_LEVELS["month"])
    return (
        landed.select(
            *group_cols, id_hash.alias("record"), address_hash.alias("address")
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("stored_rows"),
            hll_sketch_agg("record", REGISTER_BITS).alias("ids"),
            hll_sketch_agg("address", REGISTER_BITS).alias("addresses"),
        )
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IDs and addresses per month, year and overall, with exact row counts."""

    def roll_up(level: str) -> DataFrame:
        keys = ROLLUP_LEVELS[level]
        estimates = (
            zero_if_null(hll_sketch_estimate(hll_union_agg(name))).alias(
                f"distinct_{name}"
            )
            for name in ("ids", "addresses")
        )
        totals = sketches.groupBy(*keys).agg(
            total("stored_rows").alias("stored_rows"), *estimates
        )
        return totals.select(lit(level).alias("level"), "*")

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(roll_up, ROLLUP_LEVELS),
    )
