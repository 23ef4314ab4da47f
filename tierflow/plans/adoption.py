"""Adopt silver and gold tables created by another tool, keeping their table names.

The rows are copied into this library's layout while the original tables remain queryable. Only then
is each original renamed to `<name>_original` and replaced by a view of the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.errors import DuplicateKeyError, RunStateError, SchemaError, require
from tierflow.functions.keys import is_valid_key
from tierflow.operators.columns import require_columns
from tierflow.operators.drift import compare_schemas
from tierflow.plans.gold import ID, GoldTable, gold_shape
from tierflow.plans.refresh import RefreshReport, refresh
from tierflow.plans.silver import SILVER_KEYS
from tierflow.runtime.session import configure
from tierflow.spec import RUN_ID, TRAFFIC_SPEC, FeedSpec
from tierflow.storage.runs import RunTable
from tierflow.storage.stores import (
    TABLE,
    CatalogTable,
    get_companion_target,
    get_table_type,
)

ADOPTION_COMMIT_ID = "adoption"


def adopt(
    spark: SparkSession,
    bronze_path: str,
    silver_table: str,
    gold_table: str,
    run_id: str,
    spec: FeedSpec = TRAFFIC_SPEC,
) -> RefreshReport:
    """Adopt both catalog tables, regardless of partitioning, and refresh them under `run_id`.

    Assumes gold already includes every run in silver. Incompatible tables are rejected before any
    changes are made. The job is resumable: a rerun performs only the remaining steps.
    """
    require(bronze_path=bronze_path, silver_table=silver_table, gold_table=gold_table)
    require(run_id=run_id)
    silver = RunTable(configure(spark), silver_table, SILVER_KEYS, adopting=True)
    gold = GoldTable(spark, gold_table, spec, adopting=True)
    if not gold.find(ADOPTION_COMMIT_ID):
        if any(
            get_table_type(spark, name) != TABLE for name in (silver_table, gold_table)
        ):
            raise RunStateError(
                f"{silver_table} and {gold_table} must both be plain tables"
            )
        _copy(spark.table(silver_table), spark.table(gold_table), silver, gold)
    for store in (silver.store, gold.store):
        if get_table_type(spark, store.name) == TABLE:
            _back_up_original_table(spark, store.name)
        store.publish()
    return refresh(spark, bronze_path, silver_table, gold_table, run_id, spec)


def _copy(
    rows: DataFrame, gold_df: DataFrame, silver: RunTable, gold: GoldTable
) -> None:
    _validate_adoption(rows, gold_df, gold.spec)
    runs = silver.take_over(rows)
    gold.summarize_runs(rows, runs)
    for run_id in runs:
        gold.commit_nothing(run_id, applied_by=ADOPTION_COMMIT_ID)
    gold.merge(ADOPTION_COMMIT_ID, gold_df)


def _back_up_original_table(spark: SparkSession, name: str) -> None:
    definition = CatalogTable(spark, name).definition
    backup_name = get_companion_target(name, "original")
    spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
    if definition["type"] == "MANAGED" and definition.get("partition_columns"):
        # Spark's built-in catalog moves the files on rename but leaves partition locations stale.
        spark.sql(f"MSCK REPAIR TABLE {backup_name} SYNC PARTITIONS")


def _validate_adoption(rows: DataFrame, gold_df: DataFrame, spec: FeedSpec) -> None:
    expected_schema = StructType.fromDDL(gold_shape(spec).schema)
    require_columns(
        rows, (*SILVER_KEYS, *spec.group, *spec.calendar, *spec.sums.values())
    )
    require_columns(gold_df, expected_schema.names)
    for df in (rows, gold_df):
        if mismatched_cols := compare_schemas(df.schema, expected_schema).type_changed:
            raise SchemaError(
                f"A table to adopt has another type for {', '.join(mismatched_cols)}"
            )
    if not rows.filter(~is_valid_key(RUN_ID)).isEmpty():
        raise SchemaError("Silver has rows without a run id")
    if duplicate := gold_df.groupBy(ID).count().filter("count > 1").first():
        raise DuplicateKeyError(f"Gold has the id {duplicate[ID]} more than once")
