"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substr

from tierflow.errors import MissingArgumentError
from tierflow.functions.basics import column, sql_literal
from tierflow.runtime.files import OwnedDirectory
from tierflow.runtime.frames import observe_metrics
from tierflow.runtime.session import overridden, get_compression_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A task that writes to at most this many partition directories can skip sorting its rows.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_DIRECTORY_BY_DF: WeakKeyDictionary[DataFrame, OwnedDirectory] = WeakKeyDictionary()
_SCOPE: ContextVar[list[OwnedDirectory]] = ContextVar("scratch_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise MissingArgumentError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierflow_"))
    return sc.getCheckpointDir()


class Workspace:
    """A temporary location for directories and catalog tables, deleted on application exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._directory = OwnedDirectory(spark, shared_folder(spark), "tierflow")
        self._directory.remove_at_exit()
        self._has_namespace = False

    def folder(self, name: str) -> str:
        """Return the path for a directory in the workspace."""
        return f"{self._directory.path}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name for a catalog table stored in the workspace."""
        if not self._has_namespace:
            location = sql_literal(f"{self._directory.qualified()}/tables")
            self._spark.sql(
                f"CREATE NAMESPACE {self._directory.name} LOCATION {location}"
            )
            atexit.register(self._drop_namespace)
            self._has_namespace = True
        return f"{self._directory.name}.{name}"

    def _drop_namespace(self) -> None:
        # The session may already be stopped.
        with suppress(PySparkException, Py4JError, ConnectionError):
            self._spark.sql(f"DROP NAMESPACE IF EXISTS {self._directory.name} CASCADE")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space, and return a scan of the files.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it really is small. The files are
    kept until `release` is called, the enclosing `scratch_scope` ends, or the application exits.
    """
    spark = rows.sparkSession
    directory = OwnedDirectory(spark, shared_folder(spark), "tierflow")
    directory.remove_at_exit()
    _SCOPE.get([]).append(directory)
    rows.write.parquet(f"{directory.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{directory.path}/rows")
    _DIRECTORY_BY_DF[materialized_df] = directory
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame, computing a `rows` count and `metrics` in the same pass."""
    observed_df, observation = observe_metrics(rows, metrics)
    return materialize(observed_df), observation.get


def materialize_partitioned(rows: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame partitioned by string column `key`, to enable partition pruning."""
    spark = rows.sparkSession
    directory = OwnedDirectory(spark, shared_folder(spark), "tierflow")
    directory.remove_at_exit()
    _SCOPE.get([]).append(directory)
    # Without a prefix, empty strings and nulls would be written to the same partition.
    prefixed_df = rows.withColumn(key, concat(lit("_"), column(key)))
    with overridden(
        spark, CONCURRENT_WRITER_SETTINGS | get_compression_settings(spark)
    ):
        prefixed_df.write.partitionBy(key).parquet(f"{directory.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{directory.path}/rows")
    materialized_df = materialized_df.withColumn(key, substr(column(key), lit(2)))
    _DIRECTORY_BY_DF[materialized_df] = directory
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that will not be read again."""
    for df in materialized_dfs:
        _DIRECTORY_BY_DF.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything this thread materialized inside the `with` block.

    Use this around a step that writes its own output, such as a streaming micro-batch.
    """
    directories: list[OwnedDirectory] = []
    token = _SCOPE.set(directories)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for directory in directories:
            directory.remove()
