"""A common storage interface for Parquet directories and catalog tables.

Both implementations resolve columns by name, evolve the schema when new columns arrive, and reject
type changes. Rows are replaced only through Spark's partition operations; neither implementation
deletes paths directly. Each assumes a single writer at a time.
"""

from __future__ import annotations

import json
import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import cached_property
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, struct, to_json
from pyspark.sql.types import DataType, StructField, StructType

from tierflow.errors import SchemaError, require
from tierflow.functions.basics import column, quoted, sql_literal
from tierflow.operators.columns import conform_to_schema, require_columns
from tierflow.operators.drift import get_column_types, compare_schemas
from tierflow.runtime.files import Directory
from tierflow.runtime.frames import create_empty_df, observe_metrics
from tierflow.runtime.session import overridden, get_compression_settings
from tierflow.storage.layout import Layout, Partition

OVERWRITE_MODE = "partitionOverwriteMode"
JOB_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
TABLE, VIEW = "TABLE", "VIEW"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Selects and orders the table columns that a view exposes.
ViewColumnSelector = Callable[[list[str]], Iterable[str]]


class Store(ABC):
    """Base class for table storage. A missing store reads as empty if `schema` is declared."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        layout: Layout = Layout(),
        schema: StructType | str | None = None,
    ) -> None:
        self.spark = spark
        self.target = target
        # The public name that consumers query.
        self.name = target
        self.layout = layout
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @abstractmethod
    def read_if_exists(self) -> DataFrame | None:
        """Return the stored rows, or None if nothing was ever written. Raise on unreadable data."""

    @abstractmethod
    def location(self) -> str | None:
        """Return the data directory, or None for a table that doesn't exist."""

    @abstractmethod
    def prepare(self, rows: DataFrame) -> DataFrame:
        """Prepare the store for the incoming schema and return `rows` conformed to the store."""

    @abstractmethod
    def clear(self, partitions: Collection[Partition]) -> None:
        """Remove all rows from the given partitions."""

    @abstractmethod
    def takes_files(self) -> bool:
        """Return whether externally written Parquet files can be moved into a cleared partition."""

    @abstractmethod
    def move_in(self, staging_dir: Directory) -> None:
        """Move in files from a directory with the same layout. Safe to retry if interrupted."""

    @abstractmethod
    def _save(self, rows: DataFrame, overwrite: bool) -> None:
        """Append prepared rows, or overwrite the partitions they belong to."""

    def read(self) -> DataFrame:
        """Return the stored rows."""
        df = self.read_if_exists()
        if df is not None:
            return df
        if self.schema is None:
            raise FileNotFoundError(f"Nothing is stored in {self.target}")
        return create_empty_df(self.spark, self.schema)

    def read_as(self, schema: StructType | str) -> DataFrame:
        """Return any stored rows conformed to `schema`, filling missing columns with nulls."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        df = self.read_if_exists()
        return (
            create_empty_df(self.spark, read_schema)
            if df is None
            else conform_to_schema(df, read_schema)
        )

    def append(self, rows: DataFrame, *, shuffle: bool = True) -> int:
        """Append rows as new files and return the count. `shuffle=False` skips repartitioning."""
        return self._write(rows, False, shuffle, {})["rows"]

    def append_measured(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append rows and return the row count (under "rows") and the value of each metric."""
        return self._write(rows, False, True, metrics)

    def replace(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        *,
        shuffle: bool = True,
        metrics: Mapping[str, Column] | None = None,
    ) -> dict[str, Any]:
        """Overwrite the given partitions with `rows`. Every row must belong to one of them.

        The input may be read from the partitions being overwritten. Returns the number of rows
        written (under "rows") and the value of each aggregate in `metrics`.
        """
        partition_cols = list(self.layout.partition_by)
        partitions_metric = to_json(collect_set(struct(*partition_cols)))
        stats = self._write(
            rows, True, shuffle, {**(metrics or {}), "filled": partitions_metric}
        )
        written_partitions = {
            tuple(map(values.get, partition_cols))
            for values in json.loads(stats.pop("filled"))
        }
        if stale_partitions := set(partitions) - written_partitions:
            self.clear(stale_partitions)
        return stats

    def _write(
        self,
        rows: DataFrame,
        overwrite: bool,
        shuffle: bool,
        metrics: Mapping[str, Column],
    ) -> dict[str, Any]:
        require_columns(rows, self.layout.keys)
        rows = self.prepare(rows)
        rows, observation = observe_metrics(
            self.layout.distribute(rows) if shuffle else rows, metrics
        )
        if self.layout.keys:
            rows = rows.sortWithinPartitions(*self.layout.keys)
        # Hadoop commits every task file it finds under a job's attempt ID. Spark leaves the ID at
        # 0, so without a random one an append would also commit files left by a killed job.
        conf = {
            JOB_ATTEMPT_ID_KEY: str(1 + secrets.randbits(30)),
            **get_compression_settings(rows.sparkSession),
        }
        if shuffle:
            conf |= self.layout.shuffle_settings
        with overridden(rows.sparkSession, conf):
            self._save(rows, overwrite)
        return observation.get

    def _partition_clause(self, partition: Partition) -> str:
        values = zip(self.layout.partition_by, map(sql_literal, partition), strict=True)
        return f"PARTITION ({', '.join(f'{name} = {value}' for name, value in values)})"

    def _refuse_changed_types(
        self, incoming_schema: StructType, stored_schema: StructType
    ) -> None:
        if changed_cols := compare_schemas(incoming_schema, stored_schema).type_changed:
            raise SchemaError(
                f"{self.target} stores another type for {', '.join(changed_cols)}"
            )


class ParquetStore(Store):
    """A Parquet directory, read with schema merging because its files may differ in columns."""

    _file_schema: StructType | None = None

    def location(self) -> str:
        return self.target

    def read_if_exists(self) -> DataFrame | None:
        df = self._scan()
        return None if df is None else self._zoned(df)

    @property
    def file_schema(self) -> StructType | None:
        """The physical file schema, or None if the store hasn't been read since the last write."""
        return self._file_schema

    def read_known(self, file_schema: StructType) -> DataFrame:
        """Read with a known `file_schema`, so no files are opened for schema inference."""
        return self._zoned(self.spark.read.schema(file_schema).parquet(self.target))

    def _zoned(self, rows: DataFrame) -> DataFrame:
        self._file_schema = rows.schema
        return _cast_columns(rows, _get_timestamp_ntz_columns(rows.schema), "timestamp")

    def _scan(self) -> DataFrame | None:
        if not self._visible_names():
            return None
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(self.target)
        try:
            df = self.spark.read.option("mergeSchema", True).parquet(self.target)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        # Spark infers partition types from directory names and would read run "007" as 7.
        partition_types = self.layout.partition_by if self._follows_layout() else {}
        if all(partition_types.get(name, dtype) == dtype for name, dtype in df.dtypes):
            return df
        fields = [
            (
                StructField(f.name, DataType.fromDDL(partition_types[f.name]))
                if f.name in partition_types
                else f
            )
            for f in df.schema
        ]
        return self.spark.read.schema(StructType(fields)).parquet(self.target)

    def prepare(self, rows: DataFrame) -> DataFrame:
        self._check_partitioning()
        if self._file_schema is None:
            self.read_if_exists()
        if self._file_schema is not None:
            rows = _cast_columns(
                rows, _get_timestamp_ntz_columns(self._file_schema), "timestamp_ntz"
            )
            self._refuse_changed_types(rows.schema, self._file_schema)
        return rows

    def _check_partitioning(self) -> None:
        """Validate the partition layout, since files outside it would survive an overwrite."""
        if not self._follows_layout():
            partition_cols = list(self.layout.partition_by)
            raise SchemaError(f"{self.target} must be partitioned by {partition_cols}")

    def _follows_layout(self) -> bool:
        partition_cols = list(self.layout.partition_by)
        return not partition_cols or all(
            name.startswith(f"{partition_cols[0]}=") for name in self._visible_names()
        )

    def _visible_names(self) -> list[str]:
        names = Directory(self.spark, self.target).names()
        return [name for name in names if not name.startswith(("_", "."))]

    def _save(self, rows: DataFrame, overwrite: bool) -> None:
        writer = rows.write.partitionBy(*self.layout.partition_by).option(
            OVERWRITE_MODE, "dynamic"
        )
        writer.mode("overwrite" if overwrite else "append").parquet(self.target)
        self._file_schema = None

    def clear(self, partitions: Collection[Partition]) -> None:
        existing_df = self._scan()
        if (
            existing_df is None
            or existing_df.filter(self.layout.within(partitions)).isEmpty()
        ):
            return
        self._check_partitioning()
        # Declare the partition columns as strings: Spark can't address a null integer partition.
        view = f"folder_{uuid4().hex}"
        partition_fields = (f"{key} string" for key in self.layout.partition_by)
        reader = self.spark.read.schema(f"no_values int, {', '.join(partition_fields)}")
        reader.option(OVERWRITE_MODE, "static").parquet(self.target).createTempView(
            view
        )
        try:
            for clause in map(self._partition_clause, partitions):
                self.spark.sql(
                    f"INSERT OVERWRITE {view} {clause} SELECT NULL WHERE false"
                )
        finally:
            self.spark.catalog.dropTempView(view)

    def takes_files(self) -> bool:
        return True

    def move_in(self, staging_dir: Directory) -> None:
        staging_dir.move_files(
            Directory(self.spark, self.target), len(self.layout.partition_by)
        )
        self.spark.catalog.refreshByPath(self.target)


class CatalogTable(Store):
    """A Parquet table in the catalog, created on first write."""

    _location: str | None = None
    _is_fresh = False

    def location(self) -> str | None:
        if self._location is None and self.spark.catalog.tableExists(self.target):
            self._location = unquote(self.definition["location"])
        return self._location

    @cached_property
    def definition(self) -> dict[str, Any]:
        """Catalog metadata for the existing table: location, partitioning and bucketing."""
        ((metadata_json,),) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.target} AS JSON"
        ).collect()
        return json.loads(metadata_json)

    def read_if_exists(self) -> DataFrame | None:
        if not self._is_fresh:
            if not self.spark.catalog.tableExists(self.target):
                return None
            # The cached file listing may be stale if another session has written to the table.
            self.spark.catalog.refreshTable(self.target)
            self._is_fresh = True
        return self.spark.table(self.target)

    def prepare(self, rows: DataFrame) -> DataFrame:
        existing_df = self.read_if_exists()
        if existing_df is None:
            self.create(self.schema or rows.schema)
        else:
            self._check_partitioning()
            self._refuse_changed_types(rows.schema, existing_df.schema)
            if new_cols := compare_schemas(rows.schema, existing_df.schema).added:
                columns_ddl = schema_to_ddl(
                    StructType([rows.schema[name] for name in new_cols])
                )
                self.spark.sql(f"ALTER TABLE {self.target} ADD COLUMNS ({columns_ddl})")
        return conform_to_schema(rows, self.read().schema)

    def create(self, schema: StructType, location: str | None = None) -> None:
        """Create an empty table, or an external table over the files at `location`."""
        statement = (
            f"CREATE TABLE {self.target} ({schema_to_ddl(schema)}) USING parquet"
        )
        statement += f" OPTIONS ({OVERWRITE_MODE} 'dynamic')"
        if self.layout.partition_by:
            statement += f" PARTITIONED BY ({', '.join(self.layout.partition_by)})"
        if self.layout.bucket_by:
            bucket_col, num_buckets = self.layout.bucket_by
            statement += (
                f" CLUSTERED BY ({quoted(bucket_col)}) INTO {num_buckets} BUCKETS"
            )
        if location is not None:
            statement += (
                f" LOCATION {sql_literal(Directory(self.spark, location).qualified())}"
            )
        self.spark.sql(statement)
        self._is_fresh = True

    def _check_partitioning(self) -> None:
        """Validate the partition columns, since a mismatch would overwrite the wrong rows."""
        expected_cols = list(self.layout.partition_by)
        if self.definition.get("partition_columns", []) != expected_cols:
            raise SchemaError(
                f"{self.target} must be partitioned by {expected_cols}, or be adopted"
            )

    def _save(self, rows: DataFrame, overwrite: bool) -> None:
        # Tables created here set dynamic overwrite as an option; those from other tools may not.
        with overridden(
            rows.sparkSession, {f"spark.sql.sources.{OVERWRITE_MODE}": "dynamic"}
        ):
            rows.write.insertInto(self.target, overwrite)
        if rows.sparkSession is not self.spark:
            self._is_fresh = False

    def clear(self, partitions: Collection[Partition]) -> None:
        if self.read_if_exists() is None:
            return
        for clause in map(self._partition_clause, partitions):
            self.spark.sql(f"ALTER TABLE {self.target} DROP IF EXISTS {clause}")

    def takes_files(self) -> bool:
        # External tables keep the files of dropped partitions. Bucketed tables, and tables whose
        # format and options were set by another tool, must go through the table's own writer.
        metadata = self.definition
        return (
            (metadata["type"], metadata.get("provider")) == ("MANAGED", "parquet")
            and OVERWRITE_MODE in metadata.get("storage_properties", {})
            and not metadata.get("bucket_columns")
        )

    def move_in(self, staging_dir: Directory) -> None:
        target_dir = Directory(self.spark, self.location())
        if partition_paths := staging_dir.move_files(
            target_dir, len(self.layout.partition_by)
        ):
            clauses = " ".join(
                self._partition_clause(_partition_at(path)) for path in partition_paths
            )
            self.spark.sql(f"ALTER TABLE {self.target} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.target)


class PublishedTable(CatalogTable):
    """A table exposed through a view that orders its columns and hides the layout columns.

    The view is updated as the schema evolves. The backing table is `name` + "_stored".
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        layout: Layout,
        schema: str | None,
        shown: ViewColumnSelector,
    ) -> None:
        super().__init__(spark, get_companion_target(name, "stored"), layout, schema)
        self.name = name
        self._shown = shown
        self._published: list[str] | None = None

    def prepare(self, rows: DataFrame) -> DataFrame:
        rows = super().prepare(rows)
        if rows.columns != self._published:
            self.publish()
        return rows

    def publish(self) -> None:
        """Create or update the view, unless a table being adopted still uses its name."""
        self._published = self.read().columns
        view_cols = list(self._shown(self._published))
        table_type = get_table_type(self.spark, self.name)
        if table_type is None or (
            table_type == VIEW and self.spark.table(self.name).columns != view_cols
        ):
            query = f"SELECT {', '.join(map(quoted, view_cols))} FROM {self.target}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return `VIEW` or `TABLE` for the named catalog object, or None if it doesn't exist."""
    if not spark.catalog.tableExists(name):
        return None
    return VIEW if spark.catalog.getTable(name).tableType == VIEW else TABLE


def open_published_store(
    spark: SparkSession,
    target: str,
    layout: Layout,
    schema: str | None,
    shown: ViewColumnSelector,
    *,
    adopting: bool = False,
) -> Store:
    """Open a store like `open_store`, but return a `PublishedTable` for a catalog name.

    An existing table with that name is used directly unless `adopting` is set.
    """
    require(target=target)
    if "/" in target or (not adopting and get_table_type(spark, target) == TABLE):
        return open_store(spark, target, layout, schema)
    return PublishedTable(spark, target, layout, schema, shown)


def open_store(
    spark: SparkSession,
    target: str,
    layout: Layout = Layout(),
    schema: StructType | str | None = None,
) -> Store:
    """Open `target` as a Parquet directory if it contains a slash, otherwise as a catalog table."""
    require(target=target)
    return (ParquetStore if "/" in target else CatalogTable)(
        spark, target, layout, schema
    )


def get_companion_target(target: str, suffix: str) -> str:
    """Return the name or path of a companion store, such as `gold_changes` for `gold`."""
    return f"{target.rstrip('/')}_{suffix}"


def schema_to_ddl(schema: StructType) -> str:
    """Format the schema as a DDL column list."""
    return ", ".join(
        f"{quoted(name)} {dtype}" for name, dtype in get_column_types(schema).items()
    )


def _partition_at(path: str) -> Partition:
    """Parse a path such as `year=2024/month=3` into string partition values."""
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
    return tuple(None if value == NULL_PARTITION else value for value in values)


def _get_timestamp_ntz_columns(schema: StructType) -> list[str]:
    return [
        name
        for name, dtype in get_column_types(schema).items()
        if dtype == "timestamp_ntz"
    ]


def _cast_columns(
    rows: DataFrame, column_names: Collection[str], data_type: str
) -> DataFrame:
    casts = {
        name: column(name).cast(data_type)
        for name in column_names
        if name in rows.columns
    }
    return rows.withColumns(casts) if casts else rows
