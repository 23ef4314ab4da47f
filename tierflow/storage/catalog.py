"""Register a Parquet directory as an external table without copying its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.errors import SchemaError, require
from tierflow.runtime.files import Directory
from tierflow.storage.layout import Layout
from tierflow.storage.stores import ParquetStore, CatalogTable


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    layout: Layout,
    schema: StructType | None = None,
) -> DataFrame:
    """Create or refresh an external table over `path` and return it as a DataFrame.

    Call again after a load to pick up new files, partitions and columns. Dropping the table does
    not delete the files. The schema is merged across all files unless `schema` is given. Raises
    `SchemaError` if the table already points to a different location.
    """
    require(name=name, path=path)
    df = ParquetStore(spark, path, layout, schema).read()
    table = CatalogTable(spark, name, layout)
    if table.location() is None:
        table.create(df.schema, location=path)
    elif (
        Directory(spark, table.location()).qualified()
        != Directory(spark, path).qualified()
    ):
        raise SchemaError(
            f"{name} shows {table.location()}; drop it to register {path}"
        )
    table.prepare(df)
    if layout.partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
