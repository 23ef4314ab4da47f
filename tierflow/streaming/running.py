"""Helpers to read file streams, run streaming queries and replay recorded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tierflow.runtime.scratch import Workspace
from tierflow.runtime.session import SHUFFLE_PARTITIONS, configure, overridden

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, oldest file first."""
    reader = configure(spark).readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_stream(
    writer: DataStreamWriter, checkpoint: str, interval_seconds: int | None = None
) -> None:
    """Resume from the checkpoint and process all available data.

    The query then stops, unless `interval_seconds` sets a processing-time trigger.
    """
    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_batches(
    batches: Iterable[DataFrame],
    job: StreamingJob,
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Replay batches through a streaming job, restarting it from its checkpoint between batches."""
    workspace = None
    for batch_df in batches:
        spark = batch_df.sparkSession
        workspace = workspace or Workspace(spark)
        input_dir = workspace.folder("inbox")
        batch_df.write.mode("append").parquet(input_dir)
        # State partitions can't be coalesced like shuffle partitions, so use one per core.
        partition_conf = {
            SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)
        }
        with overridden(spark, {**partition_conf, **(spark_conf or {})}):
            run_stream(
                job(read_file_stream(spark, input_dir, batch_df.schema)),
                workspace.folder("checkpoint"),
            )
