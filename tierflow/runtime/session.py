"""Spark session configuration required by the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # The feed's timestamps are timezone-naive and represent UTC.
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, so a high-water mark couldn't skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Joins and writes rely on AQE to split skewed shuffle partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM's case mappings are sufficient, and loading ICU's takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}
# These can be set only before the session starts.
STARTUP_SETTINGS = {
    # Unattended jobs don't need the Spark UI. The event log has the same metrics.
    "spark.ui.enabled": "false",
    # Reduce overhead for jobs that plan many queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
PARTITIONS_PER_CORE = 4
PARQUET_CODEC = "spark.sql.parquet.compression.codec"


def configure(spark: SparkSession) -> SparkSession:
    """Apply `SETTINGS` to a running session. Every job calls this at startup.

    Spark's default number of shuffle partitions would leave most of a large cluster idle, so it is
    raised to a few per core, unless it was set explicitly.
    """
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        target_partitions = PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        if target_partitions > int(spark.conf.get(SHUFFLE_PARTITIONS)):
            spark.conf.set(SHUFFLE_PARTITIONS, target_partitions)
    return spark


def build_session(
    name: str = "tierflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, leaving the master and resources to `spark-submit` by default."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_compression_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's Parquet codec setting, defaulting to zstd for smaller files."""
    return {PARQUET_CODEC: spark.conf.get(PARQUET_CODEC, None) or "zstd"}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
