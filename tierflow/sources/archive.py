"""A historical archive of the crash feed, used as the input to every built-in query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from tierflow.runtime.session import configure
from tierflow.sources.schedule import Schedule
from tierflow.storage.stores import ParquetStore
from tierflow.times import utc

# The timestamp at which the built-in queries split the history into two periods.
CUTOVER = utc("2024-01-01")
TWO_RUN_SCHEDULE = Schedule.split_at(CUTOVER)


class Archive:
    """A directory with one Parquet file or subdirectory per table, named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = configure(spark)
        self._folder = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self._folder}/{table}.parquet"

    def bronze(self) -> DataFrame:
        """Read bronze records as raw strings, with `ingest_date`, `crash_year` and `crash_month`."""
        return self._read("crash_bronze")

    def deliveries(self) -> DataFrame:
        """Read decoded records awaiting ingestion, with `delivery_id` and `pulled_at`."""
        return self._read("crash_deliveries")

    def responses(self) -> DataFrame:
        """Read the feed's HTTP responses, one row per page request attempt."""
        return self._read("feed_responses")

    def paged_answers(self) -> DataFrame:
        """Read the HTTP responses of offset-paginated feeds, one row per page request attempt."""
        responses = self._read("feed_pages").withColumnRenamed(
            "answer_id", "response_id"
        )
        page_url = concat_ws("#offset=", "url", "page_offset")
        return responses.withColumn("feed", col("url")).withColumn("url", page_url)

    def load_parts(self) -> DataFrame:
        """Read each load part's visibility time (`visible_at`) and first raw time (`from_date`)."""
        return self._read("load_parts")

    def loads(self) -> DataFrame:
        """Read each bronze load's start time (`ingest_date`) and commit time (`committed_at`)."""
        return self._read("bronze_loads")

    def outlines(self) -> DataFrame:
        """Read the code, name and boundary polygon vertices of each region."""
        return self._read("region_outlines")

    def schedule(self) -> Schedule:
        """Return the recorded runs of the refresh job."""
        return Schedule.from_table(self._read("job_runs"))

    def _read(self, table: str) -> DataFrame:
        return ParquetStore(self.spark, self.path(table)).read()
