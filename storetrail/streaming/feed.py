"""The streaming feed of access records and shared components for the jobs that consume it."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storetrail.functions.requests import delivery_lag
from storetrail.session import overridden
from storetrail.sources.files import UNLIMITED_FILE_AGE, Location
from storetrail.sources.tables import (
    DERIVED_FIELDS,
    SCHEMAS,
    as_requests,
    read_if_present,
)
from storetrail.workspace import cached


def read_feed(
    spark: SparkSession, input_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream requests from the access record Parquet files under ``input_path``, a folder or glob."""
    reader = spark.readStream.schema(SCHEMAS["access_records"]).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return as_requests(reader.parquet(input_path))


def arrived_within(max_delay: int) -> Column:
    """Return a predicate for records that have a request time and arrived at most ``max_delay`` after it.

    Lateness is based on each record's own arrival time, so it does not depend on batch boundaries.
    """
    return delivery_lag() <= max_delay


class FeedJob(ABC):
    """Base class for jobs that consume the feed and store their tables and checkpoints under one folder."""

    # Access record fields that the job reads. Records copied to a side table retain all fields.
    fields: Sequence[str]

    # Spark SQL config overrides applied when the job's queries start.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoints = f"{folder}/checkpoints"

    @abstractmethod
    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all records processed so far."""

    def side_tables(self) -> dict[str, Column]:
        """Map each side table in the job's folder to the predicate for records that are copied to it in full."""
        return {}

    def start(self, feed_df: DataFrame, **trigger_options: Any) -> list[StreamingQuery]:
        """Start or resume the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writers = self.writers(feed_df)
        for name, condition in self.side_tables().items():
            side_df = feed_df.filter(condition).drop(*DERIVED_FIELDS)
            writers[name] = side_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
        with overridden(self.spark, self.settings):
            return [
                writer.trigger(**trigger_options)
                .option("checkpointLocation", f"{self.checkpoints}/{name}")
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self, feed_df: DataFrame) -> None:
        """Process all records that have arrived since the last run, then stop."""
        queries = self.start(feed_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class BatchLog:
    """A table with one folder per micro-batch. Writes are idempotent: a retried batch overwrites its own folder."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = location
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to its folder."""
        df.write.parquet(f"{self.location}/batch={batch_id}", mode="overwrite")

    def last_batch(self) -> int | None:
        """Return the highest stored batch ID, or None if there are no batches."""
        names = Location(self.spark, self.location).subfolders()
        return max((int(name.removeprefix("batch=")) for name in names), default=None)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return read_if_present(
            self.spark, self.location, self.schema, recursiveFileLookup=True
        )


def with_batch_cache(
    handler: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Cache each batch for a ``foreachBatch`` handler that reads it more than once."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(batch_df, batch_id)

    return wrapper
