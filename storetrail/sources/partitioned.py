"""A partitioned table with crash-safe partition overwrites.

Spark overwrites a partition by deleting its folder and moving a new one into place. If the new data was
derived from the old, a crash between those steps loses it. To prevent this, new rows are first staged and
the change is recorded in a write-ahead journal. Recovery replays an uncommitted entry from the staged data.
Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat, concat_ws, lit
from pyspark.sql.types import StructType

from storetrail.session import batched_listing
from storetrail.sources.files import Location, TemporaryFolder, escape_glob
from storetrail.sources.tables import empty_dataframe, read_if_present
from storetrail.workspace import cached

Transform = Callable[[DataFrame], DataFrame]

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table at ``location``, partitioned by integer or date columns and sorted within each file.

    A partition is identified by its relative path, such as ``year=2025/month=1``. Only these names are
    collected to the driver; their number scales with the time range, not the row count.
    """

    file_format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, location).qualified
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.journal = f"{self.location}/_journal"

    def exists(self) -> bool:
        """Return whether the table location exists."""
        return Location(self.spark, self.location).exists()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return read_if_present(self.spark, self.location, self.schema).select(
            *self.schema.names
        )

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing or scanning any other folder."""
        folders = (f"{self.location}/{name}" for name in partitions)
        existing_paths = [
            escape_glob(folder)
            for folder in folders
            if Location(self.spark, folder).exists()
        ]
        if not existing_paths:
            return empty_dataframe(self.spark, self.schema)
        with batched_listing(self.spark):
            rows = self.spark.read.load(
                existing_paths, self.file_format, self.schema, basePath=self.location
            )
        return rows.select(*self.schema.names)

    def partition_name(self) -> Column:
        """Build a column expression for each row's partition name."""
        values = (
            coalesce(col(name).cast("string"), lit(NULL_FOLDER))
            for name in self.partition_by
        )
        parts = (
            concat(lit(f"{name}="), value)
            for name, value in zip(self.partition_by, values)
        )
        return concat_ws("/", *parts)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition names of ``rows``."""
        names = rows.select(*self.partition_by).distinct().select(self.partition_name())
        return sorted(name for (name,) in names.collect())

    def recover(self) -> dict[str, Any]:
        """Replay any interrupted overwrite and return the table's bookmarks.

        Call this before reading rows that will be used to compute an overwrite.
        """
        prepared = self._read_note("announced")
        committed = self._read_note("finished")
        if prepared and prepared != committed:
            self._publish(prepared)
            committed = prepared
        return committed["bookmarks"] if committed else {}

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[str] = (),
        spread: Transform | None = None,
        **bookmarks: Any,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any of ``partitions`` that receive no rows.

        ``bookmarks`` are committed with the change, so a job can checkpoint its exact progress.
        ``spread`` overrides how rows are repartitioned across write tasks when the default sizing is unsuitable.
        """
        bookmarks = {**self.recover(), **bookmarks}
        staging_dir = TemporaryFolder(self.spark, self.journal, "rows")
        observation = Observation()
        observed = rows.select(*self.schema.names).observe(
            observation, collect_set(self.partition_name()).alias("filled")
        )
        try:
            observed.write.parquet(staging_dir.path, mode="append")
        except Exception:
            staging_dir.remove()
            raise
        staged_partitions = set(observation.get["filled"])
        entry = {
            "copy": staging_dir.name,
            "schema": self.schema.toDDL(),
            "filled": sorted(staged_partitions),
            "emptied": sorted(set(partitions) - staged_partitions),
            "bookmarks": bookmarks,
        }
        self._write_note("announced", entry)
        self._publish(entry, spread)
        staging_dir.remove()

    def bookmark(self, **bookmarks: Any) -> None:
        """Commit bookmarks without modifying any rows."""
        entry = {
            "filled": [],
            "emptied": [],
            "bookmarks": {**self.recover(), **bookmarks},
        }
        self._write_note("announced", entry)
        self._write_note("finished", entry)

    def upsert(self, changes: DataFrame, merge_fn: Transform, **bookmarks: Any) -> None:
        """Merge ``changes`` into their partitions; ``merge_fn`` reduces existing and new rows to one per key."""
        self.recover()
        with cached(changes):
            partitions = self.partitions_of(changes)
            if partitions:
                self.replace(
                    merge_fn(self.read_partitions(partitions).unionByName(changes)),
                    partitions,
                    **bookmarks,
                )

    def _writer(
        self, rows: DataFrame, spread: Transform | None = None
    ) -> DataFrameWriter:
        # Rebalancing writes a small partition as one file and splits a large one across tasks. Unlike range
        # partitioning, it needs no sampling pass, which would compute the rows twice.
        repartitioned = (
            spread(rows) if spread else rows.hint("rebalance", *self.partition_by)
        )
        sorted_rows = repartitioned.sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        return sorted_rows.write.format(self.file_format).partitionBy(
            *self.partition_by
        )

    def _publish(self, entry: dict[str, Any], spread: Transform | None = None) -> None:
        if entry["filled"]:
            rows = self.spark.read.schema(entry["schema"]).parquet(
                escape_glob(f"{self.journal}/{entry['copy']}")
            )
            self._writer(rows, spread).save(
                self.location, mode="overwrite", partitionOverwriteMode="dynamic"
            )
        for folder in (
            f"{self.location}/{partition}" for partition in entry["emptied"]
        ):
            if Location(self.spark, folder).exists():
                # A partitioned write of an empty DataFrame produces no data files.
                empty_writer = empty_dataframe(
                    self.spark, self.schema
                ).write.partitionBy(*self.partition_by)
                empty_writer.save(
                    folder,
                    self.file_format,
                    mode="overwrite",
                    partitionOverwriteMode="static",
                )
        self._published(entry["filled"])
        self._write_note("finished", entry)

    def _published(self, partitions: Sequence[str]) -> None:
        """Hook called after the files of ``partitions`` are published. May be called more than once."""

    def _read_note(self, name: str) -> dict[str, Any] | None:
        """Read a journal entry, or return None if it is missing or truncated.

        The two entries are written sequentially, so one is always intact.
        """
        file = Location(self.spark, f"{self.journal}/{name}.json")
        try:
            return json.loads(file.read_text()) if file.exists() else None
        except json.JSONDecodeError:
            return None

    def _write_note(self, name: str, entry: dict[str, Any]) -> None:
        Location(self.spark, f"{self.journal}/{name}.json").write_text(
            json.dumps(entry)
        )
