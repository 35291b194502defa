"""Per-file ingestion progress for incremental jobs, stored alongside the table and committed with its rows."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from storetrail.sources.files import escape_glob
from storetrail.sources.layout import time_folders
from storetrail.sources.partitioned import PartitionedTable
from storetrail.sources.tables import empty_dataframe
from storetrail.workspace import checkpoint

FILES_PER_BATCH = 10_000


class Ledger:
    """Tracks each processed file's ``file_path``, its ``file_size`` when read, and job-specific columns."""

    def __init__(self, table: PartitionedTable, details_schema: str):
        self.table = table
        self.schema = f"file_path string, file_size bigint, {details_schema}"

    def version(self) -> int | None:
        """Return the zero-based committed version, or None before the first commit."""
        return self.table.recover().get("ledger")

    def read(self) -> DataFrame:
        """Read the committed entries."""
        spark, version = self.table.spark, self.version()
        if version is None:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            escape_glob(self._folder(version))
        )

    def steps(
        self, files_df: DataFrame, files_per_batch: int
    ) -> Iterator[tuple[DataFrame, list[str]]]:
        """Yield files that are new or have changed size, with their paths, in batches of up to ``files_per_batch``.

        Files are ordered by hour, so an hourly partition is rarely rewritten by more than one batch.
        """
        changed_df = files_df.join(self.read(), files_df.columns, "left_anti")
        pending_df = checkpoint(
            changed_df.withColumn(
                "place", concat(time_folders("file_path"), "file_path")
            )
        )
        cursor = ""
        while (
            batch := pending_df.filter(col("place") > cursor)
            .orderBy("place")
            .limit(files_per_batch)
            .toArrow()
        ):
            yield self.table.spark.createDataFrame(batch.drop_columns("place")), batch[
                "file_path"
            ].to_pylist()
            if len(batch) < files_per_batch:
                return
            cursor = max(batch["place"].to_pylist())

    def draft(self, files_df: DataFrame, details_df: DataFrame) -> dict[str, int]:
        """Stage the next ledger version with new details for ``files_df``, and return the bookmark that commits it."""
        committed_version = self.version()
        version = 0 if committed_version is None else committed_version + 1
        entries_df = files_df.join(details_df, "file_path", "full")
        updated_df = (
            self.read().join(files_df, "file_path", "left_anti").unionByName(entries_df)
        )
        updated_df.hint("rebalance").write.parquet(
            self._folder(version), mode="overwrite"
        )
        return {"ledger": version}

    def _folder(self, version: int) -> str:
        # Alternate between two directories so the current version stays intact until the next is committed.
        return f"{self.table.journal}/ledger-{version % 2}"
