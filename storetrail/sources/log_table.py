"""The log table: one share's requests in an external catalog table, partitioned by UTC hour."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from storetrail.sources.files import Location, escape_glob
from storetrail.sources.partitioned import NULL_FOLDER, PartitionedTable

HOUR_COLUMNS = ("year", "month", "day", "hour")

RECORD_SCHEMA = """
    time string, callerIpAddress string, correlationId string, durationMs bigint,
    operationName string, operationVersion string, clientRequestId string, conditionsUsed string,
    downloadRange string, etag string, responseBodySize bigint, serverLatencyMs bigint,
    userAgentHeader string, protocol string, statusCode bigint, statusText string, uri string"""

LOG_SCHEMA = f"""{RECORD_SCHEMA},
    timestamp timestamp, rangeStart string, rangeEnd string, year int, month int, day int, hour int"""

RECORD_COLUMNS = tuple(field.split()[0] for field in RECORD_SCHEMA.split(","))
LOG_COLUMNS = tuple(field.split()[0] for field in LOG_SCHEMA.split(","))


def table_name_for(share: str, prefix: str = "logs") -> str:
    """Build a valid table name for a share. The hash avoids collisions between ``a-b``, ``a--b`` and ``A_b``."""
    sanitized = re.sub(r"[^a-z0-9]+", "_", share.lower())[:64]
    return f"{prefix}_{sanitized}_{hashlib.sha256(share.encode()).hexdigest()[:12]}"


class LogTable(PartitionedTable):
    """The catalog table ``name``, stored at ``<root>/<name>`` with each file sorted by timestamp.

    Jobs that need row-level lineage declare the extra columns in ``lineage``. These precede the
    24 log columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        file_format: str = "parquet",
        lineage: str = "",
    ):
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
            raise ValueError(f"{name!r} is not a valid table name.")
        schema = f"{lineage}, {LOG_SCHEMA}" if lineage else LOG_SCHEMA
        super().__init__(spark, f"{root}/{name}", schema, HOUR_COLUMNS, ["timestamp"])
        self.name = name
        self.file_format = file_format

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, name: str, file_format: str = "parquet"
    ) -> Self:
        """Open an existing table, inferring its lineage columns and registering it in the catalog."""
        base_table = cls(spark, root, name, file_format)
        lineage = StructType(
            [
                field
                for field in base_table._stored_schema()
                if field.name not in LOG_COLUMNS
            ]
        )
        table = cls(spark, root, name, file_format, lineage.toDDL())
        if not table.attach():
            raise FileNotFoundError(f"There is no log table at {table.location}.")
        return table

    def read(self) -> DataFrame:
        """Read all rows through the catalog."""
        return self.spark.table(self.name)

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions using simple predicates that can be pushed down to the metastore."""
        return self.read().filter(
            _partition_predicate([name.split("/") for name in partitions])
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Create or fully overwrite the table. Existing rows are retained until the new ones are safely written."""
        if self.is_filled():
            self.attach()
            self.require_batch_table()
            self.recover()
            existing_partitions = self.spark.sql(
                f"SHOW PARTITIONS {self._identifier()}"
            ).collect()
            self.replace(rows, [name for (name,) in existing_partitions])
        else:
            writer = self._writer(rows.select(*self.schema.names))
            writer.saveAsTable(
                self.name,
                mode="overwrite",
                path=self.location,
                partitionOverwriteMode="static",
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files, creating the table if needed."""
        if self.attach():
            self.require_batch_table()
            self.recover()
            self._writer(rows.select(*self.schema.names)).saveAsTable(
                self.name, mode="append"
            )
        else:
            self.overwrite(rows)

    def attach(self) -> bool:
        """Validate the stored column names and register the table if needed. Return False if its path is missing."""
        if not self.exists():
            return False
        mismatched_cols = set(self._stored_schema().names) ^ set(self.schema.names)
        if mismatched_cols:
            raise ValueError(
                f"Another kind of job keeps the table {self.name}; it differs in {sorted(mismatched_cols)}."
            )
        if self.register():
            self.find_partitions()
        return True

    def register(self) -> bool:
        """Create the catalog entry, or return False if it exists. Raise if another table has the same name."""
        if self._is_registered():
            return False
        if self.spark.catalog.tableExists(self.name):
            raise ValueError(
                f"The table {self.name} exists already, and not at {self.location}."
            )
        Location(self.spark, self.location).make_folder()
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {self._identifier()} ({self.schema.toDDL()}) USING {self.file_format} "
            f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION '{location}'"
        )
        return True

    def find_partitions(self) -> None:
        """Discover all partition folders and register them in the catalog."""
        # A table registered over streaming output gets its partitions from the file sink's metadata log instead.
        if "# Partition Information" in self._description():
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def is_filled(self) -> bool:
        """Return whether any partition contains data files."""
        return self._some_partition() is not None

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming sink, in which case readers list files from its metadata log."""
        return Location(self.spark, f"{self.location}/_spark_metadata").exists()

    def require_batch_table(self) -> None:
        """Raise if the table is a streaming sink."""
        if self.is_streamed():
            raise ValueError(
                f"The table {self.name} is written by a stream, so its files cannot be replaced."
            )

    def require_stream_table(self) -> None:
        """Refuse to stream into a table that was loaded in batch, whose rows would vanish from view."""
        if not self.is_streamed() and self.is_filled():
            raise ValueError(
                f"The table {self.name} was loaded in batch; a stream needs a table of its own."
            )

    def _published(self, partitions: Sequence[str]) -> None:
        if self.register():
            self.find_partitions()
        elif partitions:
            specs = (
                re.sub(r"=([^/]+)", r"='\1'", name).replace("/", ", ")
                for name in partitions
            )
            clauses = " ".join(f"PARTITION ({spec})" for spec in specs).replace(
                f"'{NULL_FOLDER}'", "null"
            )
            self.spark.sql(
                f"ALTER TABLE {self._identifier()} ADD IF NOT EXISTS {clauses}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _stored_schema(self) -> StructType:
        """Infer the schema from one partition, falling back to the declared schema if there are no data files."""
        folder = self._some_partition()
        if folder is None:
            return self.schema
        return self.spark.read.load(
            escape_glob(folder), self.file_format, basePath=self.location
        ).schema

    def _some_partition(self) -> str | None:
        return next(self._filled_folders(self.location, self.partition_by), None)

    def _filled_folders(
        self, folder: str, partition_cols: Sequence[str]
    ) -> Iterator[str]:
        if partition_cols:
            for name in Location(self.spark, folder).subfolders():
                if name.startswith(f"{partition_cols[0]}="):
                    yield from self._filled_folders(
                        f"{folder}/{name}", partition_cols[1:]
                    )
        elif Location(self.spark, f"{escape_glob(folder)}/part-*").matches():
            yield folder

    def _is_registered(self) -> bool:
        if not self.spark.catalog.tableExists(self.name):
            return False
        catalog_location = self._description().get("Location")
        return (
            catalog_location is not None
            and Location(self.spark, catalog_location).qualified == self.location
        )

    def _description(self) -> dict[str, str]:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._identifier()}"
        ).collect()
        return {row.col_name: row.data_type for row in details}

    def _identifier(self) -> str:
        return ".".join(f"`{part}`" for part in self.name.split("."))


def _partition_predicate(partitions: list[list[str]]) -> Column:
    """Build a predicate matching partitions given as lists of folders, such as ``["day=2", "hour=5"]``."""
    predicates = []
    for folder, group in groupby(sorted(partitions), itemgetter(0)):
        col_name, _, value = folder.partition("=")
        predicate = (
            isnull(col_name) if value == NULL_FOLDER else col(col_name) == int(value)
        )
        subpartitions = [folders[1:] for folders in group if folders[1:]]
        predicates.append(
            predicate & _partition_predicate(subpartitions)
            if subpartitions
            else predicate
        )
    return reduce(or_, predicates, lit(False))
