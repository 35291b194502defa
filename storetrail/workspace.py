"""Intermediate results, kept where they outlive any executor: under ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storetrail.sources.files import TemporaryFolder, escape_glob


def get_shared_folder(spark: SparkSession) -> str:
    """Return this library's subfolder of the cluster's checkpoint directory.

    The checkpoint directory must be set, except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="storetrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return f"{folder.rstrip('/')}/storetrail"


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a temporary folder accessible to all executors."""
    return TemporaryFolder(spark, get_shared_folder(spark), label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def snapshot(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. The table is deleted when the application exits.

    Unlike a checkpoint, the snapshot has size statistics and supports column pruning.
    """
    folder = create_scratch_folder(rows.sparkSession, label)
    folder.remove_at_exit()
    return _materialize(rows, folder.path)


@contextmanager
def brief_snapshot(
    rows: DataFrame, label: str, *partition_by: str
) -> Iterator[DataFrame]:
    """Like ``snapshot``, but delete the scratch table when the ``with`` block exits."""
    with create_scratch_folder(rows.sparkSession, label) as folder:
        yield _materialize(rows, folder, *partition_by)


def _materialize(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
