"""Output paths and table names for plans."""

import hashlib

from pyspark.sql import SparkSession

from storetrail.workspace import create_scratch_folder


def resolve_output_target(
    spark: SparkSession, out_dir: str | None, label: str
) -> tuple[str, str]:
    """Return the output directory and a table name suffixed with the path's hash to avoid name collisions."""
    folder = out_dir or create_scratch_folder(spark, label).path
    return folder, f"{label}_{hashlib.sha256(folder.encode()).hexdigest()[:8]}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return a subdirectory for output that is not registered in the catalog."""
    folder, _ = resolve_output_target(spark, out_dir, label)
    return f"{folder}/{label}"
