"""Compaction of the small files that frequent loads create in a log table."""

from collections.abc import Mapping
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    lit,
    pmod,
    str_to_map,
    substring_index,
    xxhash64,
)

from storetrail.functions.numbers import MIB
from storetrail.operators.joins import join_groups
from storetrail.sources.files import escape_glob
from storetrail.sources.log_table import HOUR_COLUMNS, LogTable
from storetrail.workspace import checkpoint

TARGET_BYTES = 128 * MIB

# Each batch is committed separately, which limits temporary storage and the work lost if the job is interrupted.
PARTITIONS_PER_BATCH = 500


def compact(
    spark: SparkSession,
    processed_root: str,
    table_name: str,
    *,
    target_bytes: int = TARGET_BYTES,
    file_format: str = "parquet",
) -> DataFrame:
    """Rewrite partitions with multiple small files into time-ordered files of about ``target_bytes``.

    A file is small if it is under half the target size. Other partitions are unchanged, and interruption loses no rows.
    Returns each partition's row count, first and last timestamp, and file count before and after compaction.
    """
    table = LogTable.open(spark, processed_root, table_name, file_format)
    table.require_batch_table()
    table.recover()
    stats_before_df = checkpoint(file_statistics(table, target_bytes))
    fragmented_df = stats_before_df.filter(
        (col("small_files") > 1) & (col("files_needed") < col("files"))
    )
    for batch in batched(
        sorted(fragmented_df.select(table.partition_name(), "files_needed").collect()),
        PARTITIONS_PER_BATCH,
    ):
        _rewrite_partitions(table, dict(batch))

    summary_df = (
        table.read()
        .groupBy(*HOUR_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    for name, stats_df in (
        ("files_before", stats_before_df),
        ("files_after", file_statistics(table, target_bytes)),
    ):
        summary_df = join_groups(
            summary_df,
            stats_df.select(*HOUR_COLUMNS, col("files").alias(name)),
            HOUR_COLUMNS,
        )
    return summary_df


def file_statistics(table: LogTable, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compute ``files``, ``small_files`` and ``files_needed`` per partition using only the file listing."""
    listing_df = table.spark.read.load(
        escape_glob(table.location), "binaryFile", recursiveFileLookup=True
    )
    partition_values = str_to_map(
        substring_index("path", "/", -len(HOUR_COLUMNS) - 1), lit("/"), lit("=")
    )
    return listing_df.groupBy(
        *(partition_values[name].try_cast("int").alias(name) for name in HOUR_COLUMNS)
    ).agg(
        count("*").alias("files"),
        count_if(col("length") * 2 < target_bytes).alias("small_files"),
        ceil(F.sum("length") / target_bytes).alias("files_needed"),
    )


def _rewrite_partitions(table: LogTable, files_needed: Mapping[str, int]) -> None:
    """Rewrite partitions with one task per output file, distributing each partition's rows evenly across its files."""
    *task_offsets, num_tasks = accumulate(files_needed.values(), initial=0)
    task_ranges = pa.table(
        {
            "_name": list(files_needed),
            "_first": task_offsets,
            "_files": list(files_needed.values()),
        }
    )

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        # Hash the file name and row index so that partitioning is deterministic across task retries.
        hashed_df = df.withColumn(
            "_draw", xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        # The broadcast side has at most PARTITIONS_PER_BATCH rows.
        joined_df = hashed_df.join(
            broadcast(table.spark.createDataFrame(task_ranges)),
            table.partition_name() == col("_name"),
        )
        task_id = (col("_first") + pmod("_draw", "_files")).cast("int")
        return (
            joined_df.select(*df.columns, task_id.alias("_task"))
            .repartitionById(num_tasks, "_task")
            .drop("_task")
        )

    table.replace(
        table.read_partitions(list(files_needed)), spread=repartition_by_output_file
    )
