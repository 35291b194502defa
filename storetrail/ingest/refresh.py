"""Incrementally refresh a log table after log files are added or appended to.

Each row keeps its source ``file_path``, and a ledger stored with the table records each file's size
and its row count and checksum per hour. A refresh reads only files whose size changed, and replaces their
rows only in the hours where those rows differ. Cost therefore scales with the amount of new data, and raw
files can expire without their rows being removed from the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from storetrail.ingest.ledger import FILES_PER_BATCH, Ledger
from storetrail.ingest.parse import parse_log_rows
from storetrail.operators.joins import join_groups
from storetrail.sources.log_table import HOUR_COLUMNS, RECORD_COLUMNS, LogTable
from storetrail.sources.raw_tree import HourRange, RawTree
from storetrail.workspace import cached, checkpoint

_LINEAGE_SCHEMA = "file_path string"
_LEDGER_SCHEMA = "partition string, row_count bigint, digest bigint"
_FILE_PARTITION_STATS_COLUMNS = ["file_path", "partition", "row_count", "digest"]


def refresh_share(
    spark: SparkSession,
    raw_root: str,
    share: str,
    processed_root: str,
    table_name: str,
    *,
    hours: HourRange = None,
    files_per_step: int = FILES_PER_BATCH,
) -> list[str]:
    """Load a share's new lines into its table and return the names of the partitions written.

    The first run is a full load. Later runs overwrite the partitions whose rows changed, regardless of the
    lines' source folder, and write nothing if no file changed. A partially written line read by one
    refresh is corrected by the next. Rows and ledger are committed together in batches of
    ``files_per_step`` files, so an interrupted refresh resumes from the last committed batch.

    ``hours`` limits an incremental run to those folders, to avoid listing years of history.
    Changes in other folders are picked up by the next refresh that includes them.
    """
    tree = RawTree(spark, raw_root)
    table = LogTable(spark, processed_root, table_name, lineage=_LINEAGE_SCHEMA)
    tree.require_share(share)
    tree.require_apart(share, table.location)
    table.require_batch_table()
    ledger = Ledger(table, _LEDGER_SCHEMA)
    if ledger.version() is None:
        # Sizes are listed before the files are read, so a file that grows in between counts as changed next time.
        return _run_full_load(table, ledger, tree.files(share), tree.lines(share))
    table.attach()
    written_partitions = set()
    for files_df, paths in ledger.steps(tree.files(share, hours), files_per_step):
        written_partitions.update(
            _run_incremental_load(table, ledger, files_df, tree.lines_of(share, paths))
        )
    return sorted(written_partitions)


def refresh_with_report(
    spark: SparkSession, raw_root: str, share: str, processed_root: str, table_name: str
) -> DataFrame:
    """Refresh a table and return each partition's row counts before and after, and whether it was rewritten."""
    table = LogTable(spark, processed_root, table_name, lineage=_LINEAGE_SCHEMA)
    ledger_df = Ledger(table, _LEDGER_SCHEMA).read()
    before_df = checkpoint(
        ledger_df.groupBy("partition").agg(F.sum("row_count").alias("rows_before"))
    )
    written_partitions = refresh_share(
        spark, raw_root, share, processed_root, table_name
    )
    after_df = table.read().groupBy(*HOUR_COLUMNS).agg(count("*").alias("rows_after"))
    return join_groups(
        after_df.withColumn("partition", table.partition_name()),
        before_df,
        ["partition"],
        "left",
    ).select(
        *HOUR_COLUMNS,
        coalesce("rows_before", lit(0)).alias("rows_before"),
        "rows_after",
        col("partition").isin(written_partitions).alias("rewritten"),
    )


def _run_full_load(
    table: LogTable, ledger: Ledger, files_df: DataFrame, lines_df: DataFrame
) -> list[str]:
    table.overwrite(parse_log_rows(lines_df, keep=["file_path"]))
    table.bookmark(
        **ledger.draft(files_df, _compute_file_partition_stats(table, table.read()))
    )
    return _partition_names(ledger.read())


def _run_incremental_load(
    table: LogTable, ledger: Ledger, files_df: DataFrame, lines_df: DataFrame
) -> list[str]:
    with cached(parse_log_rows(lines_df, keep=["file_path"])) as parsed_df:
        old_stats_df = (
            ledger.read()
            .join(files_df, "file_path", "left_semi")
            .select(*_FILE_PARTITION_STATS_COLUMNS)
        )
        new_stats_df = _compute_file_partition_stats(table, parsed_df)
        changed_partitions = _partition_names(
            old_stats_df.union(new_stats_df)
            .groupBy(*_FILE_PARTITION_STATS_COLUMNS)
            .count()
            .filter(col("count") == 1)
        )
        unchanged_df = table.read_partitions(changed_partitions).join(
            files_df, "file_path", "left_anti"
        )
        updates_df = parsed_df.filter(table.partition_name().isin(changed_partitions))
        table.replace(
            unchanged_df.unionByName(updates_df),
            changed_partitions,
            **ledger.draft(files_df, new_stats_df),
        )
    return changed_partitions


def _compute_file_partition_stats(table: LogTable, df: DataFrame) -> DataFrame:
    """Compute the row count and checksum per source file and partition."""
    return (
        df.groupBy("file_path", *HOUR_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.sum(F.hash(*RECORD_COLUMNS)).alias("digest"),
        )
        .withColumn("partition", table.partition_name())
        .select(*_FILE_PARTITION_STATS_COLUMNS)
    )


def _partition_names(stats_df: DataFrame) -> list[str]:
    return sorted(
        name for (name,) in stats_df.select("partition").dropna().distinct().collect()
    )
