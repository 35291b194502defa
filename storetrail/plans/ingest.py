"""Plans that load the archived raw files in ``log_lines`` and query the resulting tables."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storetrail.functions.times import Instant, timestamp_literal
from storetrail.ingest import load, lookups, merge, quarantine, records
from storetrail.ingest.parse import parse_log_rows
from storetrail.plans.defaults import SHARE
from storetrail.plans.output import resolve_output_target, resolve_output_folder
from storetrail.sources.archive import (
    read_archive,
    staged_share,
    staged_tree,
    original_file_path,
)
from storetrail.sources.layout import folder_hour
from storetrail.sources.log_table import LOG_COLUMNS, LogTable


def ingest_share_logs(
    spark: SparkSession, data_dir: str, share: str = SHARE, out_dir: str | None = None
) -> DataFrame:
    """Load one share's files into an hour-partitioned catalog table."""
    with staged_share(read_archive(spark, data_dir, share), share) as raw_root:
        return load.load_share(
            spark, raw_root, share, *resolve_output_target(spark, out_dir, "logs")
        ).read()


def ingest_all_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each share into a separate table."""
    with staged_tree(read_archive(spark, data_dir)) as raw_root:
        return load.union_share_tables(
            spark,
            load.load_all_shares(
                spark, raw_root, *resolve_output_target(spark, out_dir, "logs")
            ),
        )


def ingest_hour_range(
    spark: SparkSession,
    data_dir: str,
    share: str = SHARE,
    categories: Sequence[str] = ("read", "write"),
    start: Instant = "2024-12-31T12:00",
    end: Instant = "2025-01-01T12:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill a table from only the directories for the given categories and hour range."""
    target = resolve_output_target(spark, out_dir, "backfill")
    partition_hour = folder_hour("file_path")
    backfill_filter = (
        col("category").isin(*categories)
        & (partition_hour >= timestamp_literal(start))
        & (partition_hour < timestamp_literal(end))
    )
    with staged_share(
        read_archive(spark, data_dir, share).filter(backfill_filter), share
    ) as raw_root:
        return load.load_share(
            spark, raw_root, share, *target, categories=categories, hours=(start, end)
        ).read()


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all shares, quarantine invalid lines, and count each file's lines by validation result."""
    with staged_tree(read_archive(spark, data_dir)) as raw_root:
        verdicts_df = quarantine.load_validated(
            spark, raw_root, *resolve_output_target(spark, out_dir, "validated")
        ).verdicts
    return verdicts_df.groupBy(
        original_file_path("file_path").alias("file_path"), "verdict"
    ).agg(F.sum("line_count").alias("line_count"))


def merge_redelivered_requests(
    spark: SparkSession,
    data_dir: str,
    share: str = SHARE,
    load_times: Sequence[Instant] = ("2025-01-01",),
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert all deliveries in batches split at ``load_times``, keeping the latest version of each request."""
    lines_df = read_archive(spark, data_dir, share)
    target = resolve_output_target(spark, out_dir, "requests")
    cutoff_filters = [
        lit(False),
        *(
            col("appended_at") < timestamp_literal(load_time)
            for load_time in load_times
        ),
        lit(True),
    ]
    for previous_filter, current_filter in pairwise(cutoff_filters):
        table = merge.merge_deliveries(
            spark, lines_df.filter(current_filter & ~previous_filter), *target
        )
    return table.read().select(*LOG_COLUMNS)


def decode_access_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode all shares' raw lines into access records and write them to a new data directory for the reports."""
    records_df = records.save_access_records(
        read_archive(spark, data_dir), resolve_output_folder(spark, out_dir, "decoded")
    )
    return records_df.select("*", "properties.*").drop("properties")


def preview_log(
    spark: SparkSession, data_dir: str, share: str = SHARE, count: int = 1000
) -> DataFrame:
    """Return a share's earliest log rows in time order, without writing anything."""
    return lookups.earliest_rows(
        parse_log_rows(read_archive(spark, data_dir, share)), count
    )


def count_by_operation(
    spark: SparkSession, data_dir: str, share: str = SHARE, out_dir: str | None = None
) -> DataFrame:
    """Load a share's table and count its requests per operation."""
    return lookups.operation_counts(
        spark, _load_log_table(spark, data_dir, share, out_dir)
    )


def append_file_requests(
    spark: SparkSession,
    data_dir: str,
    share: str = SHARE,
    operation: str = "AppendFile",
    out_dir: str | None = None,
) -> DataFrame:
    """Load a share's table and return the requests for the given operation."""
    return lookups.requests_of_operation(
        spark, _load_log_table(spark, data_dir, share, out_dir), operation
    )


def time_range_slice(
    spark: SparkSession,
    data_dir: str,
    share: str = SHARE,
    start: Instant = "2024-12-31T13:30",
    end: Instant = "2025-01-01T10:15",
    out_dir: str | None = None,
) -> DataFrame:
    """Load a share's table and return the requests between two timestamps."""
    return lookups.requests_between(
        spark, _load_log_table(spark, data_dir, share, out_dir), start, end
    )


def _load_log_table(
    spark: SparkSession, data_dir: str, share: str, out_dir: str | None
) -> str:
    table = LogTable(spark, *resolve_output_target(spark, out_dir, "logs"))
    table.overwrite(parse_log_rows(read_archive(spark, data_dir, share)))
    return table.name
