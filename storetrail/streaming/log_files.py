"""Incremental ingestion of a share's log files as each hour closes."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from storetrail.functions.times import Instant, as_utc
from storetrail.ingest.parse import parse_log_rows
from storetrail.session import batched_listing
from storetrail.sources.log_table import HOUR_COLUMNS, LogTable
from storetrail.sources.raw_tree import RawTree


def first_open_hour(
    grace_period: timedelta = timedelta(hours=2), now: Instant | None = None
) -> datetime:
    """Return the start of the earliest hour still open for appends. An hour closes ``grace_period`` after it ends."""
    current_time = as_utc(now) if now else datetime.now(timezone.utc)
    return (current_time - grace_period).replace(minute=0, second=0, microsecond=0)


def stream_closed_hours(
    spark: SparkSession,
    raw_root: str,
    share: str,
    processed_root: str,
    table_name: str,
    closed_before: Instant | None,
    *,
    files_per_batch: int = 10_000,
) -> LogTable:
    """Append new files from hours that ended by ``closed_before`` (all hours if None), then stop.

    Call this on a schedule with ``first_open_hour()``. Each file is loaded exactly once, even if it arrives
    late or a run is interrupted. Lines appended to a file after it is loaded are missed; use
    ``refresh_share`` for a service that does not finish writing within a fixed grace period.
    """
    tree = RawTree(spark, raw_root)
    table = LogTable(spark, processed_root, table_name)
    tree.require_apart(share, table.location)
    table.require_stream_table()
    table.register()
    cutoff_hour = (
        None if closed_before is None else first_open_hour(timedelta(), closed_before)
    )
    with batched_listing(spark):
        parsed_df = parse_log_rows(
            tree.stream(share, cutoff_hour, files_per_batch)
        ).hint("rebalance", *HOUR_COLUMNS)
        writer = parsed_df.writeStream.partitionBy(*HOUR_COLUMNS).trigger(
            availableNow=True
        )
        query = writer.start(
            table.location, "parquet", checkpointLocation=f"{table.journal}/checkpoint"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    table.find_partitions()
    return table
