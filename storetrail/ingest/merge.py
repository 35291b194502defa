"""Upserts into a deduplicated log table that keeps the most recently delivered version of each request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit, xxhash64

from storetrail.ingest.ledger import FILES_PER_BATCH, Ledger
from storetrail.ingest.parse import parse_log_rows
from storetrail.operators.filters import where_computed
from storetrail.operators.joins import broadcast_if_small
from storetrail.operators.ranking import first_per_group
from storetrail.operators.running import RunningAggregate, with_running_aggregates
from storetrail.sources.log_table import LogTable
from storetrail.sources.raw_tree import LINE_NUMBERS_PER_PART, HourRange, RawTree
from storetrail.workspace import brief_snapshot

# Columns that define delivery order. They are stored with each row, so batches can be merged in any order.
VERSION_COLUMNS = ("appended_at", "file_path", "line_no")
_LINEAGE_SCHEMA = "appended_at timestamp, file_path string, line_no bigint"
_MERGE_KEY = "correlationId"

# Broadcast the hashed merge keys when a batch has at most this many rows.
_MAX_BROADCAST_IDS = 2_000_000


def merge_deliveries(
    spark: SparkSession, lines_df: DataFrame, processed_root: str, table_name: str
) -> LogTable:
    """Upsert a batch of archived lines into the table, creating it if needed.

    New requests are inserted and existing ones are replaced by later deliveries; lines without a request id
    are dropped. An update can change a request's timestamp, so both its old and new partitions are
    rewritten. The merge is idempotent and can be rerun after an interruption.
    """
    table = LogTable(spark, processed_root, table_name, lineage=_LINEAGE_SCHEMA)
    if table.attach():
        with brief_snapshot(_parse_keyed_rows(lines_df), "load") as updates_df:
            _upsert(table, updates_df)
    else:
        table.overwrite(_get_latest_records(_parse_keyed_rows(lines_df)))
    return table


def merge_share(
    spark: SparkSession,
    raw_root: str,
    share: str,
    processed_root: str,
    table_name: str,
    *,
    hours: HourRange = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> LogTable:
    """Upsert the unprocessed lines of a share's raw files, with the same semantics as ``merge_deliveries``.

    Raw files have no per-line arrival time, so new lines use the file's modification time. A ledger counts the
    records already merged from each file. These are skipped, or appending to a file would make stale versions look new.
    """
    tree = RawTree(spark, raw_root)
    table = LogTable(spark, processed_root, table_name, lineage=_LINEAGE_SCHEMA)
    tree.require_share(share)
    tree.require_apart(share, table.location)
    if not table.attach():
        table.register()
    ledger = Ledger(table, "deliveries bigint")
    row_number_agg = {"place": RunningAggregate(F.sum, lit(1))}
    for files_df, paths in ledger.steps(tree.files(share, hours), files_per_batch):
        with brief_snapshot(
            _parse_keyed_rows(tree.lines_of(share, paths)), "files"
        ) as parsed_df:
            numbered_df = with_running_aggregates(
                parsed_df,
                ["file_path"],
                "line_no",
                row_number_agg,
                LINE_NUMBERS_PER_PART,
            )
            # The broadcast side has at most one row per file in the batch.
            merged_counts_df = broadcast(
                ledger.read().join(files_df, "file_path", "left_semi")
            )
            new_df = numbered_df.join(merged_counts_df, "file_path", "left").filter(
                col("place") > coalesce("deliveries", lit(0))
            )
            bookmark = ledger.draft(
                files_df,
                parsed_df.groupBy("file_path").agg(count("*").alias("deliveries")),
            )
            with brief_snapshot(
                new_df.select(*parsed_df.columns), "load"
            ) as updates_df:
                _upsert(table, updates_df, **bookmark)
    return table


def _parse_keyed_rows(lines_df: DataFrame) -> DataFrame:
    return where_computed(
        parse_log_rows(lines_df, keep=VERSION_COLUMNS), col(_MERGE_KEY).isNotNull()
    )


def _upsert(table: LogTable, updates_df: DataFrame, **bookmarks: int) -> None:
    table.recover()
    affected_partitions = table.partitions_of(
        _find_existing_rows(table.read(), updates_df).unionByName(updates_df)
    )
    if affected_partitions:
        table.replace(
            _get_latest_records(
                table.read_partitions(affected_partitions).unionByName(updates_df)
            ),
            affected_partitions,
            **bookmarks,
        )
    elif bookmarks:
        table.bookmark(**bookmarks)


def _get_latest_records(df: DataFrame) -> DataFrame:
    return first_per_group(df, [_MERGE_KEY], [desc(name) for name in VERSION_COLUMNS])


def _find_existing_rows(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the matching target row, if any, for each update. This is the only step that scans the full table.

    Joining on key hashes transfers at most 8 bytes per key. A collision only causes an unnecessary partition rewrite.
    """
    key_hashes_df = broadcast_if_small(
        updates_df.select(xxhash64(_MERGE_KEY).alias("hash")), _MAX_BROADCAST_IDS
    )
    return target_df.join(key_hashes_df, xxhash64(_MERGE_KEY) == col("hash")).drop(
        "hash"
    )
