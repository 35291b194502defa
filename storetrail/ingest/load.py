"""Full loads of raw log files into one log table per share."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storetrail.ingest.parse import parse_log_rows
from storetrail.session import run_concurrently
from storetrail.sources.layout import CATEGORIES, PROVIDER_SETTING, get_provider
from storetrail.sources.log_table import LOG_SCHEMA, LogTable, table_name_for
from storetrail.sources.raw_tree import HourRange, RawTree
from storetrail.sources.tables import empty_dataframe

log = logging.getLogger(__name__)


def load_share(
    spark: SparkSession,
    raw_root: str,
    share: str,
    processed_root: str,
    table_name: str,
    *,
    categories: Sequence[str] = CATEGORIES,
    hours: HourRange = None,
    file_format: str = "parquet",
) -> LogTable:
    """Load a share's logs into the table at ``<processed_root>/<table_name>``, overwriting existing data.

    If each share has its own container, ``raw_root`` is the container URI with a ``{share}`` placeholder.
    For a backfill, ``categories`` and ``hours`` (start inclusive, end exclusive) select the directories to
    read. Filtering is by directory only, regardless of the timestamps in the files.

    A failed load leaves the table unchanged. A load that would empty a populated table is rejected.
    """
    tree = RawTree(spark, raw_root)
    table = LogTable(spark, processed_root, table_name, file_format)
    tree.require_share(share)
    tree.require_apart(share, table.location)
    logs_df = parse_log_rows(tree.lines(share, categories, hours))
    if table.is_filled() and logs_df.isEmpty():
        raise ValueError(
            f"The load found no lines of {share}, so {table.name} keeps its rows. {PROVIDER_SETTING} is "
            f"{get_provider(spark)}; the share's provider folders are: {', '.join(tree.providers(share)) or 'none'}."
        )
    log.info(
        "Loading share %s into %s with the schema\n%s",
        share,
        table.location,
        logs_df.schema.treeString(),
    )
    table.overwrite(logs_df)
    return table


def load_all_shares(
    spark: SparkSession,
    raw_root: str,
    processed_root: str,
    prefix: str = "logs",
    *,
    shares: Sequence[str] | None = None,
    file_format: str = "parquet",
) -> dict[str, LogTable]:
    """Load each of ``shares`` (all by default) into its own table and validate the table schemas.

    Each load overwrites its table, so the job is idempotent and can be rerun after an interruption.
    """

    def load(share: str) -> LogTable:
        table_name = table_name_for(share, prefix)
        return load_share(
            spark, raw_root, share, processed_root, table_name, file_format=file_format
        )

    tables = run_concurrently(
        spark, load, RawTree(spark, raw_root).shares() if shares is None else shares
    )
    mismatched_tables = [
        t.name
        for t in tables.values()
        if t.read().schema.simpleString() != t.schema.simpleString()
    ]
    if mismatched_tables:
        raise RuntimeError(
            f"These tables do not have the log schema: {', '.join(mismatched_tables)}"
        )
    return tables


def union_share_tables(
    spark: SparkSession, tables: Mapping[str, LogTable]
) -> DataFrame:
    """Union the tables of multiple shares, adding ``share_name`` as the first column."""
    share_dfs = [
        table.read().select(lit(share).alias("share_name"), "*")
        for share, table in tables.items()
    ]
    if not share_dfs:
        return empty_dataframe(spark, f"share_name string, {LOG_SCHEMA}")
    return reduce(DataFrame.unionByName, share_dfs)
