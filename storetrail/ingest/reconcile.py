"""Reconcile a log table against its raw source lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from storetrail.functions.numbers import hash_columns
from storetrail.ingest.parse import parse_log_rows
from storetrail.sources.log_table import HOUR_COLUMNS, LOG_COLUMNS


def reconcile(table_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return hourly row counts for the raw source and the table, and the number of rows missing from each.

    ``missing_rows`` are absent from the table, for example because a file grew after a stream ingested it.
    ``surplus_rows`` exist only in the table: loaded twice, or from files that have expired. A modified row
    counts as both. Rows are compared by hash, so only a few bytes per row are shuffled.
    """
    raw_count = col("raw")
    stored_count = col("stored")
    hashed_dfs = [
        df.select(
            *HOUR_COLUMNS,
            hash_columns(*LOG_COLUMNS).alias("digest"),
            lit(is_raw).alias("is_raw")
        )
        for df, is_raw in ((parse_log_rows(lines_df), True), (table_df, False))
    ]
    return (
        DataFrame.unionByName(*hashed_dfs)
        .groupBy(*HOUR_COLUMNS, "digest")
        .agg(count_if("is_raw").alias("raw"), count_if(~col("is_raw")).alias("stored"))
        .groupBy(*HOUR_COLUMNS)
        .agg(
            F.sum(raw_count).alias("raw_rows"),
            F.sum(stored_count).alias("table_rows"),
            F.sum(raw_count - least(raw_count, stored_count)).alias("missing_rows"),
            F.sum(stored_count - least(raw_count, stored_count)).alias("surplus_rows"),
        )
    )
