"""Common queries against a loaded log table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from storetrail.functions.times import Instant, as_utc, timestamp_literal
from storetrail.sources.log_table import HOUR_COLUMNS


def operation_counts(spark: SparkSession, table_name: str) -> DataFrame:
    """Count rows by operation name, exactly as logged. Null names form their own group."""
    return spark.table(table_name).groupBy("operationName").agg(count("*").alias("cnt"))


def requests_of_operation(
    spark: SparkSession, table_name: str, operation: str
) -> DataFrame:
    """Return all rows for the given operation."""
    return spark.table(table_name).filter(col("operationName") == operation)


def requests_between(
    spark: SparkSession, table_name: str, start: Instant, end: Instant
) -> DataFrame:
    """Return the rows in ``[start, end)``, scanning only the hourly partitions that overlap the range."""
    return spark.table(table_name).filter(in_time_range(start, end))


def in_time_range(start: Instant, end: Instant) -> Column:
    """Build a ``timestamp`` range filter with a matching predicate for partition pruning.

    Spark cannot infer the partition predicate. It uses only simple comparisons, which a metastore can evaluate.
    """
    first = as_utc(start)
    last = as_utc(end) - timedelta(microseconds=1)
    start_filter = lit(True)
    end_filter = lit(True)
    for name in reversed(HOUR_COLUMNS):
        column = col(name)
        low = getattr(first, name)
        high = getattr(last, name)
        start_filter = (column > low) | ((column == low) & start_filter)
        end_filter = (column < high) | ((column == high) & end_filter)
    return (
        start_filter
        & end_filter
        & (col("timestamp") >= timestamp_literal(start))
        & (col("timestamp") < timestamp_literal(end))
    )


def earliest_rows(df: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the earliest log rows as a preview, null timestamps first. Each task keeps at most ``limit`` rows."""
    return df.orderBy("timestamp", "correlationId", "durationMs").limit(limit)
