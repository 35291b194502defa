"""Plans that monitor log delivery."""

from pyspark.sql import DataFrame, SparkSession

from storetrail.functions.times import Instant
from storetrail.plans.defaults import RAW_HOURS, RAW_START
from storetrail.reports import delivery
from storetrail.sources.archive import read_archive
from storetrail.sources.tables import read_requests, read_table


def log_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw file with the metadata parsed from its path."""
    return delivery.log_file_catalog(read_table(spark, data_dir, "log_lines"))


def missing_log_hours(
    spark: SparkSession,
    data_dir: str,
    start: Instant = RAW_START,
    hours: int = RAW_HOURS,
) -> DataFrame:
    """Find the hours for which an account delivered no file."""
    return delivery.missing_log_hours(
        read_table(spark, data_dir, "log_lines"), start, hours
    )


def file_closing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long hourly log files keep receiving appends after their hour ends."""
    return delivery.file_closing_delays(read_table(spark, data_dir, "log_lines"))


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in the raw JSON."""
    return delivery.raw_schema_report(read_archive(spark, data_dir))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure record delivery lag and the frequency of duplicate deliveries."""
    return delivery.delivery_health(read_requests(spark, data_dir))
