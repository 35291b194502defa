"""Plans that report on traffic volume, timing and peaks."""

from pyspark.sql import DataFrame, SparkSession

from storetrail.functions.times import Instant
from storetrail.plans.defaults import REPORT_DAYS, REPORT_START
from storetrail.reports import capacity, traffic
from storetrail.sources.tables import read_requests


def time_ordered_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a global sequence number, ordered by time."""
    return traffic.time_ordered_log(read_requests(spark, data_dir))


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile requests, errors, bytes and latency per account, hour and operation."""
    return traffic.hourly_traffic_profile(read_requests(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by day, account and share."""
    return traffic.traffic_rollup(read_requests(spark, data_dir))


def weekly_load_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's load by weekday and hour."""
    return traffic.weekly_load_pattern(read_requests(spark, data_dir))


def week_over_week_change(
    spark: SparkSession, data_dir: str, start: Instant = REPORT_START
) -> DataFrame:
    """Compare traffic between two consecutive weeks."""
    return traffic.week_over_week_change(read_requests(spark, data_dir), start)


def top_objects(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Rank each share's objects by bytes downloaded."""
    return traffic.top_objects(read_requests(spark, data_dir), count)


def directory_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic through the directory hierarchy."""
    return traffic.directory_traffic(read_requests(spark, data_dir))


def rolling_working_set(
    spark: SparkSession,
    data_dir: str,
    start: Instant = REPORT_START,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Count the objects each account reads per day and over a trailing seven-day window."""
    return traffic.rolling_working_set(read_requests(spark, data_dir), start, days)


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak request rates per account and day."""
    return capacity.peak_request_rate(read_requests(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per account and day."""
    return capacity.peak_concurrency(read_requests(spark, data_dir))


def hourly_traffic_spikes(
    spark: SparkSession,
    data_dir: str,
    start: Instant = REPORT_START,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Detect hours in which an account's traffic is far above its rolling baseline."""
    return capacity.hourly_traffic_spikes(
        read_requests(spark, data_dir), start, 24 * days
    )
