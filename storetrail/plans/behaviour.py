"""Plans that analyse callers' access patterns and request failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storetrail.reports import callers, datasets, reads, reliability, writes
from storetrail.sources.tables import read_requests


def top_callers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Rank each account's callers by request count."""
    return callers.top_callers(read_requests(spark, data_dir), count)


def client_software_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break traffic down by client product and version."""
    return callers.client_software_mix(read_requests(spark, data_dir))


def outdated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List callers that use plain HTTP or an outdated API version."""
    return callers.outdated_clients(read_requests(spark, data_dir))


def signed_url_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who uses each access policy's signed URLs, and whether the requests are unencrypted."""
    return callers.signed_url_usage(read_requests(spark, data_dir))


def caller_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each caller's requests into sessions."""
    return callers.caller_sessions(read_requests(spark, data_dir))


def caller_network_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each caller's latency into server and network time."""
    return callers.caller_network_overhead(read_requests(spark, data_dir))


def operation_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive operations on the same object."""
    return callers.operation_transitions(read_requests(spark, data_dir))


def range_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of range read sizes for each account."""
    return reads.range_size_histogram(read_requests(spark, data_dir))


def contiguous_read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of contiguous range reads."""
    return reads.contiguous_read_runs(read_requests(spark, data_dir))


def read_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total bytes requested from each object with the distinct bytes covered."""
    return reads.read_amplification(read_requests(spark, data_dir))


def repeated_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings from a client cache with a five-minute TTL."""
    return reads.repeated_reads(read_requests(spark, data_dir))


def cache_hit_curve(
    spark: SparkSession,
    data_dir: str,
    keep_minutes: Sequence[int] = reads.CACHE_MINUTES,
) -> DataFrame:
    """Estimate how many downloads a shared cache would serve for each candidate TTL."""
    return reads.cache_hit_curve(read_requests(spark, data_dir), keep_minutes)


def missing_path_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callers that poll for nonexistent paths."""
    return reads.missing_path_polling(read_requests(spark, data_dir))


def conditional_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise conditional requests by condition and outcome."""
    return reads.conditional_request_outcomes(read_requests(spark, data_dir))


def upload_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each file upload from its create, append and flush operations."""
    return writes.upload_cycles(read_requests(spark, data_dir))


def object_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match object creation events to their deletion events."""
    return writes.object_lifetimes(read_requests(spark, data_dir))


def overlapping_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects written concurrently by different callers."""
    return writes.overlapping_writes(read_requests(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break failed requests down by account, operation and status."""
    return reliability.error_breakdown(read_requests(spark, data_dir))


def throttling_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an account was throttled."""
    return reliability.throttling_episodes(read_requests(spark, data_dir))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the attempts of each retried call."""
    return reliability.retry_chains(read_requests(spark, data_dir))


def workload_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group callers and datasets into connected components that share no data."""
    return datasets.workload_groups(read_requests(spark, data_dir))


def data_flow_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's lineage depth from a source dataset."""
    return datasets.data_flow_depth(read_requests(spark, data_dir))


def datasets_read_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Find pairs and triples of datasets that are repeatedly read together."""
    return datasets.datasets_read_together(read_requests(spark, data_dir), min_baskets)
