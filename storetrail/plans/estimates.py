"""Plans for approximate aggregation, sampling and machine learning."""

from pyspark.sql import DataFrame, SparkSession

from storetrail.functions.times import Instant
from storetrail.models import callers, forecast, latency
from storetrail.plans.defaults import (
    FORECAST_HOURS,
    REPORT_DAYS,
    REPORT_START,
    TRAIN_BEFORE,
)
from storetrail.plans.output import resolve_output_target
from storetrail.reports import estimates
from storetrail.sources.tables import read_requests, read_table, save_table


def approx_distinct_usage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily sketches and use them to estimate distinct caller and object counts, per day and overall."""
    sketches_df = estimates.usage_sketches(read_requests(spark, data_dir))
    return estimates.distinct_usage(
        save_table(
            sketches_df, *resolve_output_target(spark, out_dir, "usage_sketches")
        )
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per account and operation."""
    return estimates.approx_latency_percentiles(read_requests(spark, data_dir))


def approx_hot_objects(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find objects that receive a significant fraction of an account's requests."""
    return estimates.approx_hot_objects(read_requests(spark, data_dir), min_share)


def sample_requests(
    spark: SparkSession, data_dir: str, per_stratum: int = 50
) -> DataFrame:
    """Draw a reproducible sample stratified by account and operation."""
    return estimates.sample_requests(read_requests(spark, data_dir), per_stratum)


def cluster_callers(spark: SparkSession, data_dir: str, clusters: int = 6) -> DataFrame:
    """Cluster callers by their mix of operations."""
    return callers.cluster_callers(read_requests(spark, data_dir), clusters)


def classify_caller_workload(
    spark: SparkSession, data_dir: str, train_before: Instant = TRAIN_BEFORE
) -> DataFrame:
    """Classify each caller's workload with a model trained on manually labelled callers."""
    labels_df = read_table(spark, data_dir, "caller_labels")
    return callers.classify_caller_workload(
        read_requests(spark, data_dir), labels_df, train_before
    )


def forecast_hourly_requests(
    spark: SparkSession,
    data_dir: str,
    start: Instant = REPORT_START,
    history: int = 24 * REPORT_DAYS - FORECAST_HOURS,
    horizon: int = FORECAST_HOURS,
) -> DataFrame:
    """Forecast each account's hourly requests."""
    return forecast.forecast_hourly_requests(
        read_requests(spark, data_dir), start, history, horizon
    )


def expected_latency_model(
    spark: SparkSession, data_dir: str, train_before: Instant = TRAIN_BEFORE
) -> DataFrame:
    """Compare each recent request's server latency with the prediction for its operation and payload size."""
    scored_df = latency.expected_latencies(read_requests(spark, data_dir), train_before)
    return scored_df.select(
        "account",
        "correlation_id",
        "operation_name",
        "payload_bytes",
        "server_latency_ms",
        "expected_ms",
    )


def latency_incidents(
    spark: SparkSession, data_dir: str, train_before: Instant = TRAIN_BEFORE
) -> DataFrame:
    """Flag hours in which an account's latency was higher than expected for its request mix."""
    return latency.latency_incidents(read_requests(spark, data_dir), train_before)
