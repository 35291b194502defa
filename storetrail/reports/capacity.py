"""Reports on peak load and traffic spikes, for comparison with service limits."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, timestamp_micros

from storetrail.functions.numbers import max_by_weight
from storetrail.functions.requests import has_time, request_interval
from storetrail.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    Instant,
    epoch_micros,
    periods_since,
    utc_date,
    in_time_window,
)
from storetrail.operators.intervals import peak_overlap_counts
from storetrail.operators.lookback import with_lookback_columns, trailing_sum


def peak_request_rate(requests: DataFrame) -> DataFrame:
    """Compute each account's daily peak requests per sliding second and minute, with microsecond precision."""
    counts_df = (
        requests.filter(has_time())
        .groupBy("account", "request_micros")
        .agg(count("*").alias("calls"))
    )

    def build_rate_columns(window: WindowSpec) -> dict[str, Column]:
        window_durations = {"per_second": SECOND, "per_minute": MINUTE}
        return {
            name: trailing_sum("calls", window, duration)
            for name, duration in window_durations.items()
        }

    request_time = timestamp_micros("request_micros")
    return (
        with_lookback_columns(
            counts_df, ["account"], ["request_micros"], MINUTE, build_rate_columns
        )
        .groupBy("account", utc_date(request_time).alias("request_date"))
        .agg(
            F.sum("calls").alias("requests"),
            F.max("per_second").alias("peak_per_second"),
            F.max("per_minute").alias("peak_per_minute"),
            max_by_weight(request_time, "per_minute").alias("peak_minute_end"),
        )
    )


def peak_concurrency(requests: DataFrame) -> DataFrame:
    """Compute each account's daily peak concurrency, measured at request starts, and when it was first reached."""
    intervals_df = requests.filter(has_time() & (col("duration_ms") > 0)).select(
        "account", *request_interval()
    )
    start_time = timestamp_micros("at")
    return (
        peak_overlap_counts(intervals_df, ["account"])
        .groupBy("account", utc_date(start_time).alias("request_date"))
        .agg(
            F.max("open").alias("peak_in_flight"),
            max_by_weight(start_time, "open").alias("peak_at"),
        )
    )


def hourly_counts(requests: DataFrame, start: Instant, hours: int) -> DataFrame:
    """Count requests per account and ``hour_no``, the hour offset from ``start``. Idle hours are omitted."""
    return (
        requests.filter(in_time_window("request_time", start, hours * HOUR))
        .groupBy("account", periods_since("request_time", HOUR, start).alias("hour_no"))
        .agg(count("*").alias("requests"))
    )


def hourly_traffic_spikes(
    requests: DataFrame,
    start: Instant,
    hours: int,
    baseline_hours: int = 72,
    z_threshold: int = 3,
    min_requests: int = 20,
) -> DataFrame:
    """Find hours whose request count z-score exceeds ``z_threshold``, relative to the preceding ``baseline_hours``.

    Idle hours count as 0 without being materialized. The comparison uses exact integer arithmetic, so
    floating-point error cannot flag an hour that is exactly on the threshold.
    """
    request_count = col("requests").cast("decimal(18,0)")
    baseline_window = (
        Window.partitionBy("account")
        .orderBy("hour_no")
        .rangeBetween(-baseline_hours, -1)
    )
    baseline_sums = {
        name: coalesce(F.sum(value).over(baseline_window), lit(0))
        for name, value in (
            ("sum", request_count),
            ("squares", request_count * request_count),
        )
    }
    # The deviation is scaled by baseline_hours and the variance by baseline_hours squared.
    scaled_deviation = request_count * baseline_hours - col("sum")
    scaled_variance = col("squares") * baseline_hours - col("sum") * col("sum")
    return (
        hourly_counts(requests, start, hours)
        .withColumns(baseline_sums)
        .filter((col("hour_no") >= baseline_hours) & (request_count >= min_requests))
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "account",
            timestamp_micros(col("hour_no") * HOUR + epoch_micros(start)).alias(
                "hour_start"
            ),
            "requests",
            (col("sum").cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_hours).alias("baseline_stddev"),
        )
    )
