"""Reports on errors, throttling and retries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    struct,
    timestamp_micros,
)

from storetrail.functions.numbers import max_by_weight
from storetrail.functions.requests import (
    failed,
    has_call_id,
    has_caller,
    has_time,
    throttled,
)
from storetrail.functions.times import MINUTE, periods_since
from storetrail.operators.joins import join_groups


def error_breakdown(requests: DataFrame) -> DataFrame:
    """Summarize requests that failed or have no status code, grouped by account, operation and status."""
    operation_keys = ("account", "operation_name")
    errors = (
        requests.filter(failed() | col("status_code").isNull())
        .groupBy(*operation_keys, "status_code", "status_text")
        .agg(
            count("*").alias("requests"),
            count_distinct("caller_host").alias("callers"),
            F.min("request_time").alias("first_seen"),
            F.max("request_time").alias("last_seen"),
        )
    )
    totals = requests.groupBy(*operation_keys).agg(
        count("*").alias("operation_requests")
    )
    return join_groups(errors, totals, operation_keys).select(
        *operation_keys,
        "status_code",
        "status_text",
        "requests",
        (col("requests") / col("operation_requests")).alias("operation_share"),
        "callers",
        "first_seen",
        "last_seen",
    )


def throttling_episodes(requests: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes in which an account was throttled, with the busiest caller in each."""
    timestamped = requests.filter(has_time()).withColumn(
        "minute", periods_since("request_time", MINUTE)
    )
    # One row per throttled minute, so window partition size is bounded by the time range, not the request volume.
    window = Window.partitionBy("account").orderBy("minute")
    episodes = (
        timestamped.filter(throttled())
        .select("account", "minute")
        .distinct()
        .withColumn("episode", col("minute") - row_number().over(window))
    )
    return (
        timestamped.groupBy("account", "minute", "caller_host")
        .agg(count("*").alias("calls"), count_if(throttled()).alias("throttled"))
        .join(episodes, ["account", "minute"])
        .groupBy("account", "episode", "caller_host")
        .agg(
            F.min("minute").alias("first"),
            F.max("minute").alias("last"),
            F.sum("calls").alias("calls"),
            F.sum("throttled").alias("throttled"),
        )
        .groupBy("account", "episode")
        .agg(
            timestamp_micros(F.min("first") * MINUTE).alias("started_at"),
            timestamp_micros((F.max("last") + 1) * MINUTE).alias("ended_at"),
            F.sum("calls").alias("requests"),
            F.sum("throttled").alias("throttled"),
            max_by_weight("caller_host", "calls").alias("top_caller"),
        )
        .drop("episode")
    )


def retry_chains(requests: DataFrame) -> DataFrame:
    """Return retried client calls with their final status. Redelivered records do not count as extra attempts."""
    final_status = F.max(struct("request_time", "status_code"))["status_code"]
    return (
        requests.filter(
            has_caller()
            & has_time()
            & has_call_id()
            & col("correlation_id").isNotNull()
        )
        .groupBy("account", "caller_host", "client_request_id")
        .agg(
            count_distinct("correlation_id").alias("attempts"),
            F.min("request_time").alias("first_at"),
            F.max("request_time").alias("last_at"),
            final_status.alias("final_status"),
            coalesce(final_status.between(200, 399), lit(False)).alias("recovered"),
        )
        .filter(col("attempts") > 1)
    )
