"""Reports on callers, their client software and their access patterns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    sha2,
    struct,
    try_divide,
    when,
)

from storetrail.functions.numbers import max_by_weight
from storetrail.functions.requests import (
    client_software,
    failed,
    has_caller,
    has_object,
    has_time,
    query_parameter,
    read_bytes,
    succeeded,
    unencrypted,
)
from storetrail.functions.times import MINUTE
from storetrail.operators.joins import join_groups
from storetrail.operators.lookback import with_lookback_columns
from storetrail.operators.quantiles import exact_percentiles
from storetrail.operators.ranking import top_per_group
from storetrail.operators.runs import sessionize


def top_callers(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each account's top callers by request count, with their request share and most frequent operation."""
    caller_requests_df = requests.filter(has_caller())
    caller_stats_df = (
        caller_requests_df.groupBy("account", "caller_host", "operation_name")
        .agg(count("*").alias("calls"), read_bytes().alias("read_bytes"))
        .groupBy("account", "caller_host")
        .agg(
            F.sum("calls").alias("requests"),
            F.sum("read_bytes").alias("read_bytes"),
            max_by_weight("operation_name", "calls").alias("main_operation"),
        )
    )
    top_callers_df = top_per_group(
        caller_stats_df,
        ["account"],
        [desc("requests"), "caller_host"],
        top_n,
        "caller_rank",
    )
    return _with_request_share(top_callers_df, caller_requests_df).select(
        "account",
        "caller_rank",
        "caller_host",
        "requests",
        "request_share",
        "read_bytes",
        "main_operation",
    )


def client_software_mix(requests: DataFrame) -> DataFrame:
    """Count each account's requests, failures and distinct callers by user agent product and version."""
    product, version = client_software("user_agent_header")
    software_stats_df = requests.groupBy(
        "account", product.alias("product"), version.alias("product_version")
    ).agg(
        count("*").alias("requests"),
        count_if(failed()).alias("failed"),
        count_distinct("caller_host").alias("callers"),
    )
    return _with_request_share(software_stats_df, requests)


def outdated_clients(
    requests: DataFrame, min_api_version: str = "2019-12-12"
) -> DataFrame:
    """Find callers using plain HTTP or an API version below ``min_api_version``, with the last user agent to do so."""
    is_unencrypted = unencrypted()
    version = col("operation_version")
    is_old_version = (version < min_api_version) & version.rlike(r"^\d{4}-\d\d-\d\d\z")
    is_outdated = col("plain") | col("old")
    # Group by user agent, because a max over strings would make Spark sort every request.
    user_agents_df = (
        requests.filter(has_caller())
        .withColumns({"plain": is_unencrypted, "old": is_old_version})
        .groupBy(
            "account",
            "caller_host",
            when(is_outdated, col("user_agent_header")).alias("last_agent"),
        )
        .agg(
            count("*").alias("requests"),
            count_if("plain").alias("plain_requests"),
            count_if("old").alias("old_requests"),
            F.max(when(is_outdated, col("request_time"))).alias("last_seen"),
        )
    )
    latest_outdated = F.max(
        when(col("last_seen").isNotNull(), struct("last_seen", "last_agent"))
    )
    return (
        user_agents_df.groupBy("account", "caller_host")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("requests", "plain_requests", "old_requests")
            ),
            *(
                latest_outdated[name].alias(name)
                for name in ("last_seen", "last_agent")
            ),
        )
        .filter(col("plain_requests") + col("old_requests") > 0)
    )


def signed_url_usage(requests: DataFrame) -> DataFrame:
    """Summarize signed URL usage by account, access policy, permissions, signature and caller.

    Shows which callers would lose access if a policy were revoked, and which signatures should be revoked
    because they were sent unencrypted. Signatures are secrets, so only their SHA-256 hashes are reported.
    """
    policy, permissions, signature = (
        query_parameter("uri", name) for name in ("policy", "sp", "sig")
    )
    signature_hash = sha2(signature, 256).alias("signature_sha256")
    return (
        requests.filter(col("uri").contains("sig=") & signature.isNotNull())
        .groupBy(
            "account",
            policy.alias("policy"),
            permissions.alias("permissions"),
            signature_hash,
            "caller_host",
        )
        .agg(
            count("*").alias("requests"),
            count_if(unencrypted()).alias("unencrypted"),
            count_if(col("status_code") == 403).alias("denied"),
            read_bytes().alias("read_bytes"),
            F.max("request_time").alias("last_seen"),
        )
    )


def caller_sessions(requests: DataFrame, max_gap: int = 10 * MINUTE) -> DataFrame:
    """Sessionize requests by account and caller. Inactivity longer than ``max_gap`` ends a session."""
    aggregations = {
        "requests": count("*"),
        "failed": count_if(failed()),
        "read_bytes": read_bytes(),
    }
    return sessionize(
        requests.filter(has_caller() & has_time()),
        ["account", "caller_host"],
        "request_time",
        max_gap,
        aggregations,
    )


def caller_network_overhead(requests: DataFrame) -> DataFrame:
    """Compute median server and network latency, and the network share of total time, per account and caller."""
    group_keys = ("account", "caller_host")
    server_latency = col("server_latency_ms")
    duration = col("duration_ms")
    latencies_df = (
        requests.filter(
            has_caller()
            & succeeded()
            & (server_latency >= 0)
            & (duration >= server_latency)
        )
        .select(
            *group_keys,
            server_latency.alias("server"),
            (duration - server_latency).alias("network"),
        )
        .unpivot(list(group_keys), ["server", "network"], "part", "ms")
    )
    stats_df = exact_percentiles(
        latencies_df,
        [*group_keys, "part"],
        "ms",
        {"median": 50},
        {"n": count("*"), "spent": F.sum("ms")},
    )

    def pivot_metric(component: str, metric: str) -> Column:
        return F.max(when(col("part") == component, col(metric)))

    return stats_df.groupBy(*group_keys).agg(
        F.max("n").alias("requests"),
        pivot_metric("server", "median").alias("median_server_ms"),
        pivot_metric("network", "median").alias("median_network_ms"),
        try_divide(pivot_metric("network", "spent"), F.sum("spent")).alias(
            "network_share"
        ),
    )


def operation_transitions(requests: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Count transitions between consecutive operations by the same caller on the same object within ``max_gap``."""
    partition_keys = ("account", "caller_host", "object_path")
    order_cols = ("request_micros", "operation_name")
    is_valid = (
        has_caller() & has_object() & has_time() & col("operation_name").isNotNull()
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_operation": lag("operation_name").over(window),
            "pause": col("request_micros") - lag("request_micros").over(window),
        }

    # After aggregation, each window partition has at most one row per service operation.
    from_operation_window = Window.partitionBy("account", "from_operation")
    return (
        with_lookback_columns(
            requests.filter(is_valid).select(*partition_keys, *order_cols).distinct(),
            partition_keys,
            order_cols,
            max_gap,
            build_lag_columns,
        )
        .filter(col("pause") <= max_gap)
        .groupBy(
            "account", "from_operation", col("operation_name").alias("to_operation")
        )
        .agg(count("*").alias("transitions"))
        .withColumn(
            "probability",
            col("transitions") / F.sum("transitions").over(from_operation_window),
        )
    )


def _with_request_share(groups_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each group's share of its account's ``requests``, using a join since groups per account are unbounded."""
    totals_df = requests.groupBy("account").agg(count("*").alias("account_requests"))
    request_share = col("requests") / col("account_requests")
    return (
        join_groups(groups_df, totals_df, ["account"])
        .withColumn("request_share", request_share)
        .drop("account_requests")
    )
