"""Approximate reports of known accuracy, using sketches and samples to shuffle only a small summary per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from storetrail.functions.requests import has_object, has_time
from storetrail.functions.times import utc_date
from storetrail.operators.joins import join_groups
from storetrail.operators.ranking import top_per_group

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_500


def usage_sketches(requests: DataFrame) -> DataFrame:
    """Count requests and build HyperLogLog sketches of callers and objects, per account and date."""

    def build_hll_sketch(col_name: str) -> Column:
        # Hash first to keep rows narrow when Spark uses sort-based aggregation.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_PRECISION
        )

    return (
        requests.filter(has_time())
        .groupBy("account", utc_date("request_time").alias("request_date"))
        .agg(
            count("*").alias("requests"),
            build_hll_sketch("caller_host").alias("caller_sketch"),
            build_hll_sketch("object_path").alias("object_sketch"),
        )
    )


def distinct_usage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct callers and objects per account and date. Rows with a null date hold account totals."""
    return sketches.groupingSets(
        [["account", "request_date"], ["account"]], "account", "request_date"
    ).agg(
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("caller_sketch")).alias("callers"),
        hll_sketch_estimate(hll_union_agg("object_sketch")).alias("objects"),
    )


def approx_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 server latency, and the exact maximum, per account and operation."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "server_latency_ms", list(quantiles.values()), _RANK_ACCURACY
    )
    return (
        requests.filter(col("server_latency_ms").isNotNull())
        .groupBy("account", "operation_name")
        .agg(
            count("*").alias("requests"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("server_latency_ms").alias("max_ms"),
        )
    )


def approx_hot_objects(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all objects with at least ``min_share`` of an account's requests, and none below half that.

    A frequent-items sketch with m counters has an error below 3.5 / m of the account's requests. The sketch is
    sized for an error bound of ``min_share / 4``, and the reporting threshold is ``0.75 * min_share``.
    """
    num_counters = int(14 / min_share) + 1
    num_candidates = int(2 / min_share) + 1
    return (
        requests.filter(has_object())
        .groupBy("account")
        .agg(
            count("*").alias("account_requests"),
            call_function(
                "approx_top_k",
                col("object_path"),
                lit(num_candidates),
                lit(num_counters),
            ).alias("hot"),
        )
        .select(
            "account",
            inline("hot").alias("object_path", "estimated_requests"),
            "account_requests",
        )
        .filter(
            col("estimated_requests") >= col("account_requests") * (0.75 * min_share)
        )
    )


def sample_requests(
    requests: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``sample_size`` requests per account and operation, with sampling weights.

    The requests with the smallest hashes are selected, so the sample is deterministic and uniform within each stratum.
    """
    stratum_keys = ("account", "operation_name")
    population_df = (
        requests.filter(col("correlation_id").isNotNull())
        .groupBy(*stratum_keys, "correlation_id")
        .agg(F.min("request_time").alias("request_time"))
    )
    # Count via ``request_time`` so that both branches of the plan need the same columns and reuse one shuffle.
    stratum_size = count("request_time") + count_if(~has_time())
    stratum_sizes_df = population_df.groupBy(*stratum_keys).agg(
        stratum_size.alias("stratum_size")
    )
    sample_hash = xxhash64(lit(seed), *stratum_keys, "correlation_id")
    sample_df = top_per_group(
        population_df,
        stratum_keys,
        [sample_hash, "correlation_id"],
        sample_size,
        "_rank",
    ).drop("_rank")
    weight = col("stratum_size") / least("stratum_size", lit(sample_size))
    return join_groups(sample_df, stratum_sizes_df, stratum_keys).withColumn(
        "weight", weight
    )
