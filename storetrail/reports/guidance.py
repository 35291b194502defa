"""Per-account optimization recommendations derived from traffic patterns, with evidence and estimated savings."""

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    greatest,
    lit,
    printf,
    unix_seconds,
    when,
)

from storetrail.functions.numbers import GIB, MIB, sum_or_zero
from storetrail.functions.requests import DOWNLOADS, STATUS_CHECKS, throttled
from storetrail.functions.times import DAY, timestamp_literal, periods_since
from storetrail.operators.ranking import top_per_group
from storetrail.reports.callers import operation_transitions
from storetrail.reports.cost import REQUESTS_PER_PRICE, with_prices
from storetrail.reports.reads import (
    contiguous_read_runs,
    missing_path_polling,
    repeated_reads,
)
from storetrail.reports.storage import (
    cold_data_savings,
    object_usage,
    written_never_read,
)
from storetrail.reports.writes import upload_cycles
from storetrail.sources.tables import with_derived_fields
from storetrail.workspace import snapshot

# Recommended size of a single read or append.
TARGET_TRANSFER_BYTES = 4 * MIB

MONTH = timedelta(days=30)

# The first and last days of the observation period must have at least this fraction of a typical day's requests.
_BUSY_DAY_MIN_RATIO = 0.05

# Recommendation name -> (action, evidence template). Template arguments: (1) cases, (2) requests, (3) bytes.
RECOMMENDATIONS = {
    "coalesce_range_reads": (
        "Read ahead, fetching adjoining ranges in requests of 4 MiB.",
        "%1$d runs of adjoining range reads took %2$d requests more than needed.",
    ),
    "cache_repeated_reads": (
        "Cache downloads on the client for five minutes.",
        "%1$d callers fetched the same content again within five minutes: %2$d requests, %3$d bytes.",
    ),
    "buffer_uploads": (
        "Buffer appends to 4 MiB and flush each file once.",
        "%1$d uploads took %2$d appends and flushes more than needed.",
    ),
    "replace_polling": (
        "Wait for an event, or back off, instead of polling for files.",
        "%1$d streaks of requests for a missing path held %2$d repeated misses.",
    ),
    "skip_status_checks": (
        "Read directly and handle a missing object, instead of checking first.",
        "%2$d status calls were followed within a minute by a download of the same object.",
    ),
    "smooth_bursts": (
        "Spread bursts over time, and back off when the account is throttled.",
        "%2$d requests were turned down because the account was too busy.",
    ),
    "move_cold_data": (
        "Move untouched objects to the Cool tier with a lifecycle rule.",
        "%1$d objects (%3$d bytes) went unused and had not been modified for 30 days.",
    ),
    "expire_unread_output": (
        "Stop writing, or expire, output that nothing reads.",
        "%1$d new objects (%3$d bytes) were neither read nor deleted afterwards.",
    ),
}

_METRIC_COLUMNS = ("cases", "requests", "bytes")

# Columns used by the recommendations. Together with correlation_id, they form the deduplication key.
_FIELDS = """
    account category request_time caller_ip_address operation_name status_code uri
    etag download_range request_body_size response_body_size""".split()


def optimization_guidance(
    requests: DataFrame,
    stored_objects: DataFrame,
    operation_prices: DataFrame,
    tier_prices: DataFrame,
    default_tier: str = "Hot",
) -> DataFrame:
    """Return each account's recommendations with supporting evidence, ranked by ``monthly_saving``.

    Avoidable requests and bytes are priced at the rates in effect at the end of the log, and extrapolated
    from the days with traffic to 30 days. Redelivered requests are deduplicated. New objects are assumed
    to be in ``default_tier``. Savings are estimated independently and may overlap, so their sum is an
    upper bound.
    """
    requests = _deduplicate_requests(requests)
    active_days, period_end = _observation_period(requests)
    months = timedelta(days=active_days) / MONTH
    cost = col("requests") * col("price_per_10k").cast("double") / REQUESTS_PER_PRICE
    cost += col("bytes") * col("price_per_gib").cast("double") / GIB
    request_waste = _aggregate_findings(
        _union_findings(_find_request_waste(requests)),
        _METRIC_COLUMNS,
        "operation_name",
    )
    priced = with_prices(
        request_waste.withColumn("request_time", timestamp_literal(period_end)),
        operation_prices,
    )
    storage_waste = _union_findings(
        _find_storage_waste(
            requests, stored_objects, tier_prices, period_end - MONTH, default_tier
        )
    )
    findings = (
        priced.withColumn("saving", cost / months)
        .select(*storage_waste.columns)
        .unionByName(storage_waste)
    )

    text_map = create_map(
        *(
            lit(item)
            for name, texts in RECOMMENDATIONS.items()
            for item in (name, list(texts))
        )
    )
    action, evidence_template = (text_map[col("recommendation")][i] for i in (0, 1))
    recommendations = _aggregate_findings(
        findings, (*_METRIC_COLUMNS, "saving")
    ).select(
        "account",
        "recommendation",
        action.alias("action"),
        printf(evidence_template, *_METRIC_COLUMNS).alias("evidence"),
        col("requests").alias("avoidable_requests"),
        col("bytes").alias("affected_bytes"),
        col("saving").alias("monthly_saving"),
    )
    order_by = (F.round("monthly_saving", 12).desc(), "recommendation")
    ranked = top_per_group(
        recommendations, ["account"], order_by, len(RECOMMENDATIONS), "priority"
    )
    return ranked.select("account", "priority", *recommendations.columns[1:])


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and parse the required request columns, and snapshot the result for reuse by all findings."""
    deduplicated = requests.groupBy("correlation_id", *_FIELDS).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    # Downstream steps only check whether the URI refers to an object, so a placeholder is enough.
    parsed = with_derived_fields(deduplicated).withColumn(
        "uri", when(col("object_path").isNotNull(), "///")
    )
    return snapshot(parsed.drop("correlation_id"), "requests")


def _observation_period(requests: DataFrame) -> tuple[int, datetime]:
    """Return the number of days with traffic from the first busy day to the last, and that period's last request time.

    Records outside the period, or timestamped after their own arrival, are treated as clock errors and ignored.
    """
    valid_requests = requests.filter(col("request_time") <= col("arrived_at"))
    by_day = valid_requests.groupBy(periods_since("request_time", DAY))
    days = sorted(
        by_day.agg(
            count("*").alias("size"), F.max(unix_seconds("request_time")).alias("end")
        ).collect()
    )
    if not days:
        return 1, datetime.fromtimestamp(0, timezone.utc)
    # Weight the mean daily volume by request count, so days with only a few outlier records barely affect it.
    typical_volume = sum(day.size**2 for day in days) / sum(day.size for day in days)
    busy_indices = [
        i
        for i, day in enumerate(days)
        if day.size >= _BUSY_DAY_MIN_RATIO * typical_volume
    ]
    return busy_indices[-1] - busy_indices[0] + 1, datetime.fromtimestamp(
        days[busy_indices[-1]].end, timezone.utc
    )


def _find_request_waste(requests: DataFrame) -> dict[str, DataFrame]:
    """Return avoidable requests by recommendation, with the ``operation_name`` used to price them."""
    extra_reads = _excess_transfers("reads", col("last_byte") - col("first_byte") + 1)
    extra_writes = _excess_transfers("appends", col("appended_bytes")) + greatest(
        col("flushes") - 1, lit(0)
    )
    status_checks = operation_transitions(requests).filter(
        col("from_operation").isin(*STATUS_CHECKS)
        & col("to_operation").isin(*DOWNLOADS)
    )
    extra_cols = ["operation_name"]
    operation = col("operation_name")
    repeats = repeated_reads(requests, per=extra_cols)
    return {
        "coalesce_range_reads": _to_findings(
            contiguous_read_runs(requests, per=extra_cols), operation, extra_reads
        ),
        "cache_repeated_reads": _to_findings(
            repeats, operation, col("repeats"), col("repeat_bytes")
        ),
        "buffer_uploads": _to_findings(
            upload_cycles(requests), lit("AppendFile"), extra_writes
        ),
        "replace_polling": _to_findings(
            missing_path_polling(requests, noting=extra_cols),
            operation,
            col("misses") - 1,
        ),
        "skip_status_checks": _to_findings(
            status_checks, col("from_operation"), col("transitions")
        ),
        "smooth_bursts": _to_findings(requests.filter(throttled()), operation, lit(1)),
    }


def _find_storage_waste(
    requests: DataFrame,
    stored_objects: DataFrame,
    tier_prices: DataFrame,
    cold_before: datetime,
    default_tier: str,
) -> dict[str, DataFrame]:
    """Return datasets with cold or unread objects by recommendation, with the monthly ``saving``."""

    def to_storage_findings(
        datasets: DataFrame, count_col: str, bytes_col: str, saving: Column
    ) -> DataFrame:
        affected = datasets.filter(col(count_col) > 0)
        return affected.select("account", count_col, lit(0), bytes_col, saving).toDF(
            "account", *_METRIC_COLUMNS, "saving"
        )

    price = (
        tier_prices.filter(col("access_tier") == default_tier)
        .select(F.min("price_per_gib_month"))
        .scalar()
    )
    usage = snapshot(object_usage(requests), "objects")
    cold = cold_data_savings(stored_objects, usage, tier_prices, cold_before)
    unread = written_never_read(usage)
    return {
        "move_cold_data": to_storage_findings(
            cold, "cold_objects", "cold_bytes", col("monthly_saving")
        ),
        "expire_unread_output": to_storage_findings(
            unread, "unread_objects", "unread_bytes", col("unread_bytes") / GIB * price
        ),
    }


def _excess_transfers(count_col: str, total_bytes: Column) -> Column:
    """Return the number of transfers in ``count_col`` beyond those needed to move ``total_bytes`` at the target size."""
    return greatest(
        col(count_col) - greatest(ceil(total_bytes / TARGET_TRANSFER_BYTES), lit(1)),
        lit(0),
    )


def _to_findings(
    report: DataFrame,
    operation: Column,
    excess_requests: Column,
    excess_bytes: Column | int = 0,
) -> DataFrame:
    findings = report.filter(excess_requests > 0).select(
        "account", operation, lit(1), excess_requests, lit(excess_bytes)
    )
    return findings.toDF("account", "operation_name", *_METRIC_COLUMNS)


def _union_findings(findings: dict[str, DataFrame]) -> DataFrame:
    labelled = (
        df.withColumn("recommendation", lit(name)) for name, df in findings.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def _aggregate_findings(
    findings: DataFrame, metric_cols: tuple[str, ...], *keys: str
) -> DataFrame:
    return findings.groupBy("account", "recommendation", *keys).agg(
        *(sum_or_zero(name).alias(name) for name in metric_cols)
    )
