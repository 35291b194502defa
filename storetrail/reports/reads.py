"""Reports on read patterns that waste requests or bytes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from storetrail.functions.numbers import MIB, floor_div, sum_or_zero
from storetrail.functions.requests import (
    is_download,
    has_caller,
    has_object,
    has_time,
    in_category,
    succeeded,
)
from storetrail.functions.text import ascii_lower
from storetrail.functions.times import MINUTE
from storetrail.operators.filters import where_computed
from storetrail.operators.intervals import interval_coverage
from storetrail.operators.joins import join_groups
from storetrail.operators.lookback import with_lookback_columns
from storetrail.operators.running import RunningAggregate, compute_running_aggregates
from storetrail.operators.runs import (
    Measure,
    merge_contiguous_ranges,
    aggregate_segments,
)

CACHE_MINUTES = (1, 5, 15, 60, 360, 1440)

# Downloads that match on these columns return the same bytes.
_CONTENT_KEYS = ("account", "object_path", "etag", "download_range")


def range_size_histogram(requests: DataFrame) -> DataFrame:
    """Count each account's range reads in power-of-two size buckets. Ranges without a valid size get a null bucket."""
    bucket = expr("shiftleft(1L, length(bin(range_bytes)) - 1)")
    buckets = (
        requests.filter(in_category("read") & col("download_range").isNotNull())
        .groupBy("account", bucket.alias("bucket_bytes"))
        .agg(
            count("*").alias("requests"), F.sum("range_bytes").alias("requested_bytes")
        )
    )
    # Window partitions stay small: an account has at most 51 buckets.
    window = Window.partitionBy("account")
    valid_count = F.sum(when(col("bucket_bytes").isNotNull(), col("requests")))
    return buckets.withColumn(
        "cumulative_share",
        valid_count.over(window.orderBy("bucket_bytes")) / valid_count.over(window),
    )


def contiguous_read_runs(requests: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Find runs of contiguous range reads per caller and object. Each run could be replaced by a single request.

    ``per`` lists additional grouping columns; reads that differ in them form separate runs.
    """
    reads = _range_reads(requests.filter(has_caller() & has_time()))
    ranges = reads.withColumnsRenamed({"range_start": "first", "range_end": "last"})
    runs = merge_contiguous_ranges(
        ranges, ("account", "object_path", "caller_host", *per), "request_time"
    )
    return runs.withColumnsRenamed(
        {"first": "first_byte", "last": "last_byte", "members": "reads"}
    )


def read_amplification(requests: DataFrame) -> DataFrame:
    """Compute the ratio of bytes requested by range reads to distinct bytes covered, per object version."""
    ranges = _range_reads(requests).withColumns(
        {"start": col("range_start"), "end": col("range_end") + 1}
    )
    renames = {
        "intervals": "reads",
        "total_length": "requested_bytes",
        "covered_length": "distinct_bytes",
    }
    return (
        interval_coverage(
            ranges, ("account", "object_path", "etag"), slice_width=4 * MIB
        )
        .withColumnsRenamed(renames)
        .withColumn("amplification", col("requested_bytes") / col("distinct_bytes"))
    )


def repeated_reads(
    requests: DataFrame, ttl_micros: int = 5 * MINUTE, per: Sequence[str] = ()
) -> DataFrame:
    """Count repeat downloads of the same content within ``ttl_micros``, grouped by caller and the ``per`` columns."""
    cache_keys = (*_CONTENT_KEYS, "caller_host")
    reads = (
        _versioned_downloads(requests.filter(has_caller()))
        .groupBy(*cache_keys, "request_micros")
        .agg(
            F.max("response_body_size").alias("size"),
            *(F.max(name).alias(name) for name in per)
        )
    )

    def flag_repeats(window: WindowSpec) -> dict[str, Column]:
        return {
            "is_repeat": col("request_micros") - lag("request_micros").over(window)
            <= ttl_micros
        }

    return (
        with_lookback_columns(
            reads, cache_keys, ["request_micros"], ttl_micros, flag_repeats
        )
        .groupBy("account", "caller_host", *per)
        .agg(
            count("*").alias("reads"),
            count_if("is_repeat").alias("repeats"),
            sum_or_zero(when(col("is_repeat"), col("size"))).alias("repeat_bytes"),
        )
    )


def cache_hit_curve(
    requests: DataFrame, ttl_minutes: Sequence[int] = CACHE_MINUTES
) -> DataFrame:
    """Simulate a per-account cache and report its hits for each TTL, measured from the last access.

    The cache is shared by all callers and has unlimited capacity. The gap since the previous read is
    computed once and reused for all ``ttl_minutes``. Among simultaneous downloads, the largest is treated
    as the first and the rest count as hits. Redelivered records are deduplicated.
    """
    downloads = (
        _versioned_downloads(requests)
        .groupBy(
            *_CONTENT_KEYS, "request_micros", "correlation_id", "caller_ip_address"
        )
        .agg(coalesce(F.max("response_body_size"), lit(0)).alias("size"))
    )
    running_aggs = {
        "previous": RunningAggregate(F.max, col("request_micros"), strict=True)
    }
    measures = [
        count("*").alias("reads"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("first_bytes"),
    ]
    per_timestamp = compute_running_aggregates(
        downloads, _CONTENT_KEYS, "request_micros", running_aggs, measures
    )
    is_miss = col("pause").isNull() | (col("pause") > col("keep_minutes"))
    return (
        per_timestamp.groupBy(
            "account",
            (-floor_div(col("previous") - col("request_micros"), MINUTE)).alias(
                "pause"
            ),
        )
        .agg(
            count("*").alias("firsts"),
            *(F.sum(name).alias(name) for name in ("reads", "bytes", "first_bytes"))
        )
        .withColumn("keep_minutes", explode(lit(sorted(set(ttl_minutes)))))
        .groupBy("account", "keep_minutes")
        .agg(
            F.sum("reads").alias("reads"),
            (F.sum("reads") - sum_or_zero(when(is_miss, col("firsts")))).alias("hits"),
            (F.sum("bytes") - sum_or_zero(when(is_miss, col("first_bytes")))).alias(
                "hit_bytes"
            ),
        )
        .withColumn("hit_share", col("hits") / col("reads"))
    )


def missing_path_polling(
    requests: DataFrame, min_misses: int = 5, noting: Sequence[str] = ()
) -> DataFrame:
    """Find streaks of 404 responses per caller and path, with the time the path was eventually found, if any.

    Most lookups are for paths that never returned a 404, so they are filtered out before sorting.
    For each column in ``noting``, the result includes its maximum over the streak's misses.
    """
    keys = ("account", "caller_host", "object_path")
    is_miss = col("status_code") == 404
    lookups = requests.filter(
        in_category("read")
        & (is_miss | succeeded())
        & has_caller()
        & has_time()
        & has_object()
    )
    polled_paths = (
        lookups.filter(is_miss)
        .groupBy(*keys)
        .count()
        .filter(col("count") >= min_misses)
    )
    miss_time = F.max(when(is_miss, col("request_time")))
    measures = {
        "first_miss_at": Measure(F.min, miss_time),
        "last_miss_at": Measure(F.max, miss_time),
        "misses": Measure(F.sum, bool_or(is_miss).cast("int")),
        **{name: Measure(F.max, F.max(when(is_miss, col(name)))) for name in noting},
    }
    candidates = join_groups(lookups, polled_paths, keys, "left_semi")
    return (
        aggregate_segments(
            candidates, keys, "request_time", succeeded(), measures, closing=True
        )
        .filter(col("misses") >= min_misses)
        .select(*keys, *measures, col("border").alias("found_at"))
    )


def conditional_request_outcomes(requests: DataFrame) -> DataFrame:
    """Count successful, not-modified and rejected requests per operation and condition (such as If-Match)."""
    conditions = split(ascii_lower("conditions_used"), ";")
    condition_names = array_distinct(
        transform(
            conditions, lambda condition: trim(substring_index(condition, "=", 1))
        )
    )
    status = col("status_code")
    return (
        requests.filter(
            in_category("read", "write") & col("conditions_used").isNotNull()
        )
        .withColumn("condition_name", explode(array_remove(condition_names, "")))
        .groupBy("account", "operation_name", "condition_name")
        .agg(
            count("*").alias("requests"),
            count_if(succeeded()).alias("succeeded"),
            count_if(status == 304).alias("not_modified"),
            count_if(status.isin(409, 412)).alias("rejected"),
        )
    )


def _versioned_downloads(requests: DataFrame) -> DataFrame:
    """Return downloads that have both a timestamp and an ETag."""
    return requests.filter(is_download() & has_time() & col("etag").isNotNull())


def _range_reads(requests: DataFrame) -> DataFrame:
    """Return successful object reads with a valid byte range."""
    reads = requests.filter(
        in_category("read") & succeeded() & col("download_range").isNotNull()
    )
    return where_computed(
        reads, col("range_bytes").isNotNull() & col("object_path").isNotNull()
    )
