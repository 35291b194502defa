"""Reports on storage usage: cold data, unread objects, small files and data age."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    unix_micros,
    when,
)

from storetrail.functions.numbers import GIB, KIB, MIB, sum_or_zero
from storetrail.functions.requests import (
    COMMITS,
    DELETES,
    DOWNLOADS,
    UPLOADS,
    dataset,
    is_download,
    has_object,
    has_time,
    is_operation,
    succeeded,
)
from storetrail.functions.times import (
    DAY,
    HOUR,
    Instant,
    epoch_micros,
    timestamp_literal,
)
from storetrail.operators.joins import broadcast_if_small
from storetrail.operators.quantiles import exact_percentiles
from storetrail.operators.running import RunningAggregate, compute_running_aggregates

SMALL_OBJECT_BYTES = 4 * MIB
AGE_BANDS = {
    "under_1h": HOUR,
    "under_1d": DAY,
    "under_7d": 7 * DAY,
    "under_30d": 30 * DAY,
}
RULE_DAYS = (7, 30, 90, 180, 365)

_OBJECT_KEYS = ["account", "object_path"]


def object_usage(requests: DataFrame) -> DataFrame:
    """Return one row per object referenced by a successful request.

    ``written`` flags objects with a committed write, ``unread`` flags those not downloaded or deleted since, and
    ``bytes`` is the total uploaded. Requests without a timestamp produce a row but do not affect these columns.
    """
    last_written_at, last_used_at = (
        F.max(when(is_operation(*operations), col("request_time")))
        for operations in (COMMITS, DOWNLOADS + DELETES)
    )
    return (
        requests.filter(succeeded() & has_object())
        .groupBy(*_OBJECT_KEYS)
        .agg(
            last_written_at.isNotNull().alias("written"),
            (last_used_at.isNull() | (last_used_at < last_written_at)).alias("unread"),
            F.sum(
                when(is_operation(*UPLOADS) & has_time(), col("request_body_size"))
            ).alias("bytes"),
        )
    )


def cold_data_savings(
    stored_objects: DataFrame,
    usage: DataFrame,
    tier_prices: DataFrame,
    modified_before: Instant,
    target_tier: str = "Cool",
) -> DataFrame:
    """Estimate the monthly saving per dataset from moving cold objects to ``target_tier``.

    An object is cold if it has no row in ``usage`` (the output of ``object_usage``), it was last modified
    before ``modified_before``, and its current tier is known to cost more than the target.
    """
    accessed = usage.select(*_OBJECT_KEYS, lit(True).alias("touched"))
    is_cold = (
        col("touched").isNull()
        & (col("last_modified") < timestamp_literal(modified_before))
        & (col("premium") > 0)
    )
    cold_bytes = when(is_cold, col("size_bytes"))
    return (
        stored_objects.join(accessed, _OBJECT_KEYS, "left")
        .join(_tier_price_premiums(tier_prices, target_tier), "access_tier", "left")
        .groupBy("account", dataset("object_path").alias("dataset"))
        .agg(
            count("*").alias("objects"),
            count_if(is_cold).alias("cold_objects"),
            sum_or_zero(cold_bytes).alias("cold_bytes"),
            (sum_or_zero(cold_bytes * col("premium")).cast("double") / GIB).alias(
                "monthly_saving"
            ),
        )
    )


def lifecycle_rule_savings(
    stored_objects: DataFrame,
    requests: DataFrame,
    tier_prices: DataFrame,
    as_of: Instant,
    after_days: Sequence[int] = RULE_DAYS,
    target_tier: str = "Cool",
) -> DataFrame:
    """Simulate lifecycle rules that move objects to ``target_tier`` based on days since last modification at ``as_of``.

    These rules consider only age, so the result also reports the downloads that would have been served from
    the slower tier. There is one row per account and ``after_days`` threshold that moves at least one object.
    """
    age = epoch_micros(as_of) - unix_micros("last_modified")
    return (
        _with_downloads(stored_objects, requests)
        .join(_tier_price_premiums(tier_prices, target_tier), "access_tier")
        .withColumn("after_days", explode(lit(sorted(set(after_days)))))
        .filter((col("premium") > 0) & (age >= col("after_days") * DAY))
        .groupBy("account", "after_days")
        .agg(
            count("*").alias("moved_objects"),
            F.sum("size_bytes").alias("moved_bytes"),
            (F.sum(col("size_bytes") * col("premium")).cast("double") / GIB).alias(
                "monthly_saving"
            ),
            sum_or_zero("downloads").alias("affected_reads"),
            sum_or_zero("downloaded_bytes").alias("affected_read_bytes"),
        )
    )


def written_never_read(usage: DataFrame) -> DataFrame:
    """Count objects per dataset that were neither read nor deleted after their last write, from ``object_usage`` output."""
    return (
        usage.filter("written")
        .groupBy("account", dataset("object_path").alias("dataset"))
        .agg(
            count("*").alias("written_objects"),
            count_if("unread").alias("unread_objects"),
            sum_or_zero(when(col("unread"), col("bytes"))).alias("unread_bytes"),
        )
    )


def small_file_datasets(
    stored_objects: DataFrame,
    requests: DataFrame,
    threshold_bytes: int = SMALL_OBJECT_BYTES,
) -> DataFrame:
    """Summarize object sizes per dataset and count downloads of objects smaller than ``threshold_bytes``."""
    objects = _with_downloads(stored_objects, requests)
    is_small = col("size_bytes") < threshold_bytes
    aggregates = {
        "objects": count("*"),
        "total_bytes": F.sum("size_bytes"),
        "small_objects": count_if(is_small),
        "reads": sum_or_zero("downloads"),
        "small_reads": sum_or_zero(when(is_small, col("downloads"))),
    }
    keys = ("account", "dataset")
    datasets = exact_percentiles(
        objects,
        keys,
        "size_bytes",
        {"median_bytes": 50},
        aggregates,
        slice_width=256 * KIB,
    )
    return datasets.select(
        *keys,
        "objects",
        "total_bytes",
        "median_bytes",
        "small_objects",
        "reads",
        "small_reads"
    )


def reads_by_tier(stored_objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare stored and downloaded volume per dataset and access tier.

    ``turnover`` is the ratio of bytes read to bytes stored. A high value in a low-cost tier means the data
    is not actually cold; a value near 0 in an expensive tier means the owner pays for unused performance.
    """
    return (
        _with_downloads(stored_objects, requests)
        .groupBy("account", "dataset", "access_tier")
        .agg(
            count("*").alias("objects"),
            F.sum("size_bytes").alias("stored_bytes"),
            count("downloads").alias("read_objects"),
            sum_or_zero("downloads").alias("reads"),
            sum_or_zero("downloaded_bytes").alias("read_bytes"),
        )
        .withColumn("turnover", try_divide("read_bytes", "stored_bytes"))
    )


def data_age_at_read(requests: DataFrame, stored_objects: DataFrame) -> DataFrame:
    """Bucket each account's downloads by time since the object's last write, taken from the log or the object listing."""
    log_events = requests.filter(
        is_operation(*DOWNLOADS, *COMMITS) & succeeded() & has_time() & has_object()
    ).select(
        *_OBJECT_KEYS,
        "request_micros",
        is_operation(*DOWNLOADS).alias("is_read"),
        "response_body_size"
    )
    listing_events = stored_objects.select(
        *_OBJECT_KEYS,
        unix_micros("last_modified").alias("request_micros"),
        lit(False).alias("is_read")
    )
    is_read = col("is_read")
    per_timestamp = compute_running_aggregates(
        log_events.unionByName(listing_events, allowMissingColumns=True),
        _OBJECT_KEYS,
        "request_micros",
        {"written": RunningAggregate(F.max, when(~is_read, col("request_micros")))},
        [
            count_if(is_read).alias("reads"),
            sum_or_zero(when(is_read, col("response_body_size"))).alias("read_bytes"),
        ],
    )
    age = col("request_micros") - col("written")
    band = when(age.isNull(), "unknown")
    for name, upper_bound in AGE_BANDS.items():
        band = band.when(age < upper_bound, name)
    return (
        per_timestamp.filter(col("reads") > 0)
        .groupBy("account", band.otherwise("older").alias("age_band"))
        .agg(F.sum("reads").alias("reads"), F.sum("read_bytes").alias("read_bytes"))
    )


def _tier_price_premiums(tier_prices: DataFrame, target_tier: str) -> DataFrame:
    """Return the ``premium`` of each ``access_tier``: its price per GiB-month minus that of ``target_tier``."""
    price = col("price_per_gib_month")
    target_price = (
        tier_prices.filter(col("access_tier") == target_tier)
        .select(F.min(price))
        .scalar()
    )
    return broadcast_if_small(
        tier_prices.select("access_tier", (price - target_price).alias("premium"))
    )


def _with_downloads(stored_objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each object's ``dataset``, plus ``downloads`` and ``downloaded_bytes`` (null if never downloaded)."""
    downloads = (
        requests.filter(is_download())
        .groupBy(*_OBJECT_KEYS)
        .agg(
            count("*").alias("downloads"),
            F.sum("response_body_size").alias("downloaded_bytes"),
        )
    )
    return stored_objects.join(downloads, _OBJECT_KEYS, "left").withColumn(
        "dataset", dataset("object_path")
    )
