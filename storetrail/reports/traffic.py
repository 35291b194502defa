"""Reports on traffic volume by time, account, directory and object."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    floor,
    grouping_id,
    lit,
    map_from_entries,
    octet_length,
    replace,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from storetrail.functions.numbers import sum_or_zero
from storetrail.functions.requests import (
    category_counts,
    is_download,
    failed,
    has_object,
    has_time,
    read_bytes,
    written_bytes,
)
from storetrail.functions.times import (
    WEEK,
    Instant,
    hour_of_week,
    hour_start,
    timestamp_literal,
    utc_date,
    in_time_window,
)
from storetrail.operators.quantiles import exact_percentiles
from storetrail.operators.ranking import with_global_row_number, top_per_group


def time_ordered_log(requests: DataFrame) -> DataFrame:
    """Assign each request a global ``row_position`` ordered by time, with null timestamps first."""
    order_by = ("request_time", "correlation_id", "account", "operation_name")
    return with_global_row_number(requests.select(*order_by), order_by, "row_position")


def hourly_traffic_profile(requests: DataFrame) -> DataFrame:
    """Compute requests, failures, bytes read and exact duration percentiles per account, hour and operation."""
    keys = ("account", "hour_start", "operation_name")
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    aggregates = {
        "requests": count("*"),
        "failed": count_if(failed()),
        "read_bytes": read_bytes(),
    }
    hourly = requests.withColumn("hour_start", hour_start("request_time"))
    return exact_percentiles(
        hourly, keys, "duration_ms", percentiles, aggregates
    ).select(
        *keys,
        "requests",
        "failed",
        (col("failed") / col("requests")).alias("error_share"),
        "read_bytes",
        *percentiles,
    )


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Roll up requests, distinct callers and bytes by day, account and share, with a grand total.

    The log is pre-aggregated to one row per caller and day before the rollup expands it to four levels.
    """
    keys = ("share_name", "account", "request_date")
    per_caller = (
        requests.withColumn("request_date", utc_date("request_time"))
        .groupBy(*keys, "caller_host")
        .agg(
            count("*").alias("requests"),
            read_bytes().alias("read_bytes"),
            written_bytes().alias("written_bytes"),
        )
    )
    level = lit(["day", "account", "share", "total"])[bit_count(grouping_id())]
    totals = per_caller.rollup(*keys).agg(
        level.alias("rollup_level"),
        F.sum("requests").alias("requests"),
        count_distinct("caller_host").alias("callers"),
        F.sum("read_bytes").alias("read_bytes"),
        F.sum("written_bytes").alias("written_bytes"),
    )
    return totals.select(
        "rollup_level", *keys, "requests", "callers", "read_bytes", "written_bytes"
    )


def weekly_load_pattern(requests: DataFrame) -> DataFrame:
    """Count each account's reads, writes and deletes for all 168 hours of the week, including idle hours."""
    count_cols = ("reads", "writes", "deletes", "requests")
    per_account = (
        requests.filter(has_time())
        .groupBy("account", hour_of_week("request_time").alias("slot"))
        .agg(*category_counts(), count("*").alias("requests"))
        .groupBy("account")
        .agg(
            map_from_entries(collect_list(struct("slot", struct(*count_cols)))).alias(
                "slots"
            ),
            F.sum("requests").alias("account_requests"),
        )
    )
    slot = col("slot")
    reads, writes, deletes, slot_total = (
        coalesce(col("slots")[slot][name], lit(0)).alias(name) for name in count_cols
    )
    return per_account.withColumn(
        "slot", explode(sequence(lit(0), lit(7 * 24 - 1)))
    ).select(
        "account",
        (floor(slot / 24) + 1).cast("int").alias("iso_weekday"),
        (slot % 24).alias("hour_of_day"),
        reads,
        writes,
        deletes,
        (slot_total / col("account_requests")).alias("load_share"),
    )


def week_over_week_change(requests: DataFrame, start: Instant) -> DataFrame:
    """Compare requests and callers per account and operation between the week beginning at ``start`` and the next."""
    is_second_week = col("request_time") >= timestamp_literal(start, WEEK)
    before = col("before")
    after = col("after")
    has_host = col("caller_host").isNotNull()
    return (
        requests.filter(in_time_window("request_time", start, 2 * WEEK))
        .groupBy("account", "operation_name", "caller_host")
        .agg(
            count_if(~is_second_week).alias("before"),
            count_if(is_second_week).alias("after"),
        )
        .groupBy("account", "operation_name")
        .agg(
            F.sum(before).alias("requests_before"),
            F.sum(after).alias("requests_after"),
            try_divide(F.sum(after) - F.sum(before), F.sum(before)).alias("growth"),
            count_if(has_host & (before == 0)).alias("new_callers"),
            count_if(has_host & (after == 0)).alias("lost_callers"),
        )
    )


def top_objects(requests: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` objects in each share by bytes downloaded."""
    objects = (
        requests.filter(is_download())
        .groupBy("share_name", "account", "object_path")
        .agg(
            count("*").alias("reads"),
            sum_or_zero("response_body_size").alias("read_bytes"),
            count_distinct("caller_host").alias("callers"),
        )
    )
    order_by = (desc("read_bytes"), "account", "object_path")
    return top_per_group(
        objects, ["share_name"], order_by, top_n, "object_rank"
    ).select(
        "share_name",
        "object_rank",
        "account",
        "object_path",
        "reads",
        "read_bytes",
        "callers",
    )


def directory_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate traffic and distinct objects recursively for every directory of each account, starting at ``/``.

    Requests are pre-aggregated per object before exploding to ancestor directories, which also avoids a distinct count.
    """
    objects = (
        requests.filter(has_object())
        .groupBy("account", "object_path")
        .agg(
            count("*").alias("requests"),
            *category_counts(),
            read_bytes().alias("read_bytes"),
        )
    )
    slash_count = octet_length("object_path") - octet_length(
        replace("object_path", lit("/"))
    )
    directory = concat(expr("substring_index(object_path, '/', depth + 1)"), lit("/"))
    return (
        objects.withColumn("depth", explode(sequence(lit(0), slash_count - 1)))
        .groupBy("account", directory.alias("directory_path"), "depth")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("requests", "reads", "writes", "deletes")
            ),
            count("*").alias("objects"),
            F.sum("read_bytes").alias("read_bytes"),
        )
    )


def rolling_working_set(
    requests: DataFrame, start: Instant, num_days: int
) -> DataFrame:
    """Count each account's daily, trailing 7-day and first-time downloaded objects for ``num_days`` dates from ``start``.

    Each object is reduced to the set of days it was read, limited to the reporting period and the six
    preceding days. Objects with the same access pattern are then counted together.
    """
    day_offset = datediff(utc_date("request_time"), utc_date(timestamp_literal(start)))
    access_patterns = (
        requests.filter(is_download() & has_time())
        .groupBy("account", "object_path")
        .agg(
            F.min(day_offset).alias("first_day"),
            sort_array(
                collect_set(when(day_offset.between(-6, num_days - 1), day_offset))
            ).alias("days"),
        )
        .groupBy("account", "first_day", "days")
        .agg(count("*").alias("objects"))
    )
    report_day = col("day")
    conditions = {
        "objects_1d": array_contains("days", report_day),
        "objects_7d": arrays_overlap("days", sequence(report_day - 6, report_day)),
        "new_objects": col("first_day") == report_day,
    }
    return (
        access_patterns.withColumn("day", explode(sequence(lit(0), lit(num_days - 1))))
        .groupBy(
            "account",
            date_add(utc_date(timestamp_literal(start)), report_day).alias(
                "request_date"
            ),
        )
        .agg(
            *(
                sum_or_zero(when(condition, col("objects"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
