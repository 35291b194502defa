"""Reports on upload patterns, concurrent writes and object lifetimes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    timestamp_micros,
    when,
)

from storetrail.functions.numbers import floor_div, sum_or_zero
from storetrail.functions.requests import (
    CREATES,
    DELETES,
    has_caller,
    has_object,
    has_time,
    in_category,
    request_interval,
    is_operation,
    succeeded,
)
from storetrail.functions.times import SECOND, elapsed_micros
from storetrail.operators.intervals import flatten, join_points_to_intervals
from storetrail.operators.joins import join_groups
from storetrail.operators.runs import Measure, aggregate_segments
from storetrail.workspace import snapshot

_OBJECT_KEYS = ("account", "object_path")


def upload_cycles(requests: DataFrame) -> DataFrame:
    """Return one row per file upload: a create, plus the appends and flushes up to the file's next create.

    ``unflushed`` flags uploads whose last append was never committed.
    """
    is_create, is_append, is_flush = (
        is_operation(name) for name in ("CreatePathFile", "AppendFile", "FlushFile")
    )
    events = requests.filter(
        (is_create | is_append | is_flush) & succeeded() & has_time() & has_object()
    )
    measures = {
        "appends": Measure(F.sum, count_if(is_append)),
        "flushes": Measure(F.sum, count_if(is_flush)),
        "appended_bytes": Measure(
            F.sum, sum_or_zero(when(is_append, col("request_body_size")))
        ),
        "last_flush_at": Measure(F.max, F.max(when(is_flush, col("request_time")))),
        "last_append_at": Measure(F.max, F.max(when(is_append, col("request_time")))),
    }
    return (
        aggregate_segments(events, _OBJECT_KEYS, "request_time", is_create, measures)
        .filter(col("border").isNotNull())
        .withColumnRenamed("border", "created_at")
        .withColumn(
            "unflushed",
            coalesce(col("last_append_at") > col("last_flush_at"), col("appends") > 0),
        )
        .drop("last_append_at")
    )


def object_lifetimes(requests: DataFrame) -> DataFrame:
    """Return one row per object lifetime, from creation to deletion (null if no delete is logged).

    Creates followed by the same delete belong to one lifetime, which starts at the earliest of them.
    """
    events = requests.filter(
        is_operation(*CREATES, *DELETES) & succeeded() & has_time() & has_object()
    )
    measures = {
        "created_at": Measure(
            F.min, F.min(when(is_operation(*CREATES), col("request_time")))
        )
    }
    return (
        aggregate_segments(
            events,
            _OBJECT_KEYS,
            "request_time",
            is_operation(*DELETES),
            measures,
            closing=True,
        )
        .filter(col("created_at").isNotNull())
        .select(*_OBJECT_KEYS, "created_at", col("border").alias("deleted_at"))
        .withColumn(
            "lifetime_seconds",
            floor_div(elapsed_micros("created_at", "deleted_at"), SECOND),
        )
    )


def overlapping_writes(requests: DataFrame) -> DataFrame:
    """Find caller pairs that wrote to the same object concurrently, with the overlap count and first overlap time.

    Overlaps are counted without materializing pairs of writes. Each caller's writes are converted to a step
    function of in-flight counts, and each write looks up the other callers' counts at its start time.
    """
    writer_keys = (*_OBJECT_KEYS, "caller_host")
    records = requests.filter(
        in_category("write") & (col("duration_ms") > 0) & has_caller() & has_time()
    )
    shared_objects = (
        records.filter(has_object())
        .select(*writer_keys)
        .distinct()
        .groupBy(*_OBJECT_KEYS)
        .count()
        .filter("count > 1")
    )
    writes = (
        join_groups(records, shared_objects, _OBJECT_KEYS, "left_semi")
        .groupBy(*writer_keys, "request_micros")
        .agg(F.max("duration_ms").alias("duration_ms"))
    )
    intervals = snapshot(
        flatten(writes.select(*writer_keys, *request_interval()), writer_keys), "writes"
    )
    write_starts = intervals.filter(col("opened") > 0).select(
        *_OBJECT_KEYS, col("caller_host").alias("starter"), col("start").alias("at")
    )
    caller = col("starter")
    other_caller = col("caller_host")
    # Writes with the same start time match in both directions, so count the overlap on one side only.
    double_counted = when(
        (col("at") == col("start")) & (caller < other_caller), col("opened")
    ).otherwise(0)
    return (
        join_points_to_intervals(write_starts, intervals, _OBJECT_KEYS, "at")
        .filter(caller != other_caller)
        .groupBy(
            *_OBJECT_KEYS,
            least(caller, other_caller).alias("caller_a"),
            greatest(caller, other_caller).alias("caller_b")
        )
        .agg(
            F.sum(col("open") - double_counted).alias("clashes"),
            timestamp_micros(F.min("at")).alias("first_clash_at"),
        )
    )
