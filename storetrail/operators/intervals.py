"""Sweep-line operations and range joins over half-open integer intervals in columns ``start`` and ``end``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from storetrail.functions.numbers import floor_div
from storetrail.operators.joins import join_in_tiles
from storetrail.operators.running import (
    TIME_SLICE,
    RunningAggregate,
    compute_running_aggregates,
)

# Each level of the grid has cells eight times as wide as the level below.
_BITS_PER_LEVEL = 3


def peak_overlap_counts(
    intervals: DataFrame, keys: Sequence[str], slice_width: int = TIME_SLICE
) -> DataFrame:
    """Return the peak overlap count (``open``) and the earliest interval start that reaches it (``at``).

    Produces one row per key and slice in which an interval starts. Each slice is swept independently. Intervals
    already open when it begins add a constant offset, computed from one summary row per earlier slice.
    """
    interval_counts = intervals.groupBy(*keys, "start", "end").agg(
        count("*").alias("copies")
    )
    slice_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("at", "change")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak_candidate = when(
        col("change") > 0, struct("_level", (-col("at")).alias("earliness"))
    )
    slices = (
        _boundary_events(interval_counts, keys, col("copies"))
        .withColumn("_slice", floor_div(col("at"), slice_width))
        .withColumn("_level", F.sum("change").over(slice_window))
        .groupBy("_slice", *keys)
        .agg(F.sum("change").alias("change"), F.max(peak_candidate).alias("peak"))
    )
    return (
        slices.withColumn(
            "_carried",
            coalesce(
                F.sum("change").over(_preceding_rows_window(keys, "_slice")), lit(0)
            ),
        )
        .filter(col("peak").isNotNull())
        .select(
            *keys,
            (-col("peak.earliness")).alias("at"),
            (col("peak._level") + col("_carried")).alias("open"),
        )
    )


def interval_coverage(
    intervals: DataFrame, keys: Sequence[str], slice_width: int
) -> DataFrame:
    """Return the number of ``intervals``, their ``total_length`` and the ``covered_length`` of their union per key.

    In start order, each interval contributes the length that extends past all earlier intervals. This is
    computed once within the slices where intervals start or end, and once for the full slices in between.
    """
    start = col("start")
    end = col("end")
    part_start = col("_begin")
    slice_no = col("_slice")
    last_part_start = greatest(start, floor_div(end - 1, slice_width) * slice_width)
    parts = (
        intervals.withColumn(
            "_begin", explode(array_distinct(array(start, last_part_start)))
        )
        .groupBy(*keys, "_begin")
        .agg(
            count_if(part_start == start).alias("intervals"),
            F.sum(when(part_start == start, end - start)).alias("total_length"),
            F.max(end).alias("end"),
        )
        .withColumn("_slice", floor_div(part_start, slice_width))
    )
    totals = [F.sum(name).alias(name) for name in ("intervals", "total_length")]
    slices = (
        parts.withColumn(
            "_reached",
            F.max(end).over(_preceding_rows_window(["_slice", *keys], "_begin")),
        )
        .groupBy("_slice", *keys)
        .agg(
            *totals,
            F.sum(
                _uncovered_length(part_start, least(end, (slice_no + 1) * slice_width))
            ).alias("_inside"),
            floor_div(F.max(end) - 1, slice_width).alias("_end_slice"),
        )
    )
    partial_slice_length = when(slice_no < col("_reached"), 0).otherwise(col("_inside"))
    full_slices_length = (
        _uncovered_length(slice_no + 1, col("_end_slice")) * slice_width
    )
    return (
        slices.withColumn(
            "_reached", F.max("_end_slice").over(_preceding_rows_window(keys, "_slice"))
        )
        .groupBy(*keys)
        .agg(
            *totals,
            F.sum(partial_slice_length + full_slices_length).alias("covered_length"),
        )
    )


def flatten(
    intervals: DataFrame, keys: Sequence[str], slice_width: int = TIME_SLICE
) -> DataFrame:
    """Split each key's overlapping intervals into disjoint segments.

    ``open`` counts the original intervals that cover a segment, and ``opened`` counts those that share its start.
    """
    segments = compute_running_aggregates(
        _boundary_events(intervals, keys, lit(1)),
        keys,
        "at",
        {
            "open": RunningAggregate(F.sum, col("change")),
            "end": RunningAggregate(F.min, col("at"), ahead=True, strict=True),
        },
        [count_if(col("change") > 0).alias("opened")],
        slice_width,
    )
    return segments.filter(col("open") > 0).withColumnRenamed("at", "start")


def join_points_to_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    """Join each point to the intervals with the same key that contain it, using an equi-join on grid cells.

    Each interval is binned into the coarsest grid whose cell width does not exceed its length, so it spans
    at most nine cells. Each point probes its cell at every grid level used by its key. Short intervals are
    therefore compared only with nearby points, and replication of long ones is bounded. Skewed cells are
    split across several tasks. Both inputs are read more than once.
    """
    log2_length = length(F.bin(col("end") - col("start"))) - 1
    with_level = intervals.withColumn(
        "_bits", log2_length - log2_length % _BITS_PER_LEVEL
    )
    binned = with_level.withColumn(
        "_cell", explode(sequence(_cell(col("start")), _cell(col("end") - 1)))
    )
    probes = points.join(
        with_level.select(*keys, "_bits").distinct(), list(keys)
    ).withColumn("_cell", _cell(col(at)))
    return (
        join_in_tiles(probes, binned, ["_cell", "_bits", *keys])
        .filter((col("start") <= col(at)) & (col(at) < col("end")))
        .drop("_bits", "_cell")
    )


def _boundary_events(
    intervals: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Emit two (``at``, ``change``) rows per interval: ``+weight`` at its start and ``-weight`` at its end."""
    events = array(
        struct(col("start").alias("at"), weight.alias("change")),
        struct(col("end").alias("at"), (-weight).alias("change")),
    )
    return intervals.select(*keys, inline(events))


def _preceding_rows_window(keys: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _uncovered_length(start: Column, end: Column) -> Column:
    return greatest(end - greatest(start, "_reached"), lit(0))


def _cell(position: Column) -> Column:
    return call_function("shiftright", position, col("_bits"))
