"""Gaps-and-islands operators that split each key's history into runs and aggregate each run.

No operator here sorts an entire key in one task. Partial runs are first computed within time slices. Only
the first and last in a slice can belong to a longer run, so only those are merged across slices. Interior
runs pass through that step in a separate window partition, identified by ``_lane``.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    min_by,
    when,
)

from storetrail.functions.times import elapsed_micros, periods_since
from storetrail.operators.running import TIME_SLICE

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class Measure(NamedTuple):
    """A per-timestamp aggregate whose results are merged with ``combine`` (``F.sum``, ``F.min`` or ``F.max``)."""

    combine: Callable[[Column | str], Column]
    per_instant: Column


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return one row per key and session, starting a new session after inactivity longer than ``max_gap``.

    Each row has ``started_at``, ``ended_at`` and the additive aggregates in ``sums``. A session cannot break
    within a slice of width ``max_gap``, so each slice is a single partial session and needs no sorting.
    """
    partial_sessions_df = df.groupBy(
        *keys, periods_since(time_col, max_gap).alias("_slice")
    ).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *(aggregate.alias(name) for name, aggregate in sums.items()),
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    return (
        partial_sessions_df.withColumn(
            "_pause",
            elapsed_micros(lag("ended_at").over(cross_slice_window), "started_at"),
        )
        .withColumn(
            "_session", count_if(col("_pause") > max_gap).over(cross_slice_window)
        )
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("_session")
    )


def aggregate_segments(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_boundary: Column,
    measures: Mapping[str, Measure],
    *,
    closing: bool = False,
    slice_width: int = TIME_SLICE,
) -> DataFrame:
    """Split each key's rows at timestamps where ``is_boundary`` is true, and return ``measures`` per segment.

    ``border`` is the timestamp that starts the segment or, with ``closing``, ends it; all rows at that timestamp
    belong to the segment. It is null for rows before the first boundary or, with ``closing``, after the last.
    """
    nearest_agg, sort_order = (F.min, desc) if closing else (F.max, asc)
    merge_aggs = [
        measure.combine(name).alias(name) for name, measure in measures.items()
    ]

    per_timestamp_df = df.groupBy(*keys, time_col).agg(
        F.max(when(is_boundary, col(time_col))).alias("border"),
        *(measure.per_instant.alias(name) for name, measure in measures.items()),
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy(sort_order(time_col))
    boundary_cols = {
        "border": nearest_agg("border").over(slice_window),
        "_last": nearest_agg("border").over(
            slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
    }
    partial_segments_df = (
        per_timestamp_df.withColumn("_slice", periods_since(time_col, slice_width))
        .withColumns(boundary_cols)
        .groupBy(
            "_slice",
            *keys,
            "border",
            when(col("border") != col("_last"), col("_slice")).alias("_lane"),
        )
        .agg(*merge_aggs)
    )
    cross_slice_window = Window.partitionBy(*keys, "_lane").orderBy(
        sort_order("_slice"), col("border").isNotNull()
    )
    return (
        partial_segments_df.withColumn(
            "border", coalesce("border", nearest_agg("border").over(cross_slice_window))
        )
        .groupBy(*keys, "_lane", "border")
        .agg(*merge_aggs)
        .drop("_lane")
    )


def merge_contiguous_ranges(
    ranges_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_width: int = TIME_SLICE,
) -> DataFrame:
    """Deduplicate ranges and return one row per run of ranges that are contiguous when ordered by time.

    Ranges and runs both span ``first`` to ``last``, inclusive. Each run also has ``run_no`` (from 1 within
    the key), ``started_at``, ``ended_at`` and ``members`` (the number of ranges).
    """
    partial_run_no = col("_piece")
    interior_slice = col("_lane")
    slice_window = Window.partitionBy("_slice", *keys).orderBy(
        time_col, "first", "last"
    )
    run_count = count_if("_opens")
    partial_runs_df = (
        ranges_df.select(*keys, time_col, "first", "last")
        .distinct()
        .withColumn("_slice", periods_since(time_col, slice_width))
        .withColumn("_opens", _is_run_start(slice_window))
        .withColumns(
            {
                "_piece": run_count.over(slice_window),
                "_pieces": run_count.over(slice_window.rowsBetween(*_UNBOUNDED_FRAME)),
            }
        )
        .withColumn(
            "_lane",
            when(
                (partial_run_no > 1) & (partial_run_no < col("_pieces")), col("_slice")
            ),
        )
        .groupBy("_slice", *keys, "_piece", "_lane")
        .agg(*_run_bounds(time_col, time_col), count("*").alias("members"))
    )

    # Assign final numbers to each slice's first and last runs. The last one's increment includes the interior runs.
    cross_slice_window = Window.partitionBy(*keys, "_lane").orderBy("_slice", "_piece")
    new_run_count = when(
        partial_run_no == 1, _is_run_start(cross_slice_window).cast("int")
    ).otherwise(partial_run_no - 1)
    runs_df = (
        partial_runs_df.withColumn(
            "run_no",
            when(
                interior_slice.isNull(), F.sum(new_run_count).over(cross_slice_window)
            ).otherwise(partial_run_no),
        )
        .groupBy(*keys, "_lane", "run_no")
        .agg(
            *_run_bounds("started_at", "ended_at"),
            F.sum("members").alias("members"),
            F.min("_slice").alias("_slice"),
            min_by("_piece", "_slice").alias("_piece"),
        )
    )

    # Number the interior runs using the offset of their slice's boundary runs.
    run_offset = F.max(
        when(interior_slice.isNull(), col("run_no") - partial_run_no)
    ).over(Window.partitionBy("_slice", *keys))
    return runs_df.withColumn("run_no", partial_run_no + run_offset).drop(
        "_slice", "_piece", "_lane"
    )


def _is_run_start(window: WindowSpec) -> Column:
    return ~col("first").eqNullSafe(lag("last").over(window) + 1)


def _run_bounds(start_time_col: str, end_time_col: str) -> list[Column]:
    return [
        F.min(start_time_col).alias("started_at"),
        F.max(end_time_col).alias("ended_at"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
