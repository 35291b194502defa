"""Running sums, minima and maxima ordered by a numeric column, such as time or byte offset.

A window partitioned only by key sorts a hot key in a single task. To avoid this, the ordering column is
bucketed into slices and the window is partitioned by key and slice. The contribution of the other slices
is computed from one summary row per slice and prepended to each slice as a carry-in row.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc, col, desc, lit

from storetrail.functions.numbers import floor_div
from storetrail.functions.times import MINUTE

# A task processes at most this time span of a key's history, or one summary row per slice.
TIME_SLICE = 5 * MINUTE


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running aggregate that applies ``combine`` (``F.sum``, ``F.min`` or ``F.max``) to ``value``.

    It covers positions up to the current one or, with ``ahead``, from the current one onwards. ``strict``
    excludes the current position. The result is null when there are no values to aggregate.
    """

    combine: Callable[[Column | str], Column]
    value: Column
    ahead: bool = False
    strict: bool = False


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, RunningAggregate],
    measures: Sequence[Column] = (),
    slice_width: int = TIME_SLICE,
) -> DataFrame:
    """Return one row per key and position, with the running ``aggregates`` for that key.

    Rows at the same position are aggregated before the shuffle, so large numbers of ties do not cause skew.
    ``measures`` are additional named aggregates computed per key and position.
    """
    positions_df = df.groupBy(*keys, position_col).agg(
        *_partial_aggregates(aggregates), *measures
    )
    return _accumulate(positions_df, df, keys, position_col, aggregates, slice_width)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, RunningAggregate],
    slice_width: int,
) -> DataFrame:
    """Add the running ``aggregates`` as columns. Positions must already be unique within each key."""
    positions_df = df.withColumns(
        {name: spec.value for name, spec in aggregates.items()}
    )
    return _accumulate(positions_df, df, keys, position_col, aggregates, slice_width)


def _partial_aggregates(aggregates: Mapping[str, RunningAggregate]) -> list[Column]:
    return [spec.combine(spec.value).alias(name) for name, spec in aggregates.items()]


def _accumulate(
    positions_df: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, RunningAggregate],
    slice_width: int,
) -> DataFrame:
    slice_id = floor_div(col(position_col), slice_width).alias("_slice")
    cross_slice_cols = {
        name: spec.combine(name).over(
            _running_window(keys, [], "_slice", spec.ahead, strict=True)
        )
        for name, spec in aggregates.items()
    }
    within_slice_cols = {
        name: spec.combine(name).over(
            _running_window(
                ["_slice", *keys], ["_own"], position_col, spec.ahead, spec.strict
            )
        )
        for name, spec in aggregates.items()
    }
    carry_in_df = (
        df.groupBy(*keys, slice_id)
        .agg(*_partial_aggregates(aggregates))
        .withColumns(cross_slice_cols)
        .filter(reduce(or_, (col(name).isNotNull() for name in aggregates)))
        .withColumn("_own", lit(False))
    )
    return (
        positions_df.select("*", slice_id, lit(True).alias("_own"))
        .unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(within_slice_cols)
        .filter("_own")
        .drop("_slice", "_own")
    )


def _running_window(
    partition_by: Sequence[str],
    order_prefix: Sequence[str],
    position_col: str,
    ahead: bool,
    strict: bool,
) -> WindowSpec:
    # Reverse the sort order to look ahead: Spark evaluates unbounded-following frames in quadratic time.
    sort_order = desc(position_col) if ahead else asc(position_col)
    frame_end = -1 if strict else Window.currentRow
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_prefix, sort_order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
