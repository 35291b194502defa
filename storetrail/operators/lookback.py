"""Window functions with a bounded lookback."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from storetrail.functions.numbers import floor_div

# Slice width as a multiple of the lookback, so about one row in eight is replicated.
_LOOKBACKS_PER_SLICE = 8


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that depend only on preceding rows within ``lookback`` along ``order_by[0]``.

    Each key is partitioned into slices that are windowed independently, and rows near the end of a slice are
    replicated into the next. The window therefore contains every row within the lookback, and possibly older ones.
    Pre-aggregate rows that tie on ``order_by``: ties cannot be split across slices.
    """
    position = col(order_by[0])
    slice_width = _LOOKBACKS_PER_SLICE * max(lookback, 1)
    source_slice = floor_div(position, slice_width)
    replicated_df = df.withColumn(
        "_slice",
        explode(sequence(source_slice, floor_div(position + lookback, slice_width))),
    )
    window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    return (
        replicated_df.withColumns(build_columns(window))
        .filter(col("_slice") == source_slice)
        .drop("_slice")
    )


def trailing_sum(value_col: str, window: WindowSpec, length: int) -> Column:
    """Sum ``value_col`` over the trailing range ``(current - length, current]``.

    Computed as the difference of two cumulative sums, because Spark recomputes a sliding frame for each row.
    """
    cumulative_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_sum = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -length)
    )
    return cumulative_sum - coalesce(expired_sum, lit(0))
