"""Exact quantiles per group, computed from a histogram instead of collecting the group's values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from storetrail.operators.running import RunningAggregate, compute_running_aggregates


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sums: Mapping[str, Column],
    slice_width: int | None = None,
) -> DataFrame:
    """Return one row per key with the additive aggregates in ``sums`` and nearest-rank percentiles.

    ``percentiles`` maps output column names to percentages. Of the n non-null integers in ``value_col``, the
    p-th percentile is the one at rank ceil(p * n / 100); it is null if n is 0.

    A task processes one row per distinct value of a key. For a narrow value range, such as milliseconds
    up to a timeout, this does not grow with the key's row count. For wider ranges, set ``slice_width`` to
    cap the number of values per task, at the cost of reading ``df`` twice.
    """
    partial_sums = [aggregate.alias(name) for name, aggregate in sums.items()]
    if slice_width is None:
        histogram_df = _cumulative_histogram(df, keys, value_col, partial_sums)
    else:
        histogram_df = _sliced_cumulative_histogram(
            df, keys, value_col, partial_sums, slice_width
        )
    return histogram_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.min(
                when(col("_up_to") * 100 >= col("_size") * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def _cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, sums: Sequence[Column]
) -> DataFrame:
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("_count"), *sums
    )
    return histogram_df.withColumns(
        {
            "_up_to": F.sum("_count").over(cumulative_window),
            "_size": F.sum("_count").over(full_window),
        }
    )


def _sliced_cumulative_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sums: Sequence[Column],
    slice_width: int,
) -> DataFrame:
    non_null_flag = col(value_col).isNotNull().cast("bigint")
    counts = {
        "_up_to": RunningAggregate(F.sum, non_null_flag),
        "_above": RunningAggregate(F.sum, non_null_flag, ahead=True, strict=True),
    }
    histogram_df = compute_running_aggregates(
        df, keys, value_col, counts, sums, slice_width
    )
    return histogram_df.withColumn("_size", col("_up_to") + coalesce("_above", lit(0)))
