"""Top-k selection, global ordering and ranking."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from storetrail.operators.running import RunningAggregate, with_running_aggregates
from storetrail.session import shuffle_partitions
from storetrail.workspace import snapshot

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before
    the shuffle, so each task shuffles at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Each task shuffles only one row per key, so hot keys do not cause skew."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str,
    lanes: int = 1024,
) -> DataFrame:
    """Keep all rows and flag the first per key in ``flag_col``. ``order_by`` must be unique within a key.

    Each key is salted into ``lanes`` buckets, and only the first row of each bucket is ranked across buckets.
    """
    is_first_in_bucket = (
        F.row_number().over(Window.partitionBy(*keys, "_lane").orderBy(*order_by)) == 1
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*order_by), lit(lanes)))
        .withColumn("_lane", when(~is_first_in_bucket, col("_lane")))
        .withColumn(flag_col, is_first_in_bucket & col("_lane").isNull())
        .drop("_lane")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], row_number_col: str
) -> DataFrame:
    """Add ``row_number_col`` with consecutive row numbers from 1, globally ordered by ``order_by``."""
    sorted_df = _range_partition_with_position(df, order_by).withColumn(
        "_block", shiftright("_place", _ROW_BITS).cast("int")
    )
    # Collects one row per shuffle partition, regardless of data size.
    partition_sizes = dict(sorted_df.groupBy("_block").count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ],
        dtype=np.int64,
    )
    index_in_partition = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.select(
        (lit(offsets)[col("_block")] + index_in_partition + 1).alias(row_number_col),
        *df.columns
    )


def rank_by_weight(
    df: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    tiebreakers: Sequence[Column | str],
) -> DataFrame:
    """Rank all rows within each key by descending weight, for groups of any size.

    Adds ``rank`` (from 1), ``weight_so_far`` (cumulative weight including the current row) and ``key_weight``.
    """
    aggregates = {
        "rank": RunningAggregate(F.sum, lit(1).cast("bigint")),
        "weight_so_far": RunningAggregate(F.sum, col(weight_col)),
        "_weight_left": RunningAggregate(
            F.sum, col(weight_col), ahead=True, strict=True
        ),
    }
    sorted_df = _range_partition_with_position(
        df, [*keys, desc(weight_col), *tiebreakers]
    )
    return (
        with_running_aggregates(sorted_df, keys, "_place", aggregates, 1 << _ROW_BITS)
        .withColumn(
            "key_weight", col("weight_so_far") + coalesce("_weight_left", lit(0))
        )
        .drop("_place", "_weight_left")
    )


def _range_partition_with_position(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into balanced range partitions and add ``_place``, which increases with ``order_by`` but has gaps.

    Ties are broken by input partition ID, so large groups of equal rows are split as well. The
    result is materialized because the partition boundaries are sampled and differ between runs.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        # Fix the partition count: Spark would otherwise coalesce by compressed size, which is tiny for equal rows.
        .repartitionByRange(
            shuffle_partitions(df.sparkSession), *order_by, "_origin"
        ).sortWithinPartitions(*order_by)
    )
    return snapshot(
        sorted_df.select(*df.columns, monotonically_increasing_id().alias("_place")),
        "sorted",
    )
