"""Equi-joins that handle large inputs and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from storetrail.session import shuffle_partitions

MAX_BROADCAST_ROWS = 100_000

# Approximate number of rows per side in a tile (one pair of left and right salt buckets).
TILE_ROWS = 256


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if ``rows`` has at most ``max_rows`` rows. The input should be narrow and cheap to compute."""
    return broadcast(rows) if rows.offset(max_rows).isEmpty() else rows


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per key, using null-safe equality on ``keys``.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a shuffle,
    which an aggregate on the same keys does not. The null-safe comparison forces Spark to reshuffle it.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(groups.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a salted inner join for keys that may be skewed on both sides. Each side is read twice.

    A many-to-many key has small input but large output, which AQE cannot detect. Its rows are hashed into salt
    buckets on each side, and each pair of buckets (a tile) is joined independently. The partition count is fixed
    to stop Spark from coalescing the small tiles.
    """
    sides = {"_left": left, "_right": right}
    tagged_dfs = [
        df.select(*keys, lit(name).alias("_side")) for name, df in sides.items()
    ]
    bucket_counts = [
        ceil(count_if(col("_side") == name) / tile_rows).alias(f"{name}_bands")
        for name in sides
    ]
    skewed_keys_df = (
        DataFrame.union(*tagged_dfs)
        .groupBy(*keys)
        .agg(*bucket_counts)
        .filter("_left_bands * _right_bands > 1")
    )

    def salt_side(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        num_buckets, num_other_buckets = (
            coalesce(f"{name}_bands", lit(1)) for name in (side, other_side)
        )
        salted_df = join_groups(df, skewed_keys_df, keys, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), num_buckets).alias(side),
            explode(sequence(lit(0), num_other_buckets - 1)).alias(other_side),
        )
        return salted_df.repartition(shuffle_partitions(df.sparkSession), *keys, *sides)

    return (
        salt_side("_left", "_right")
        .join(salt_side("_right", "_left"), [*keys, *sides])
        .drop(*sides)
    )
