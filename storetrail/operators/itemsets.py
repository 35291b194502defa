"""Level-wise frequent itemset mining with prefix filtering."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from storetrail.operators.joins import join_groups
from storetrail.workspace import snapshot

# Candidate generation for baskets larger than this is split across several tasks.
_ITEMS_PER_TILE = 256


def frequent_itemsets(
    basket_items: DataFrame, max_size: int, min_support: int = 2
) -> DataFrame:
    """Return the sorted ``items`` and support count (``baskets``) of each frequent itemset of size 2 to ``max_size``.

    ``basket_items`` has one row per distinct ``basket`` and ``item``, and is read more than once.

    Baskets are never expanded into all their subsets. Only frequent itemsets are extended, and each skips
    the largest basket that contains it: two itemsets that share two baskets must share one that is the
    largest for neither. The skipped basket is checked afterwards, so counts stay exact and the cost of a
    huge basket, such as a crawler's, is linear in its size.
    """
    if min_support < 2 or max_size < 2:
        raise ValueError(
            "A recurring set has at least two items and lies in at least two baskets."
        )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_size = join_groups(basket_items, basket_sizes, ["basket"]).select(
        struct("size", "basket").alias("basket"), "item"
    )
    basket_items = snapshot(with_size, "baskets")
    occurrences = basket_items.select(array("item").alias("items"), "basket")
    levels = [_filter_by_min_support(occurrences, min_support)]
    for size in range(1, max_size):
        occurrences = snapshot(
            _extend_candidates(occurrences, levels[-1], basket_items, size), "itemsets"
        )
        levels.append(_filter_by_min_support(occurrences, min_support))
    return reduce(DataFrame.unionByName, levels[1:]).select("items", "baskets")


def _filter_by_min_support(occurrences: DataFrame, min_support: int) -> DataFrame:
    support_counts = occurrences.groupBy("items").agg(
        count("*").alias("baskets"), F.max("basket").alias("largest")
    )
    return support_counts.filter(col("baskets") >= min_support)


def _extend_candidates(
    occurrences: DataFrame, frequent: DataFrame, basket_items: DataFrame, size: int
) -> DataFrame:
    """Extend occurrences of frequent itemsets with ``size`` items into occurrences of candidates with one more item."""
    extendable = (
        join_groups(occurrences, frequent, ["items"])
        .filter(col("basket") != col("largest"))
        .select(
            "basket",
            F.slice("items", 1, size - 1).alias("stem"),
            struct("largest", element_at("items", size).alias("item")).alias("tip"),
        )
    )
    num_tiles = ceil(col("basket.size") / _ITEMS_PER_TILE)
    left = extendable.withColumn(
        "tile", pmod(xxhash64("tip.item"), num_tiles)
    ).withColumnRenamed("tip", "left")
    right = extendable.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    ).withColumnRenamed("tip", "right")
    candidates = (
        left.join(right, ["basket", "stem", "tile"])
        .filter(col("left.item") < col("right.item"))
        .withColumn("items", concat("stem", array("left.item", "right.item")))
    )
    # Only the smaller of the two skipped baskets can hold a missed occurrence. It is known to contain one
    # of the two itemsets, so it is enough to check for the last item of the other.
    skipped_baskets = candidates.select(
        "items",
        least("left", "right")["largest"].alias("basket"),
        greatest("left", "right")["item"].alias("item"),
    )
    confirmed = skipped_baskets.distinct().join(basket_items, ["basket", "item"])
    return candidates.select("items", "basket").unionByName(
        confirmed.select("items", "basket")
    )
