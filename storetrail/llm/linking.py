"""Cluster candidate groups into duplicate classes without materializing a row per pair.

Pairwise comparisons run only within a task, on a bounded block of a group's members. Each task emits just enough
links to connect the matching members.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from storetrail.llm.rare_features import OverlapConstraint, partition_by_rare_features
from storetrail.operators.components import connected_components
from storetrail.operators.joins import broadcast_if_small, join_groups
from storetrail.session import shuffle_partitions
from storetrail.workspace import snapshot

# Returns a boolean mask of the candidates that match one member. Both arguments are indices into the block.
Matches = Callable[[int, np.ndarray], np.ndarray]

# Builds a block's match function from its members' payloads.
Matcher = Callable[[Sequence[bytes]], Matches]

BLOCK_MEMBERS = 1024

# Payloads above this size count as multiple members when sizing blocks.
_MEMBER_BYTES = 2048

# Pivots, which are replicated to every block of a group, make up about 1/N of a block.
_PIVOT_SAMPLING_FACTOR = 16

# Up to this many blocks of unmatched members, comparing them with the whole group is cheaper than counting features.
_SMALL_GROUP_BLOCKS = 16

_CLUSTER_RESULT_SCHEMA = pa.schema(
    {"group": pa.int64(), "node": pa.int64(), "root": pa.int64(), "stray": pa.bool_()}
)


def spanning_links(
    members: DataFrame,
    matcher: Matcher,
    block_members: int = BLOCK_MEMBERS,
    overlap: OverlapConstraint | None = None,
) -> DataFrame:
    """Return links (``a``, ``b``) connecting exactly those ``members`` that match transitively within a group.

    ``members`` has columns ``group``, ``node`` and ``payload``, and is read more than once.

    Large groups are hash-partitioned into blocks, with a few pivots (``witness``) replicated to every block. Members
    connected to the largest pivot cluster are connected across the whole group, so many near-identical members take
    linear time. Only the remaining unmatched members (``stray``) are compared with all others, one pair of blocks
    per task. A pair is skipped only if it is already connected or cannot satisfy the ``overlap`` a match requires:
    groups with many unmatched members are first partitioned by rare features when that is cheaper. The connected
    components are the same either way.
    """
    members = members.withColumn(
        "room", greatest(octet_length("payload") / _MEMBER_BYTES, lit(1))
    )
    group_sizes = members.groupBy("group").agg(
        _count_blocks(lit(True), block_members).alias("blocks"),
        F.min("node").alias("first"),
    )
    multi_block_groups = snapshot(group_sizes.filter("blocks > 1"), "crowded")
    num_blocks = coalesce("blocks", lit(1))
    hash_bucket = pmod(xxhash64("group", "node"), num_blocks * _PIVOT_SAMPLING_FACTOR)
    is_pivot = (num_blocks > 1) & ((hash_bucket == 0) | (col("node") == col("first")))
    tiled = (
        members.join(broadcast_if_small(multi_block_groups), "group", "left")
        .withColumns({"home": hash_bucket % num_blocks, "witness": is_pivot})
        .withColumn(
            "tile",
            explode(
                when(is_pivot, sequence(lit(0), num_blocks - 1)).otherwise(
                    array("home")
                )
            ),
        )
    )
    clusters = snapshot(
        _shuffle_and_cluster(
            tiled, matcher, col("witness"), col("tile") == col("home")
        ),
        "findings",
    )

    unmatched = clusters.filter("stray")
    if unmatched.isEmpty():
        return _extract_links(clusters)
    pending_members = members.join(
        broadcast_if_small(unmatched.select("group").distinct()), "group", "left_semi"
    )
    root_flags = unmatched.groupBy("group", "node").agg(
        bool_or(col("node") == col("root")).alias("head")
    )
    pending_members = pending_members.join(
        root_flags, ["group", "node"], "left"
    ).withColumn("stray", col("head").isNotNull())
    return _extract_links(clusters).union(
        _link_unmatched_members(
            snapshot(pending_members, "strays"), matcher, block_members, overlap
        )
    )


def replicate_to_tiles(df: DataFrame, block: Column, num_partners: Column) -> DataFrame:
    """Replicate each row for each of the first ``num_partners`` blocks, adding a ``tile`` id for the block pair."""
    paired = df.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    tile = shiftleft(least("block", "partner").cast("bigint"), 32) + greatest(
        "block", "partner"
    )
    return paired.withColumn("tile", tile)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Return each ``node`` in ``links`` with the ``smallest`` node of its connected component."""
    components = connected_components(links)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return snapshot(
        join_groups(components, min_nodes, ["component"]).drop("component"), "classes"
    )


def binomial_lower_bound(trials: int, success_prob: float, miss_prob: float) -> int:
    """Return the largest k such that P(X < k) <= ``miss_prob``, for X ~ Binomial(``trials``, ``success_prob``)."""
    pmf = (
        math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        for k in range(trials)
    )
    return sum(cdf <= miss_prob for cdf in accumulate(pmf))


def cluster_block(size: int, matches: Matches) -> np.ndarray:
    """Cluster a block's first ``size`` members, returning the smallest index in each member's connected component."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = matches(frontier.pop(), unvisited)
            neighbors = unvisited[is_match]
            unvisited = unvisited[~is_match]
            roots[neighbors] = root
            frontier.extend(neighbors)
    return roots


def _link_unmatched_members(
    members: DataFrame,
    matcher: Matcher,
    block_members: int,
    overlap: OverlapConstraint | None,
) -> DataFrame:
    """Link each unmatched member (``stray``) to its matches in the group. ``head`` flags per-block cluster roots."""
    is_unmatched = col("stray")
    unmatched_blocks = col("loose")
    matched_blocks = col("tied")
    node_hash = xxhash64("node")
    group_sizes = members.groupBy("group").agg(
        _count_blocks(is_unmatched, block_members).alias("loose"),
        _count_blocks(~is_unmatched, block_members).alias("tied"),
    )
    group_sizes = snapshot(group_sizes, "sizes")
    links = []
    large_groups = group_sizes.filter(unmatched_blocks > _SMALL_GROUP_BLOCKS).select(
        "group",
        (
            unmatched_blocks * (unmatched_blocks + 2 * matched_blocks) * block_members
        ).alias("load"),
    )
    if overlap and not large_groups.isEmpty():
        split_groups, subgroup_members = _split_groups(
            members, large_groups, overlap, block_members
        )
        links.append(spanning_links(subgroup_members, matcher, block_members))
        group_sizes = group_sizes.join(split_groups, "group", "left_anti")

    block = when(is_unmatched, pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(node_hash, matched_blocks)
    )
    members_with_sizes = join_groups(
        members, broadcast_if_small(group_sizes), ["group"]
    )
    tiled = replicate_to_tiles(
        members_with_sizes,
        block,
        when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        ),
    )
    return reduce(
        DataFrame.union,
        links,
        _extract_links(_shuffle_and_cluster(tiled, matcher, lit(False), lit(False))),
    )


def _split_groups(
    members: DataFrame,
    groups: DataFrame,
    overlap: OverlapConstraint,
    block_members: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``groups`` that cost less to split than to tile (``load``), and their members keyed by subgroup."""
    members = members.join(broadcast_if_small(groups), "group", "left_semi")
    subgroups = snapshot(partition_by_rare_features(members, overlap), "parts").join(
        members, ["group", "node"]
    )
    # Near-identical members are linked in one pass, so the cluster roots determine how many tiles a subgroup needs.
    subgroup_cost = F.sum("room") * greatest(
        _count_blocks(col("head"), block_members), lit(1)
    )
    split_costs = (
        subgroups.groupBy("group", "part")
        .agg(subgroup_cost.alias("load"))
        .groupBy("group")
        .agg(F.sum("load").alias("parted"))
    )
    groups_to_split = groups.join(split_costs, "group", "left").filter(
        "coalesce(parted, 0) < load"
    )
    groups_to_split = broadcast_if_small(
        snapshot(groups_to_split.select("group"), "gaining")
    )
    regrouped = subgroups.join(groups_to_split, "group", "left_semi").select(
        col("part").alias("group"), "node", "payload"
    )
    return groups_to_split, snapshot(regrouped, "parted")


def _count_blocks(condition: Column, block_members: int) -> Column:
    """Return the number of blocks needed for the members that satisfy ``condition``."""
    num_blocks = ceil(F.sum(when(condition, col("room")).otherwise(0)) / block_members)
    return least(num_blocks, count_if(condition))


def _extract_links(clusters: DataFrame) -> DataFrame:
    return clusters.filter("node <> root").select(
        col("node").alias("a"), col("root").alias("b")
    )


def _shuffle_and_cluster(
    tiled: DataFrame, matcher: Matcher, is_pivot: Column, is_primary_tile: Column
) -> DataFrame:
    # Set the partition count explicitly, or Spark would coalesce tiles by data size, a poor proxy for compute cost.
    return (
        tiled.select(
            "group",
            "tile",
            is_pivot.alias("witness"),
            is_primary_tile.alias("at_home"),
            "node",
            "payload",
        )
        .repartition(shuffle_partitions(tiled.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile", desc("witness"), "node", "payload")
        .mapInArrow(
            partial(_cluster_tiles, matcher),
            "group bigint, node bigint, root bigint, stray boolean",
        )
    )


def _cluster_tiles(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    results = (
        result
        for _, tile in groupby(rows, itemgetter(0, 1))
        for result in _cluster_tile(matcher, tile)
    )
    for batch in batched(results, 10_000):
        yield pa.record_batch(list(zip(*batch)), schema=_CLUSTER_RESULT_SCHEMA)


def _cluster_tile(
    matcher: Matcher, tile: Iterator[tuple]
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield a tile's non-root and unmatched members. Pivots must come first, in the same order in every tile."""
    groups, _, is_pivot, is_primary_tile, nodes, payloads = zip(*tile)
    matches = matcher(payloads)
    roots = cluster_block(len(nodes), matches).tolist()
    pivot_root = (
        roots[np.bincount(cluster_block(sum(is_pivot), matches)).argmax()]
        if is_pivot[0]
        else None
    )
    for index, root in enumerate(roots):
        is_unmatched = is_primary_tile[index] and pivot_root not in (None, root)
        if is_unmatched or root != index:
            yield groups[0], nodes[index], nodes[root], is_unmatched
