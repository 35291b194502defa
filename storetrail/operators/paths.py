"""Shortest distances from the sources of a directed graph."""

from contextlib import ExitStack
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, when

from storetrail.operators.joins import join_groups
from storetrail.workspace import brief_snapshot, snapshot

# Path lengths double indefinitely in a cycle that no source reaches; no valid path is this long.
_MAX_PATH_LENGTH = 2**31 - 1


def find_nearest_sources(edges_df: DataFrame) -> DataFrame:
    """Return ``node``, ``in_degree``, ``depth`` and ``source`` for the distinct edges ``tail`` -> ``head``.

    A source has no incoming edge. ``depth`` is the shortest distance from any source and ``source`` is the
    smallest source at that distance; both are null for unreachable nodes. ``edges_df`` is read more than once.

    Uses breadth-first search with pointer jumping. Once a node has a single incoming path, its outgoing edges
    are rewritten to begin at the start of that path. Chains halve in each iteration, so the iteration count is
    bounded by the maximum depth, and is roughly its logarithm for tree-like graphs. Completed paths leave the
    working set, and each iteration's snapshot is released once the next is written.
    """
    endpoints = array(
        struct(col("tail").alias("node"), lit(0).alias("fed")),
        struct(col("head").alias("node"), lit(1).alias("fed")),
    )
    nodes_df = (
        edges_df.select(inline(endpoints))
        .groupBy("node")
        .agg(F.sum("fed").alias("in_degree"))
    )
    is_source = col("in_degree") == 0
    tails_df = nodes_df.select(col("node").alias("tail"), is_source.alias("rooted"))
    paths_df = join_groups(edges_df, tails_df, ["tail"]).withColumn(
        "length", lit(1).cast("bigint")
    )

    settled_dfs, snapshot_stack = [], ExitStack()
    with snapshot_stack:
        for settled_depth in count(1):
            with snapshot_stack.pop_all():
                paths_df = snapshot_stack.enter_context(
                    brief_snapshot(_relax_paths(paths_df, settled_depth), "routes")
                )
            any_advanced, any_unrooted = paths_df.agg(
                bool_or("advanced"), bool_or(~col("rooted"))
            ).first()
            rooted_df, pending_df = paths_df.filter("rooted"), paths_df.filter(
                "NOT rooted"
            )
            if not (any_advanced and any_unrooted):
                settled_dfs.append(snapshot(rooted_df, "settled"))
                break
            # A path can only be extended if it ends where a pending path starts.
            pending_starts_df = pending_df.select(col("tail").alias("head")).distinct()
            settled_dfs.append(
                snapshot(
                    rooted_df.join(pending_starts_df, "head", "left_anti"), "settled"
                )
            )
            paths_df = pending_df.unionByName(
                rooted_df.join(pending_starts_df, "head", "left_semi")
            )

    paths_by_node = reduce(DataFrame.unionByName, settled_dfs).groupBy(
        col("head").alias("node")
    )
    shortest_paths_df = paths_by_node.agg(
        F.min(struct("length", "tail")).alias("way")
    ).select("node", "way.*")
    return nodes_df.join(shortest_paths_df, "node", "left").select(
        "node",
        "in_degree",
        when(is_source, 0).otherwise(col("length")).cast("int").alias("depth"),
        when(is_source, col("node")).otherwise(col("tail")).alias("source"),
    )


def _relax_paths(paths_df: DataFrame, settled_depth: int) -> DataFrame:
    """Run one relaxation step. ``rooted`` paths start at a source and are final up to length ``settled_depth``."""
    path = struct((~col("rooted")).alias("unrooted"), "length", "tail")
    incoming_df = paths_df.groupBy("head").agg(
        F.min(path).alias("way"), F.count("*").alias("ways")
    )
    best_incoming = col("way")
    can_extend = (col("ways") == 1) | (
        ~best_incoming["unrooted"] & (best_incoming["length"] <= settled_depth)
    )
    relaxed_path = when(
        can_extend,
        best_incoming.withField("length", best_incoming["length"] + col("length")),
    ).otherwise(path)
    return (
        join_groups(
            paths_df, incoming_df.withColumnRenamed("head", "tail"), ["tail"], "left"
        )
        .select(
            "head",
            relaxed_path.alias("route"),
            (~best_incoming["unrooted"]).alias("advanced"),
        )
        .filter(
            (col("route.tail") != col("head"))
            & (col("route.length") <= _MAX_PATH_LENGTH)
        )
        .groupBy("head", when(col("route.unrooted"), col("route.tail")))
        .agg(F.min("route").alias("route"), bool_or("advanced").alias("advanced"))
        .select(
            "route.tail",
            "head",
            (~col("route.unrooted")).alias("rooted"),
            "route.length",
            "advanced",
        )
    )
