"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from storetrail.operators.joins import join_groups
from storetrail.workspace import snapshot

EDGES_PER_TASK = 500_000


def connected_components(
    graph: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in ``graph``, an undirected edge list (columns ``a`` and ``b``).

    Each component is identified by one of its nodes. Each iteration merges every node into its neighbour with
    the smallest hash. The graph shrinks by a constant factor each time, so even a chain converges in a
    logarithmic number of iterations. The neighbours of a high-degree node are only aggregated or joined, never
    collected into a list, and no task holds more than about ``edges_per_task`` edges.
    """
    mappings = []
    while True:
        edges = graph.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        edges = snapshot(edges, "edges")
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        star_edges = _contract_local_components(
            edges.repartition(num_partitions), seed=len(mappings)
        )
        if num_partitions == 1:
            break
        mappings.append(_select_representatives(star_edges, seed=len(mappings)))
        graph = _relabel_edges(
            _relabel_edges(star_edges, mappings[-1]), mappings[-1]
        ).filter("a <> b")

    components = star_edges.toDF("node", "component")
    for representatives in reversed(mappings):
        final_labels = components.toDF("component", "_final")
        components = join_groups(
            representatives, final_labels, ["component"], "left"
        ).select("node", coalesce("_final", "component").alias("component"))
    return components


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Snapshot an equivalent graph in which each partition-local component is a star centred on its min-hash node.

    The next contraction merges each star in one step, which avoids many iterations over a small remaining graph.
    """

    def emit_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            endpoints = pa.concat_arrays(
                [batch[endpoint] for endpoint in "ab" for batch in buffered]
            )
            hash_order = np.argsort(endpoints.field("draw").to_numpy())
            nodes = endpoints.field("name").take(hash_order).dictionary_encode()
            a, b = nodes.indices.to_numpy()[np.argsort(hash_order)].reshape(2, -1)
            parent = np.arange(len(nodes.dictionary))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"a": nodes.dictionary, "b": nodes.dictionary.take(parent)}
            )

    hashed_edges = edges.select(
        *(_priority(endpoint, seed).alias(endpoint) for endpoint in "ab")
    )
    return snapshot(hashed_edges.mapInArrow(emit_star_edges, edges.schema), "stars")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the node with the smallest hash among itself and its neighbours."""
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(_priority("a", seed), _priority("b", seed)).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["name"].alias("component"))


def _priority(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("name")
    )


def _relabel_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace the first endpoint of each edge with its representative, then swap the endpoints."""
    return (
        join_groups(edges, representatives.toDF("a", "_leader"), ["a"])
        .select("b", "_leader")
        .toDF("a", "b")
    )
