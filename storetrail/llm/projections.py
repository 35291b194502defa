"""Detect near-duplicate embeddings by counting collisions in sorted projections (based on Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. A vector collides with those in
a window centred on it. A pair at the threshold has a known collision probability, so the binomial distribution gives
the minimum collision count for the target recall. Exact cosine similarity is computed only for pairs that reach it.

A window covers a fixed fraction of the vectors, so large labels are first partitioned into cells by random-hyperplane
LSH, using as many independent hash tables as the recall requires. At a threshold of 0.93 the cost grows as n^1.18.
Tables are searched in small batches, so shuffle disk usage does not grow with the number of tables.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    count,
    exists,
    forall,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from storetrail.llm.arrays import segment_offsets
from storetrail.llm.corpus import snapshot_and_free_shuffle
from storetrail.llm.linking import (
    binomial_lower_bound,
    cluster_block,
    replicate_to_tiles,
    smallest_reachable,
)
from storetrail.operators.joins import broadcast_if_small, join_groups
from storetrail.session import shuffle_partitions
from storetrail.workspace import snapshot

# Window half-width, as a multiple of the distance between a pair at the threshold.
_WINDOW_RADIUS = 1.5

_VECTOR_SPACE_KEYS = ("label", "dimensions")
_CELL_KEYS = (*_VECTOR_SPACE_KEYS, "table", "code")


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. A pair at exactly the cosine ``threshold`` is found with probability ``recall``.

    Each shuffle replicates the vectors ``tables_at_once`` times. This affects disk usage but never the result.
    """

    threshold: float = 0.93
    recall: float = 0.995
    projections: int = 48
    cell_vectors: int = 1024
    tables_at_once: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (self.projections, self.cell_vectors, self.tables_at_once)
        if not (0 < self.threshold < 1 and 0 < self.recall < 1 and min(sizes) > 0):
            raise ValueError(
                "Threshold and recall must lie between 0 and 1, and the sizes must be positive."
            )

    @property
    def miss(self) -> float:
        """False-negative rate allowed at the threshold for each stage: cell assignment and collision counting."""
        return (1 - self.recall) / 2

    @property
    def reach(self) -> float:
        """Half-width of the collision window."""
        return _WINDOW_RADIUS * math.sqrt(2 - 2 * self.threshold)

    @property
    def collisions_needed(self) -> int:
        """Minimum collision count to verify a pair. Its projected difference is its distance times a standard normal."""
        return binomial_lower_bound(
            self.projections, math.erf(_WINDOW_RADIUS / math.sqrt(2)), self.miss
        )

    def tables(self, num_planes: int) -> int:
        """Return the number of hash tables needed for a pair at the threshold to share a cell at least once."""
        split_probability = 1 - (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(math.log(self.miss) / math.log(split_probability))
            if num_planes
            else 1
        )


def embedding_duplicates(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity, in float64, meets the threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows directly linked),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has that id).

    A row has no links if its id or label is null, or its vector is null, empty, zero, or contains a null or
    non-finite value. Vectors of different lengths never link. Duplicate rows link to each other.
    Different vectors must not share an id; if they do, they share a component and their link counts may be combined.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    vector = F.col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    is_valid = (
        has_keys & is_finite & exists(vector, lambda value: value != 0)
    ).eqNullSafe(True)
    rows = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
    # Join rows back to their distinct vector on a 128-bit hash to avoid shuffling the vectors.
    digest = struct(*(xxhash64(lit(seed), vector) for seed in (0, 1))).alias("digest")

    grouped = rows.filter(is_valid).groupBy("label", "embedding")
    distinct = snapshot_and_free_shuffle(
        grouped.agg(F.min("vec_id").alias("node"), count("*").alias("copies")),
        "vectors",
    )
    links = _find_links(distinct.withColumn("dimensions", size(vector)), config)
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = smallest_reachable(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    nodes = distinct.select("label", digest, "node", "copies").join(
        degrees.join(components, "node"), "node", "left"
    )

    component_id = coalesce("smallest", "node", "vec_id")
    return (
        join_groups(
            rows.filter(is_valid).select("vec_id", "label", digest),
            nodes,
            ["label", "digest"],
        )
        .unionByName(rows.filter(~is_valid).select("vec_id"), allowMissingColumns=True)
        .select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def collision_counts(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> np.ndarray:
    """Count at [i, j] the projections where point j is within ``radius`` of query i. Input rows are projections."""
    counts = np.zeros(
        (queries.shape[1], points.shape[1]), np.min_scalar_type(len(points))
    )
    ranks = np.empty(points.shape[1], np.min_scalar_type(2 * points.shape[1]))
    for centres, projection in zip(queries, points):
        order = np.argsort(projection)
        ranks[order] = np.arange(len(projection))
        start = np.searchsorted(projection, centres - radius, "left", order).astype(
            ranks.dtype
        )[:, None]
        end = np.searchsorted(projection, centres + radius, "right", order).astype(
            ranks.dtype
        )[:, None]
        # Unsigned subtraction wraps around for ranks before the window, so one comparison checks both bounds.
        counts += (ranks - start < end - start).view(np.uint8)
    return counts


def _find_links(distinct: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per tile and linked ``node``, with its count of linked rows and its local component ``root``."""
    num_planes = greatest(ceil(log2(count("*") / config.cell_vectors)), lit(0))
    spaces = snapshot(
        distinct.groupBy(*_VECTOR_SPACE_KEYS).agg(num_planes.alias("planes")), "spaces"
    )
    table_ids = range(config.tables(spaces.agg(F.max("planes")).first()[0] or 0))
    vectors = join_groups(distinct, broadcast_if_small(spaces), _VECTOR_SPACE_KEYS)

    # Hyperplanes cannot separate a tight cluster, so cell size is unbounded. Search oversized cells block by block.
    required_blocks = ceil(count("*") / (2 * config.cell_vectors))
    cell_sizes = (
        _assign_cells(vectors, config, table_ids)
        .groupBy(*_CELL_KEYS)
        .agg(required_blocks.alias("blocks"))
    )
    oversized_cells = broadcast_if_small(
        snapshot_and_free_shuffle(cell_sizes.filter("blocks > 1"), "crowded")
    )
    num_blocks = coalesce("blocks", lit(1))

    def search_tables(table_batch: Sequence[int]) -> DataFrame:
        assigned = _assign_cells(vectors, config, table_batch).join(
            oversized_cells, list(_CELL_KEYS), "left"
        )
        links = (
            replicate_to_tiles(assigned, pmod(xxhash64("node"), num_blocks), num_blocks)
            .repartition(shuffle_partitions(distinct.sparkSession), *_CELL_KEYS, "tile")
            .groupBy(*_CELL_KEYS, "tile")
            .applyInArrow(
                lambda tile: _link_tile(config, tile),
                "node bigint, root bigint, links bigint",
            )
        )
        return snapshot_and_free_shuffle(links, "findings")

    return reduce(
        DataFrame.union, map(search_tables, batched(table_ids, config.tables_at_once))
    )


def _assign_cells(
    vectors: DataFrame, config: SearchConfig, table_ids: Sequence[int]
) -> DataFrame:
    """Emit each vector and its cell ``code`` once per table its label needs. ``table_ids`` must be consecutive."""
    codes_udf = arrow_udf(
        lambda embeddings, planes: _cell_codes(config, table_ids, embeddings, planes),
        "array<bigint>",
    )
    assigned = vectors.select(
        "*", posexplode(codes_udf("embedding", "planes")).alias("table", "code")
    )
    return assigned.withColumn("table", F.col("table") + table_ids[0])


def _cell_codes(
    config: SearchConfig,
    table_ids: Sequence[int],
    vectors: pa.Array,
    plane_counts: pa.Array,
) -> pa.Array:
    shapes = np.stack(
        [pc.list_value_length(vectors).to_numpy(), plane_counts.to_numpy()], axis=1
    )
    codes = np.zeros((len(shapes), len(table_ids)), np.int64)
    used = np.zeros((len(shapes), len(table_ids)), bool)
    for dimensions, num_planes in np.unique(shapes, axis=0).tolist():
        rows = np.flatnonzero((shapes == (dimensions, num_planes)).all(axis=1))
        matrix = _scale_vectors(vectors.take(rows))
        for col, table_id in enumerate(table_ids):
            if table_id < config.tables(num_planes):
                codes[rows, col], used[rows, col] = (
                    _hyperplane_bits(config, table_id, num_planes, matrix),
                    True,
                )
    return pa.ListArray.from_arrays(segment_offsets(used.sum(axis=1)), codes[used])


def _hyperplane_bits(
    config: SearchConfig, table_id: int, num_planes: int, matrix: np.ndarray
) -> np.ndarray:
    """Hash each row of ``matrix`` to an integer with one sign bit per hyperplane of the given table."""
    normals = np.random.default_rng([config.seed, 1, table_id]).standard_normal(
        (matrix.shape[1], num_planes)
    )
    return (matrix @ normals > 0) @ (1 << np.arange(num_planes))


def _link_tile(config: SearchConfig, tile: pa.Table) -> pa.Table:
    """Find links within one block or between two blocks, skipping pairs that share a cell in an earlier table."""
    nodes, copies, block, partner = (
        tile[name].to_numpy() for name in ("node", "copies", "block", "partner")
    )
    vectors = _scale_vectors(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    directions = np.random.default_rng([config.seed, 0]).standard_normal(
        (config.projections, vectors.shape[1])
    )
    projected = directions @ vectors.T / norms

    queries = np.flatnonzero(block <= partner)
    points = np.flatnonzero(block >= partner)
    is_candidate = (
        collision_counts(projected[:, queries], projected[:, points], config.reach)
        >= config.collisions_needed
    )
    if block[0] == partner[0]:
        is_candidate &= nodes[:, None] < nodes
    query_mask = is_candidate.any(axis=1)
    point_mask = is_candidate.any(axis=0)
    queries = queries[query_mask]
    points = points[point_mask]
    is_candidate = is_candidate[np.ix_(query_mask, point_mask)]
    for table_id in range(tile["table"][0].as_py()):
        earlier_codes = _hyperplane_bits(
            config, table_id, tile["planes"][0].as_py(), vectors
        )
        is_candidate &= earlier_codes[queries, None] != earlier_codes[points]

    adjacency = np.zeros((len(tile), len(tile)), bool)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        query = queries[row]
        candidates = points[is_candidate[row]]
        matches = candidates[
            vectors[candidates] @ vectors[query] / (norms[candidates] * norms[query])
            >= config.threshold
        ]
        adjacency[query, matches] = adjacency[matches, query] = True

    matched = np.flatnonzero(adjacency.any(axis=1))
    roots = matched[
        cluster_block(
            len(matched), lambda i, others: adjacency[matched[i], matched[others]]
        )
    ]
    link_counts = np.array([copies[adjacency[i]].sum() for i in matched], np.int64)
    return pa.table(
        {"node": nodes[matched], "root": nodes[roots], "links": link_counts}
    )


def _scale_vectors(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled losslessly by a power of 2 so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
