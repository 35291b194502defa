"""Bin-pack token pieces into sequences and report a lower bound on the sequence count.

Pieces are hash-partitioned into partitions of bounded size, so each follows the corpus's length distribution. Each
partition is packed with best-fit decreasing and compared with a lower bound from dual-feasible functions (Fekete and
Schepers, 2001). A packing that meets the bound is provably optimal. Partitions with an optimality gap have their
underfilled sequences reshuffled and repacked.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from storetrail.llm.corpus import unnest_columns, nest_columns
from storetrail.llm.tokens import SEQUENCE_TOKENS
from storetrail.session import shuffle_partitions
from storetrail.workspace import snapshot

PARTITION_PIECES = 40_000
SHUFFLE_ROUNDS = 3

# The lower bound evaluates each step function at each of the thresholds for discarding small pieces.
_NUM_STEP_FUNCTIONS = 24
_NUM_THRESHOLDS = 1024

_PLACEMENT_SCHEMA = """
    key bigint, length bigint, sequence_id bigint, offset bigint, has_room boolean,
    packing_round int, packing_partition int, partition_sequences bigint, partition_bound bigint"""


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
    exchanges: int = SHUFFLE_ROUNDS,
) -> DataFrame:
    """Assign each row of ``pieces``, by its ``length``, to a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` (contiguous from 0 in each sequence), plus an optimality certificate: the
    ``packing_round`` and ``packing_partition`` of the final placement, that partition's sequence count
    (``partition_sequences``) and its lower bound (``partition_bound``). Existing columns with these names are replaced.
    Reshuffling stops when all partitions are optimal, when a round saves no sequences, or after ``exchanges`` rounds.

    Duplicate rows are packed as separate pieces. Rows whose length is null, below 1 or above the capacity get nulls
    in the added columns. Pieces of equal length are placed in row order. Empty input returns an empty DataFrame.
    """
    keyed = snapshot(nest_columns(pieces, key=monotonically_increasing_id()), "pieces")
    length = col("row.length").cast("bigint")
    # Start with one sequence per piece. A sequence id is always the key of its first piece.
    pending = keyed.filter(length.between(1, capacity)).select(
        "key",
        length.alias("length"),
        col("key").alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
    )
    needs_repack = col("has_room") & (
        col("partition_sequences") > col("partition_bound")
    )
    is_first = col("offset") == 0
    num_pending_pieces = num_pending_sequences = pending.count()
    finalized = []
    for round_no in range(exchanges + 1):
        num_partitions = max(1, math.ceil(num_pending_pieces / partition_pieces))
        packed = snapshot(
            _shuffle_and_repack(pending, capacity, num_partitions, round_no), "packed"
        )
        num_sequences, num_pending_pieces, num_to_repack = packed.agg(
            *map(count_if, (is_first, needs_repack, is_first & needs_repack))
        ).first()
        if (
            round_no == exchanges
            or not num_pending_pieces
            or num_sequences == num_pending_sequences
        ):
            finalized.append(packed)
            break
        finalized.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack).select(pending.columns)
        num_pending_sequences = num_to_repack

    placements = reduce(DataFrame.unionByName, finalized).drop("length", "has_room")
    return unnest_columns(
        keyed.join(placements, "key", "left"),
        **{name: col(name) for name in placements.drop("key").columns},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence of packed ``token_pieces``: ``sequence_id``, ``length`` and concatenated ``ids``.

    ``doc_ids`` and ``offsets`` record where each piece starts, for masking attention between documents.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in order using best fit. Return each item's bin id (the index of the bin's first item) and offset."""
    bins_by_residual = defaultdict(list)
    residuals = []
    bin_ids = []
    offsets = []
    for item_idx, length in enumerate(lengths):
        best_idx = bisect_left(residuals, length)
        if best_idx == len(residuals):
            bin_id, residual = item_idx, capacity
        else:
            residual = residuals[best_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_idx]
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - residual)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual-feasible function transforms lengths so that any set that fits in one bin still fits, so the transformed
    total gives a bound. The first family drops pieces below a threshold and rounds up those leaving less than that free.
    The second rounds down to multiples of 1/k of a bin. Compositions of the two are also dual-feasible.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    steps = np.arange(1, _NUM_STEP_FUNCTIONS + 1)[:, None]
    scaled = sizes * (steps + 1)
    # Row 0 holds the original lengths. Row k is step function k, scaled so that a bin holds k * capacity.
    values = np.vstack(
        [
            sizes,
            np.where(
                scaled % capacity == 0, sizes * steps, scaled // capacity * capacity
            ),
        ]
    )
    scaled_capacity = np.vstack([[1], steps]) * capacity
    prefix_sums = np.pad(np.cumsum(values * counts, axis=1), ((0, 0), (1, 0)))
    thresholds = np.unique(
        np.linspace(0, capacity // 2, _NUM_THRESHOLDS + 1).astype(np.int64)
    )
    lo = np.searchsorted(sizes, thresholds)
    hi = np.searchsorted(sizes, capacity - thresholds, "right")
    num_large = counts.sum() - np.append(0, np.cumsum(counts))[hi]
    return int(
        (
            num_large
            + (prefix_sums[:, hi] - prefix_sums[:, lo] + scaled_capacity - 1)
            // scaled_capacity
        ).max()
    )


def _shuffle_and_repack(
    pieces: DataFrame, capacity: int, num_partitions: int, round_no: int
) -> DataFrame:
    """Hash-partition pieces by sequence id, salted with the round number, and repack each partition."""
    partition_id = pmod(
        xxhash64("sequence_id", lit(round_no)), lit(num_partitions)
    ).cast("int")
    assigned = pieces.withColumn("partition", partition_id)
    shuffled = assigned.repartitionById(
        min(num_partitions, shuffle_partitions(pieces.sparkSession)), "partition"
    )
    return shuffled.groupBy("partition").applyInArrow(
        lambda group: _pack_partition(capacity, round_no, group), _PLACEMENT_SCHEMA
    )


def _pack_partition(capacity: int, round_no: int, pieces: pa.Table) -> pa.Table:
    """Repack a partition with best-fit decreasing, keeping the existing packing if it uses fewer sequences."""
    pieces = pieces.sort_by([("length", "descending"), ("key", "ascending")])
    keys, lengths, sequence_ids, offsets, partition_ids = (
        column.to_numpy() for column in pieces.columns
    )
    first_item_idx, new_offsets = map(np.array, best_fit(lengths.tolist(), capacity))
    if (new_offsets == 0).sum() <= (offsets == 0).sum():
        sequence_ids = keys[first_item_idx]
        offsets = new_offsets
    unique_ids, bin_idx = np.unique(sequence_ids, return_inverse=True)
    constant_column = partial(np.full, len(keys))
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "has_room": np.bincount(bin_idx, lengths)[bin_idx] < capacity,
            "packing_round": constant_column(round_no, np.int32),
            "packing_partition": partition_ids,
            "partition_sequences": constant_column(len(unique_ids)),
            "partition_bound": constant_column(
                bin_count_lower_bound(lengths, capacity)
            ),
        }
    )
