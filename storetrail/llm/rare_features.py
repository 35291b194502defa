"""Partition candidate groups by their rarest features (prefix filtering) without separating any matching pair.

Dissimilar documents can fill a bucket just by sharing a passage. With each document's features sorted rarest first
within the bucket, two documents have no overlap before their rarest shared feature, so they can only match if enough
weight remains from that feature onwards (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008). The common passage's
features sort last, where too little weight remains, so they generate no candidate pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, least, lit, when, xxhash64

from storetrail.llm.arrays import CHUNK_BYTES, chunk_bounds, segment_ids
from storetrail.llm.corpus import snapshot_and_free_shuffle, repartition_if_small
from storetrail.operators.joins import join_groups

_FEATURE_KEYS = ("group", "feature")


class OverlapConstraint(NamedTuple):
    """The feature overlap required for two members to match."""

    # Extracts a payload's distinct unsigned 64-bit features, with weights that sum to 1.
    features: Callable[[bytes], tuple[np.ndarray, np.ndarray]]
    # Whether two members could match, given each one's shared weight fraction. Must be non-decreasing in both.
    suffices: Callable[[Column, Column], Column]


def partition_by_rare_features(
    members: DataFrame, overlap: OverlapConstraint
) -> DataFrame:
    """Return ``group``, ``node`` and ``part`` so each ``stray`` row shares a partition with every match in its group.

    ``members`` has ``group``, ``node``, ``payload`` and the boolean ``stray``. A member may be in zero or more
    partitions. Features with identical members form a single partition. Input rows are deduplicated.
    Empty input returns an empty DataFrame.
    """
    schema = "group bigint, node bigint, stray boolean, feature bigint, weight double"
    members = repartition_if_small(
        members.select("group", "node", "stray", "payload").distinct()
    )
    features = members.mapInArrow(partial(_list_features, overlap.features), schema)
    shared_features = features.groupBy(*_FEATURE_KEYS).count().filter("count > 1")
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("group", "node").orderBy(desc("count"), "feature")
    )
    share, full_share = col("share"), lit(1.0)
    ranked = join_groups(features, shared_features, _FEATURE_KEYS).withColumn(
        "share", least(suffix_weight, full_share)
    )
    prefixes = snapshot_and_free_shuffle(
        ranked.filter(overlap.suffices(share, full_share)).drop("count", "weight"),
        "rare",
    )

    # The constraint must also hold against the best partner with this feature. Every pair must include a ``stray`` row.
    max_shares = prefixes.groupBy(*_FEATURE_KEYS).agg(
        F.max(share).alias("of_all"),
        F.max(when(col("stray"), share).otherwise(0)).alias("of_strays"),
    )
    partner_share = when(col("stray"), col("of_all")).otherwise(col("of_strays"))
    candidates = join_groups(prefixes, max_shares, _FEATURE_KEYS).filter(
        overlap.suffices(share, partner_share)
    )
    signatures = candidates.groupBy(*_FEATURE_KEYS).agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("name")
    )
    with_signatures = join_groups(
        candidates, signatures.filter("size > 1"), _FEATURE_KEYS
    )
    return with_signatures.select(
        "group", "node", xxhash64("group", "name").alias("part")
    ).distinct()


def _list_features(
    features: Callable[[bytes], tuple[np.ndarray, np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_bounds(batch["payload"], CHUNK_BYTES):
            feature_ids, weights = zip(
                *map(features, batch["payload"][start:end].to_pylist())
            )
            rows = batch.drop_columns("payload").take(
                start + segment_ids(list(map(len, feature_ids)))
            )
            rows = rows.append_column(
                "feature", pa.array(np.concatenate(feature_ids).view(np.int64))
            )
            yield rows.append_column("weight", pa.array(np.concatenate(weights)))
