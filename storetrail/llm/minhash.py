"""Near-duplicate detection using ProbMinHash (Ertl, 2020), LSH banding and exact verification.

A document is represented by its lowercased word shingles, each weighted 1 + ln(occurrences). Two documents are near
duplicates if their probability Jaccard similarity (Moulton and Jiang, 2018) meets a threshold. When no shingle
repeats, this equals the ordinary Jaccard similarity.

Exact duplicates are collapsed first. Documents that share a band and agree in enough signature slots form candidate
groups. Only then are texts shuffled, once, to their candidate group, where exact similarities are computed. Bands or
groups skewed by dissimilar documents that share a common passage are partitioned by rare slots or shingles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, least

from storetrail.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_ids,
    text_chunks,
    word_hashes,
)
from storetrail.llm.corpus import select_texts
from storetrail.llm.linking import (
    BLOCK_MEMBERS,
    Matches,
    binomial_lower_bound,
    smallest_reachable,
    spanning_links,
)
from storetrail.llm.rare_features import OverlapConstraint
from storetrail.operators.components import connected_components
from storetrail.operators.joins import broadcast_if_small, join_groups
from storetrail.operators.ranking import first_per_group
from storetrail.workspace import brief_snapshot

# Floating-point tolerances at the threshold, for the exact similarity and its single-precision upper bound.
_ROUNDING = 1e-9
_BOUND_ROUNDING = 1e-3

# Number of shingles per matrix multiplication when computing a block's shared weights.
_SHINGLES_PER_BATCH = 2048


class Shingles(NamedTuple):
    """A text's distinct shingles as sorted 64-bit hashes (``names``), with ``weights`` that sum to 1."""

    names: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Banding and signature comparison each have a false negative rate of at most ``miss`` for pairs exactly at the
    ``threshold``, and a much lower rate for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    slots: int = 128
    miss: float = 1e-4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.shingle_words > 0 and self.band_slots):
            raise ValueError(
                "The threshold must lie in (0, 1], with enough slots to miss no more than is allowed."
            )

    @property
    def band_slots(self) -> int:
        """The largest band size (fewest candidates) with a false negative rate within ``miss``, or 0 if none."""
        band_sizes = range(1, self.slots + 1)
        return max(
            (
                n
                for n in band_sizes
                if (1 - self.threshold**n) ** (self.slots // n) <= self.miss
            ),
            default=0,
        )

    def within_reach[Shares: (np.ndarray, Column)](
        self, s: Shares, t: Shares
    ) -> Shares:
        """Check whether a pair of documents with shared weight fractions ``s`` and ``t`` can meet the threshold.

        Their similarity is at most 1 / (1/s + 1/t - 1).
        """
        return s * t > (self.threshold - _BOUND_ROUNDING) * (s + t - s * t)


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``kept`` for every row of ``docs``.

    A class is a connected component of near duplicates. Its smallest id is the ``class_id`` and the document kept.
    A text shorter than a shingle counts as one shingle. Null texts and texts without words never match.
    Rows with a null id have no class and are kept. Rows that share an id are one document and get the same result.
    """
    classes = _find_duplicate_classes(
        docs, similarity, block_members
    ).withColumnRenamed("node", "doc_id")
    class_id = coalesce("smallest", "doc_id")
    return (
        docs.select(col("doc_id").cast("bigint"))
        .join(classes, "doc_id", "left")
        .select(
            "doc_id",
            class_id.alias("class_id"),
            class_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_classes`` keeps, unchanged."""
    duplicates = broadcast_if_small(
        _find_duplicate_classes(docs, similarity, BLOCK_MEMBERS).filter(
            "node <> smallest"
        )
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["node"], "left_anti")


def shingles_of(text: bytes, width: int) -> Shingles:
    """Return the weighted shingles of ``width`` words. Log scaling keeps frequently repeated lines from dominating."""
    words, _ = word_hashes([text.decode(errors="replace").lower().encode()])
    hashes = words
    for shift in range(1, min(width, len(words))):
        hashes = hashes[:-1] * GOLDEN_GAMMA + words[shift:]
    hashes, counts = np.unique(mix64(hashes), return_counts=True)
    weights = 1 + np.log(counts)
    return Shingles(hashes, weights / weights.sum())


def compute_signatures(documents: Sequence[Shingles], num_slots: int) -> np.ndarray:
    """Return a signature of ``num_slots`` 32-bit shingle hashes per document.

    Two signatures agree in a slot with probability equal to the documents' similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random slot, and each
    slot keeps the earliest shingle. A process stops once it is later than the first arrival in every slot, so the
    cost per document is about shingles + slots * ln(slots) rather than shingles * slots.
    """
    hashes, weights = map(np.concatenate, zip(*documents))
    doc_indices = segment_ids([len(document.names) for document in documents])
    last_times = np.zeros(len(hashes))
    # Positive floats sort like their bit patterns, so a single integer minimum finds the smallest (time, hash) pair.
    first_arrivals = np.full(
        (len(documents), num_slots), np.iinfo(np.uint64).max, np.uint64
    )
    num_draws = 0
    while len(hashes):
        steps = (
            np.arange(num_draws, num_draws + 1 + num_draws // 4, dtype=np.uint64) + 1
        )
        random_bits = mix64(hashes + steps[:, None] * GOLDEN_GAMMA)
        times = (
            last_times
            - np.cumsum(np.log(((random_bits >> 32) + 0.5) / 2**32), axis=0) / weights
        )
        arrivals = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | hashes >> 32
        )
        slot = ((random_bits & 0xFFFFFFFF) * num_slots >> 32).view(np.int64)
        np.minimum.at(
            first_arrivals.ravel(),
            (doc_indices * num_slots + slot).ravel(),
            arrivals.ravel(),
        )
        is_active = arrivals[-1] <= first_arrivals.max(axis=1)[doc_indices]
        hashes = hashes[is_active]
        weights = weights[is_active]
        doc_indices = doc_indices[is_active]
        last_times = times[-1, is_active]
        num_draws += len(steps)
    return first_arrivals.astype(np.uint32)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the probability Jaccard similarity: the sum over shared shingles i of 1 / sum_j max(x_j/x_i, y_j/y_i).

    After sorting by y / x, the first ratio is the maximum for all earlier shingles and the second for all later ones.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.names, right.names, assume_unique=True, return_indices=True
    )
    x = left.weights[left_indices]
    y = right.weights[right_indices]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    return float((1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y)).sum())


def _find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig, block_members: int
) -> DataFrame:
    """Return each ``node`` that has a duplicate, with the ``smallest`` id in its class."""
    texts = select_texts(docs.filter(col("doc_id").isNotNull()))
    schema = "node bigint, digest binary, payload binary, bands array<bigint>"
    with (
        brief_snapshot(
            texts.mapInArrow(partial(_sketch, similarity), schema), "sketches"
        ) as sketches,
        brief_snapshot(
            first_per_group(sketches, ["digest"], ["node"]), "originals"
        ) as unique_sketches,
    ):
        exact_matches = sketches.select("digest", col("node").alias("a")).join(
            unique_sketches.select("digest", col("node").alias("b")), "digest"
        )
        candidate_groups = broadcast_if_small(
            _find_candidate_groups(unique_sketches, similarity, block_members)
        )
        with brief_snapshot(
            texts.toDF("node", "payload").join(candidate_groups, "node"), "neighbours"
        ) as candidates:
            overlap = OverlapConstraint(
                partial(shingles_of, width=similarity.shingle_words),
                similarity.within_reach,
            )
            verified_links = spanning_links(
                candidates, partial(_text_matcher, similarity), block_members, overlap
            )
            return smallest_reachable(
                verified_links.unionByName(
                    exact_matches.select("a", "b").filter("a <> b")
                )
            )


def _find_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig, block_members: int
) -> DataFrame:
    """Assign a candidate ``group`` to each ``node`` that shares a band and enough signature slots with another."""
    banded = sketches.select("node", explode("bands").alias("group"))
    collisions = join_groups(
        banded,
        banded.groupBy("group").count().filter("count > 1"),
        ["group"],
        "left_semi",
    )
    min_matching_slots = binomial_lower_bound(
        similarity.slots, similarity.threshold, similarity.miss
    )
    matcher = partial(_signature_matcher, min_matching_slots)
    overlap = _signature_overlap(min_matching_slots / similarity.slots)
    with brief_snapshot(
        collisions.join(sketches.select("node", "payload"), "node"), "candidates"
    ) as candidates:
        return connected_components(
            spanning_links(candidates, matcher, block_members, overlap)
        ).toDF("node", "group")


def _sketch(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shingle digest, signature (two bytes per slot) and band hashes of each text that contains words."""
    band_slots = similarity.band_slots
    salts = (
        np.arange(similarity.slots // band_slots * band_slots, dtype=np.uint64) << 32
    )
    for chunk in text_chunks(batches):
        documents = [
            shingles_of(text, similarity.shingle_words)
            for text in chunk["text"].to_pylist()
        ]
        nonempty_indices = [
            index for index, document in enumerate(documents) if len(document.names)
        ]
        if nonempty_indices:
            documents = [documents[index] for index in nonempty_indices]
            signatures = compute_signatures(documents, similarity.slots)
            bands = (
                mix64(signatures[:, : len(salts)] | salts)
                .reshape(len(signatures), -1, band_slots)
                .sum(axis=2)
            )
            yield pa.record_batch(
                {
                    "node": chunk["doc_id"].take(nonempty_indices),
                    "digest": [
                        xxhash.xxh3_128_digest(b"".join(document))
                        for document in documents
                    ],
                    "payload": [row.tobytes() for row in signatures.astype(np.uint16)],
                    "bands": list(bands.view(np.int64)),
                }
            )


def _signature_matcher(needed: int, payloads: Sequence[bytes]) -> Matches:
    signatures = np.frombuffer(b"".join(payloads), np.uint16).reshape(len(payloads), -1)
    return (
        lambda index, candidates: (signatures[candidates] == signatures[index]).sum(
            axis=1, dtype=np.uint16
        )
        >= needed
    )


def _signature_overlap(min_fraction: float) -> OverlapConstraint:
    """Require signatures to agree in at least ``min_fraction`` of their slots. Features are (slot, value) pairs."""

    def extract_features(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
        signature = np.frombuffer(payload, np.uint16)
        return np.arange(len(signature), dtype=np.uint64) << 16 | signature, np.full(
            len(signature), 1 / len(signature)
        )

    return OverlapConstraint(
        extract_features, lambda s, t: least(s, t) >= min_fraction - _ROUNDING
    )


def _text_matcher(similarity: SimilarityConfig, texts: Sequence[bytes]) -> Matches:
    documents = [shingles_of(text, similarity.shingle_words) for text in texts]
    shared = _shared_weights(documents)

    def matches(index: int, candidates: np.ndarray) -> np.ndarray:
        is_match = similarity.within_reach(
            shared[index, candidates], shared[candidates, index]
        )
        exact_scores = [
            probability_jaccard(documents[index], documents[candidate])
            for candidate in candidates[is_match]
        ]
        is_match[is_match] = np.array(exact_scores) >= similarity.threshold - _ROUNDING
        return is_match

    return matches


def _shared_weights(documents: Sequence[Shingles]) -> np.ndarray:
    """Return a matrix where [i, j] is document i's total weight on the shingles it shares with another document j."""
    hashes, weights = map(np.concatenate, zip(*documents))
    doc_indices = segment_ids([len(document.names) for document in documents])
    _, shingle_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = counts[shingle_ids] > 1
    doc_indices = doc_indices[is_shared]
    weights = weights[is_shared]
    columns = np.cumsum(counts > 1)[shingle_ids[is_shared]] - 1
    shared = np.zeros((len(documents), len(documents)), np.float32)
    num_columns = np.count_nonzero(counts > 1)
    for start in range(0, num_columns, _SHINGLES_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        batch_weights = np.zeros(
            (len(documents), min(_SHINGLES_PER_BATCH, num_columns - start)), np.float32
        )
        batch_weights[doc_indices[in_batch], columns[in_batch] - start] = weights[
            in_batch
        ]
        shared += batch_weights @ np.sign(batch_weights).T
    return shared
