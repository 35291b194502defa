"""Tests for ProbMinHash and near-duplicate clustering against reference implementations."""

import math
from collections import Counter
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import least

from storetrail.llm.arrays import GOLDEN_GAMMA, mix64
from storetrail.llm.linking import (
    binomial_lower_bound,
    smallest_reachable,
    spanning_links,
)
from storetrail.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    probability_jaccard,
    shingles_of,
    compute_signatures,
)
from storetrail.llm.rare_features import OverlapConstraint, partition_by_rare_features
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_words,
    make_text,
)


def reference_probability_jaccard(first: str, second: str) -> float:
    def compute_weights(text):
        words = text.lower().split()
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        return Counter(
            {shingle: 1 + math.log(count) for shingle, count in counts.items()}
        )

    x = compute_weights(first)
    y = compute_weights(second)
    union = x.keys() | y.keys()
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in union)
        for i in x.keys() & y.keys()
    )


def expected_clusters(texts: list[str]) -> list[tuple[int, int, bool]]:
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and reference_probability_jaccard(texts[a], texts[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def replace_random_words(words: list[str], num_replacements: int, rng: Random) -> str:
    indices = rng.sample(range(len(words)), num_replacements)
    return " ".join(
        f"x{rng.random()}" if index in indices else word
        for index, word in enumerate(words)
    )


def test_exact_and_estimated_similarity_match_reference():
    rng = Random(5)
    for _ in range(20):
        texts = [
            " ".join(rng.choices("ab", [5, 1], k=rng.randrange(1, 200)))
            for _ in range(2)
        ]
        pair = [shingles_of(text.encode(), 5) for text in texts]
        assert probability_jaccard(*pair) == pytest.approx(
            reference_probability_jaccard(*texts)
        )
        assert np.equal(*compute_signatures(pair, 4096)).mean() == pytest.approx(
            reference_probability_jaccard(*texts), abs=0.03
        )


def test_early_termination_does_not_change_signatures():
    shingles = [
        shingles_of(f"{make_text(length, length)} a a a a a a a".encode(), 5)
        for length in (0, 3, 300)
    ]
    for (hashes, weights), signature in zip(shingles, compute_signatures(shingles, 16)):
        random_bits = mix64(
            hashes + np.arange(1, 400, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        arrival_times = (
            np.cumsum(-np.log(((random_bits >> 32) + 0.5) / 2**32), axis=0) / weights
        )
        min_indices = [
            np.where(random_bits >> 28 & 15 == slot, arrival_times, np.inf)
            .min(axis=0)
            .argmin()
            for slot in range(16)
        ]
        assert (hashes[min_indices] >> 32 == signature).all()


def test_band_size_and_match_threshold_derive_from_false_negative_rate():
    assert SimilarityConfig().band_slots == 5
    assert [
        binomial_lower_bound(3, 0.5, miss_rate) for miss_rate in (0.1, 0.125, 0.5)
    ] == [0, 1, 2]
    with pytest.raises(ValueError, match="slots"):
        SimilarityConfig(slots=2)


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark):
    rng = Random(7)
    texts = [
        replace_random_words(make_words("flock", 60), rng.choice([0, 1, 1, 2, 3]), rng)
        for _ in range(45)
    ]
    texts += [
        " ".join(make_words("chain", 200)[start : start + 60])
        for start in range(0, 60, 5)
    ]
    texts += [
        f"{make_text('passage', 40)} {make_text(seed, rng.randrange(2, 20))}"
        for seed in range(20)
    ]
    texts += [
        make_text("border", 44),
        make_text("border", 54),
        make_text("below", 43),
        make_text("below", 53),
    ]
    rng.shuffle(texts)
    assert_rows(
        near_duplicate_classes(
            make_documents_df(spark, enumerate(texts)), block_members=6
        ),
        expected_clusters(texts),
    )


def test_clusters_match_brute_force_when_shared_passage_skews_buckets(spark):
    rng = Random(8)
    texts = [
        f"{make_text('passage', 54)} {make_text(seed, rng.randrange(8, 12))}"
        for seed in range(130)
    ]
    texts += [f"{text} {make_text(text, rng.randrange(1, 20))}" for text in texts[:30]]
    assert_rows(
        near_duplicate_classes(
            make_documents_df(spark, enumerate(texts)), block_members=4
        ),
        expected_clusters(texts),
    )


def test_outliers_share_a_partition_with_each_match(spark):
    rng = Random(9)
    texts = [
        replace_random_words(
            make_words(n % 3, 50) + make_words("refrain", 6) * (n % 4),
            rng.randrange(3),
            rng,
        )
        for n in range(90)
    ]
    is_outlier = [rng.random() < 0.5 for _ in texts]
    rows = [
        (1, node, is_outlier[node], text.encode()) for node, text in enumerate(texts)
    ]
    members_df = make_df(
        spark,
        "group bigint, node bigint, stray boolean, payload binary",
        rows + rows[:5],
    )
    partitions = [set() for _ in texts]
    for _, node, partition in collect_rows(
        partition_by_rare_features(
            members_df,
            OverlapConstraint(
                partial(shingles_of, width=5), SimilarityConfig().within_reach
            ),
        )
    ):
        partitions[node].add(partition)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_outlier[a] or is_outlier[b]
    ]
    matching_pairs = [
        (a, b)
        for a, b in pairs
        if reference_probability_jaccard(texts[a], texts[b]) >= 0.8 - 1e-9
    ]
    assert len(matching_pairs) > 100 and all(
        partitions[a] & partitions[b] for a, b in matching_pairs
    )
    assert not any(partitions[a] & partitions[b] for a, b in pairs if a % 3 != b % 3)


def test_avoids_all_pairs_comparison_of_dissimilar_members_in_large_group(spark):
    group_size = 6000
    comparisons = spark.sparkContext.accumulator(0)

    def make_matcher(payloads):
        labels = np.frombuffer(b"".join(payloads), np.uint64)[1::2]

        def matches(index, candidates):
            comparisons.add(len(candidates))
            return labels[candidates] == labels[index]

        return matches

    # All members share feature 0. The second feature defines two large clusters, many pairs, and singletons.
    labels = [
        n % 2 if n < 1000 else n - n % 2 if n < 3000 else n for n in range(group_size)
    ]
    rows = [
        (1, node, np.array([0, label + 1], np.uint64).tobytes())
        for node, label in enumerate(labels)
    ]
    overlap = OverlapConstraint(
        lambda payload: (np.frombuffer(payload, np.uint64), np.full(2, 0.5)),
        lambda s, t: least(s, t) == 1,
    )
    edges_df = spanning_links(
        make_df(spark, "group bigint, node bigint, payload binary", rows),
        make_matcher,
        100,
        overlap,
    )
    assert_rows(smallest_reachable(edges_df), list(enumerate(labels))[:3000])
    assert comparisons.value < 100 * group_size


def test_large_cluster_produces_about_one_edge_per_member(spark):
    members_df = make_df(
        spark,
        "group bigint, node bigint, payload binary",
        [(1, node, b"") for node in range(5000)],
    )
    edges_df = spanning_links(
        members_df,
        lambda _: lambda index, candidates: candidates >= 0,
        block_members=200,
    )
    assert edges_df.count() < 6000
    assert_rows(smallest_reachable(edges_df), [(node, 0) for node in range(5000)])


def test_deduplication_handles_edge_cases_and_long_texts(spark):
    long_doc_words = make_words("long", 150_000)
    expected_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "two words"),
        (5, "two words"),
        (None, "two words"),
    ]
    expected_rows += [
        (7, "two other"),
        (8, " ".join(long_doc_words)),
        (10, " ".join(long_doc_words[:100_000] + make_words("end", 50_000))),
    ]
    duplicate_rows = [
        (6, "Two\tWORDS "),
        (9, replace_random_words(long_doc_words, 500, Random(1))),
    ]
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, expected_rows + duplicate_rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(near_duplicate_classes(make_documents_df(spark, []))) == []
