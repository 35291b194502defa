"""Tests for embedding duplicate detection against a brute-force reference."""

import math

import numpy as np
import pytest

from storetrail.llm.projections import (
    SearchConfig,
    collision_counts,
    embedding_duplicates,
)
from tests.builders import make_df
from tests.comparison import assert_rows, assert_scalable
from tests.llm.builders import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_collision_counts_use_query_centred_windows():
    rng = np.random.default_rng(0)
    queries = rng.standard_normal((9, 40))
    points = rng.standard_normal((9, 127))
    expected = (np.abs(queries[:, :, None] - points[:, None, :]) <= 0.7).sum(axis=0)
    assert (collision_counts(queries, points, 0.7) == expected).all()


@pytest.mark.parametrize("tables_at_once", [5, 100])
def test_links_and_components_match_brute_force_across_tables_and_tiles(
    spark, tables_at_once
):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.standard_normal((150, 16)))
    chain = [base_vectors[:5]]
    for _ in range(6):
        chain.append(rotate_to_cosine(chain[-1], 0.94, rng))
    cluster = rotate_to_cosine(np.repeat(base_vectors[5:6], 150, axis=0), 0.97, rng)
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            cluster,
            cluster[:3],
            4 * cluster[:1],
            rotate_to_cosine(base_vectors[6:40], 0.929, rng),
        ]
    )
    labels = np.arange(len(vectors)) % 7 // 6
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = np.arange(len(vectors))
    for _ in range(20):
        component_ids = np.where(adjacency, component_ids, len(vectors)).min(axis=1)

    embeddings_df = make_df(
        spark, SCHEMA, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    result_df = embedding_duplicates(
        embeddings_df,
        SearchConfig(recall=1 - 1e-7, cell_vectors=30, tables_at_once=tables_at_once),
    )
    assert_scalable(result_df)
    expected = enumerate(zip(adjacency.sum(axis=1).tolist(), component_ids.tolist()))
    assert_rows(
        result_df,
        [
            (vec_id, n_links - 1, component_id, vec_id == component_id)
            for vec_id, (n_links, component_id) in expected
        ],
    )


def test_pairs_at_similarity_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.standard_normal((2500, 64)))
    vectors = np.vstack(
        [base_vectors, rotate_to_cosine(base_vectors, 0.930001, rng)]
    ).tolist()
    result_df = embedding_duplicates(
        make_df(spark, SCHEMA, [(*row, 0) for row in enumerate(vectors)])
    )
    assert result_df.filter(
        "n_links = 1 AND component_id = vec_id % 2500"
    ).count() >= 0.99 * len(vectors)


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [(*row, 1) for row in enumerate(invalid_vectors, 10)]
    singletons += [
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
        (7, [1.0, 2.0], 2),
        (8, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(9, [-1.0, -2.0], 1), (None, [1.0, 2.0], 1)]
    duplicates = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
    ]
    result_df = embedding_duplicates(
        with_conflicting_columns(make_df(spark, SCHEMA, singletons + duplicates))
    )
    assert_rows(
        result_df,
        [(n, 0, n, True) for n, _, _ in singletons]
        + [(n, 3, 1, n == 1) for n, _, _ in duplicates],
    )


def test_preserves_rows_for_duplicates_differing_by_signed_zero(spark):
    rows = [(1, [0.0, 1.0], 1), (2, [-0.0, 1.0], 1), (3, [1.0, -0.0], 1)]
    assert_rows(
        embedding_duplicates(make_df(spark, SCHEMA, rows)),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(embedding_duplicates(make_df(spark, SCHEMA, [])), [])
