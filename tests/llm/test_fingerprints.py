"""Tests for locally consistent parsing and fingerprint similarity."""

from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from storetrail.llm.fingerprints import (
    fingerprint,
    compute_fingerprints,
    fingerprint_similarity,
    parse_phrase_levels,
    phrase_signatures,
)
from tests.builders import make_df
from tests.comparison import assert_rows, collect_rows
from tests.llm.builders import make_documents_df, make_text

TEXTS = st.one_of(st.binary(max_size=80), st.text("ab", max_size=80).map(str.encode))


def reference_cut_points(symbols: list[int]) -> list[int]:
    runs = [
        next(run) for _, run in groupby(enumerate(symbols), key=lambda pair: pair[1])
    ]
    labels = [symbol for _, symbol in runs]
    for _ in range(4):
        bits = [0] + [
            next(bit for bit in range(64) if (prev ^ curr) >> bit & 1)
            for prev, curr in pairwise(labels)
        ]
        labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
    assert max(labels) < 6 and all(prev != curr for prev, curr in pairwise(labels))
    return [0] + [
        runs[n][0]
        for n in range(2, len(runs) - 1)
        if labels[n - 1] < labels[n] > labels[n + 1]
    ]


@settings(database=None, deadline=None)
@given(TEXTS.filter(bool))
def test_each_level_splits_at_local_maxima_of_coin_tossing_labels(text):
    symbols, bounds = list(text), np.arange(len(text))
    for level, _ in parse_phrase_levels([text]):
        assert level.bounds.tolist() == [
            *bounds[reference_cut_points(symbols)],
            len(text),
        ]
        symbols = level.names.tolist()
        bounds = level.bounds
    assert len(symbols) == 1


@settings(database=None, deadline=None)
@given(st.lists(TEXTS, max_size=8))
def test_fingerprints_are_batch_independent_and_unique_per_text(texts):
    fingerprints = compute_fingerprints(texts)
    assert fingerprints == [compute_fingerprints([text])[0] for text in texts]
    assert len({value.partition(":")[0] for value in fingerprints}) == len(set(texts))


def test_interior_phrase_signatures_are_shift_invariant(spark):
    passage = make_text("passage", 3000)
    rows = [
        (shift, "é" * shift + passage + make_text(shift, 50)) for shift in (0, 1, 333)
    ] + [(5, None), (6, "")]
    phrases_by_shift = {0: set(), 1: set(), 333: set()}
    for shift, level, start, length, signature in collect_rows(
        phrase_signatures(make_documents_df(spark, rows))
    ):
        if level <= 4 and 1000 < start - 2 * shift < len(passage) - 1000:
            phrases_by_shift[shift].add((level, start - 2 * shift, length, signature))
    assert (
        len(phrases_by_shift[0]) > 1000
        and phrases_by_shift[0] == phrases_by_shift[1] == phrases_by_shift[333]
    )


def test_similarity_estimates_content_overlap(spark):
    first, second, third = (make_text(seed, 2000) for seed in "abc")
    long_text = make_text("long", 200_000)
    cases = [
        (first, first, 1),
        (None, "", 1),
        ("", "a", 0),
        (first, second, 0),
        (first, "shifted " + first, 1),
        (first + second, second + first, 1),
        (first + second, first + third, 1 / 3),
        (
            long_text + make_text("end", 200_000),
            long_text + make_text("other", 200_000),
            1 / 3,
        ),
        ("a" * 100_000, "a" * 100_000, 1),
    ]
    pairs_df = make_df(spark, "a string, b string, expected double", cases)
    fingerprint_cols = [fingerprint(col(name), names=512) for name in "ab"]
    for expected, estimate in collect_rows(
        pairs_df.select(
            "expected", fingerprint_similarity(*fingerprint_cols, names=512)
        )
    ):
        assert estimate == pytest.approx(expected, abs=0.07)


def test_handles_duplicates_nulls_and_empty_input(spark):
    df = make_documents_df(spark, [(1, "same"), (1, "same"), (None, "same"), (2, None)])
    assert_rows(
        df.select(fingerprint(col("text"))),
        zip(compute_fingerprints([b"same"] * 3 + [b""])),
    )
    assert_rows(phrase_signatures(make_documents_df(spark, [])), [])
    assert_rows(
        df.limit(1).select(
            fingerprint_similarity(lit(None).cast("string"), fingerprint(col("text")))
        ),
        [(None,)],
    )
