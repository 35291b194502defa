"""Tests for substring deduplication against a brute-force reference."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storetrail.llm import plans
from storetrail.llm.packets import Buckets
from storetrail.llm.substrings import remove_repeats, repeated_spans, rolling_hashes
from storetrail.specs import statement
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows, assert_scalable
from tests.llm.builders import CONFLICTING_COLUMNS, make_documents_df, make_text


def brute_force(texts: dict[int, str], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        words, removed_indices = text.split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results.append((doc_id, deduped_text, len(words), len(removed_indices)))
    return results


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1), max_size=40), st.integers(1, 25))
def test_rolling_hashes_match_polynomial_hash_of_each_window(symbols, window):
    modulus = 4_294_967_291
    base = 4_294_967_290 - 12345
    ngrams = (
        symbols[start : start + window] for start in range(len(symbols) - window + 1)
    )
    expected = [
        sum(symbol * base**power for power, symbol in enumerate(ngram[::-1])) % modulus
        for ngram in ngrams
    ]
    assert (
        rolling_hashes(np.array(symbols, np.uint64), window, modulus, base).tolist()
        == expected
    )


def test_handles_overlapping_repeats_many_duplicates_and_long_text(spark):
    rng = Random(3)
    texts = {
        rng.randrange(-(2**62), 2**62): " ".join(
            rng.choices("abc", k=rng.randrange(60))
        )
        for _ in range(80)
    }
    texts |= {doc_id: make_text("copy", 30) for doc_id in range(300)}
    texts[500] = " ".join(
        [make_text("long", 400_000), make_text("copy", 9), make_text("long", 50)]
    )
    deduped_df = remove_repeats(
        make_documents_df(spark, texts.items()), window=7, buckets=Buckets(5)
    )
    assert_scalable(deduped_df)
    assert_rows(
        deduped_df.select("doc_id", "text", "n_words", "n_removed"),
        brute_force(texts, 7),
    )


def test_detects_repeats_across_chunk_boundaries_in_long_text(spark):
    # Each window occurs once in the long text, so missing any window would leave its duplicate intact.
    words = [f"w{n}" for n in range(1_100_000)]
    starts = [
        boundary + offset for boundary in (1 << 19, 1 << 20) for offset in range(-25, 5)
    ]
    duplicates = [(start, " ".join(words[start : start + 20])) for start in starts]
    docs_df = make_documents_df(spark, [(0, " ".join(words)), *duplicates])
    counts_df = remove_repeats(docs_df).select("doc_id", "n_words", "n_removed")
    assert_rows(counts_df, [(0, len(words), 0), *((start, 20, 20) for start in starts)])


def test_spans_merge_adjacent_windows_and_split_at_gaps(spark):
    spans_df = repeated_spans(
        make_documents_df(spark, [(1, "a b x c d"), (2, "a b c d y a b")]), window=2
    )
    assert_rows(spans_df, [(2, [{"start": 0, "end": 4}, {"start": 5, "end": 7}])])


def test_handles_edge_case_rows_and_whitespace(spark):
    cases = [
        (1, " a\tb ", " a\tb ", 2, 0),
        (1, " a\tb ", " a\tb ", 2, 0),
        (2, "a\x0b\x0cb\nü\n\nx a\r\nb  y\n", "ü\n\nx  y", 7, 4),
        (3, "a b", "", 2, 2),
        (4, "A b a\u00a0b", "A b a\u00a0b", 3, 0),
        (5, "", "", 0, 0),
        (6, None, None, 0, 0),
        (None, "a b a b", "a b a b", 4, 0),
    ]
    deduped_df = remove_repeats(
        make_documents_df(spark, [case[:2] for case in cases]), window=2
    ).drop("removed_spans")
    assert_rows(
        deduped_df,
        [
            (doc_id, expected_text, *CONFLICTING_COLUMNS, *counts)
            for doc_id, _, expected_text, *counts in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeats(make_documents_df(spark, [])), [])


def test_plan_matches_reference_sql(spark, sample_dir):
    assert (
        assert_matches_sql(
            plans.substring_dedup(spark, sample_dir),
            statement("kept_words"),
            sample_dir,
        )
        > 0
    )


def test_plan_matches_reference_sql_for_null_blank_and_irregularly_spaced_text(
    spark, tmp_path
):
    texts = [
        None,
        "",
        " \n",
        "\x0ba \t\r\nb\x0c c\u00a0d\x1ce ",
        *[make_text("copy", 20)] * 2,
    ]
    make_df(spark, "doc_id bigint, text string", enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_matches_sql(
        plans.substring_dedup(spark, str(tmp_path)),
        statement("kept_words"),
        str(tmp_path),
    )
