"""Tests for tokenization round trips and for packing lower bounds against the optimal bin count."""

import os
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from storetrail.llm.packing import (
    assemble_sequences,
    best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from storetrail.llm.tokens import DEFAULT_TOKENIZER, build_encoder, token_pieces
from tests.builders import make_df
from tests.comparison import assert_rows, assert_scalable, collect_rows
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "a",
    "The",
    "é",
    "7",
    ".",
    "许",
    "😀",
]


def read_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    candidates = {
        loads[:n] + (load + lengths[0],) + loads[n + 1 :]
        for n, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(lengths[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def count_sequences(packed_df, capacity: int) -> int:
    pdf = packed_df.toArrow().to_pandas().sort_values(["sequence_id", "offset"])
    end_offsets = pdf.groupby("sequence_id").length.cumsum()
    assert (
        pdf.offset + pdf.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    assert (pdf.partition_bound <= pdf.partition_sequences).all()
    return pdf.sequence_id.nunique()


@pytest.mark.parametrize("stretch_chars", [1, 50_000])
@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, stretch_chars):
    encode = build_encoder(read_tokenizer_file(name), stretch_chars)
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    fragments = st.one_of(
        st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), st.characters(codec="utf-8")
    )

    @settings(database=None, deadline=None, max_examples=500)
    @given(st.lists(fragments).map("".join))
    def assert_token_ids_match(text):
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_token_ids_match()


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert best_fit([7, 5, 4, 1, 3], 10) == ([0, 1, 1, 1, 0], [0, 0, 5, 9, 7])


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(
            st.just(n), st.lists(st.integers(1, n), min_size=1, max_size=8)
        )
    )
)
def test_lower_bound_never_exceeds_optimal_bin_count(case):
    capacity, lengths = case
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([75] * 4 + [30] * 3), 100) == 5


def test_exchanging_pieces_between_partitions_reduces_sequence_count(spark):
    rng = Random(6)
    pieces_df = make_df(
        spark, "length bigint", [(rng.randrange(20, 50),) for _ in range(1500)]
    )
    baseline_df, exchanged_df = (
        pack_pieces(pieces_df, 100, partition_pieces=40, exchanges=rounds)
        for rounds in (0, 2)
    )
    assert_scalable(exchanged_df)
    assert_rows(exchanged_df.select("length"), collect_rows(pieces_df))
    assert count_sequences(exchanged_df, 100) < count_sequences(baseline_df, 100)


def test_packed_sequences_preserve_document_token_ids(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, "<|endoftext|> é许"),
        (None, "b"),
    ]
    rows += [
        (6, "c"),
        (6, "c"),
        (7, make_text("long", 50_000)),
        *((n, make_text(n, n % 9)) for n in range(10, 60)),
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        chunks = [ids[max(0, end - 16) : end] for end in range(len(ids), 0, -16)][::-1]
        for piece_index, (start, chunk) in enumerate(
            zip(accumulate(map(len, chunks), initial=0), chunks)
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    np.array(chunk, "<u4").tobytes(),
                )
            )
    packed_df = pack_pieces(
        token_pieces(make_documents_df(spark, rows), max_tokens=16), 16
    )
    assert_rows(packed_df.select("doc_id", "piece", "start", "length", "ids"), expected)

    ids_by_sequence = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(ids_by_sequence) == count_sequences(packed_df, 16)
    for sequence_id, offset, ids in collect_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert ids_by_sequence[sequence_id][4 * offset :].startswith(ids)


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    packed_df = pack_pieces(
        with_conflicting_columns(make_df(spark, "length int", zip([None, 0, 11, 10]))),
        10,
    )
    assignments = [
        row[: len(CONFLICTING_COLUMNS) + 1] + row[-5:-4]
        for row in collect_rows(packed_df)
    ]
    assert set(assignments) == {
        (length, *CONFLICTING_COLUMNS, 0 if length == 10 else None)
        for length in (None, 0, 11, 10)
    }


def test_empty_input_returns_no_rows(spark):
    assert_rows(pack_pieces(token_pieces(make_documents_df(spark, []))), [])
