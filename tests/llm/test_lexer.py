"""Tests for the vectorized lexer against a regex reference."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storetrail.llm.lexer import token_hashes

TEXTS = st.lists(st.one_of(st.text(), st.text("aAb_1é.!\0 \n")), max_size=6)


@pytest.mark.parametrize(
    ("pattern", "punctuation", "longest"),
    [(r"\w+|[^\w\s]+", True, None), (r"\w{1,3}", False, 3)],
)
@settings(database=None, deadline=None)
@given(texts=TEXTS)
def test_tokens_map_one_to_one_to_hashes(pattern, punctuation, longest, texts):
    expected = [re.findall(pattern, text.lower()) for text in texts]
    hashes, counts = token_hashes(
        pa.array([text.encode() for text in texts], pa.binary()), punctuation, longest
    )
    tokens = sum(expected, [])
    assert counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


def test_fully_tokenizes_long_text_with_bounded_memory():
    line = "Größe, ΟΔΟΣ and\tso on!\n".encode()
    num_lines = 300_000
    texts = pa.array([b"", line * num_lines, line], pa.binary())
    tracemalloc.start()
    try:
        hashes, counts = token_hashes(texts, punctuation=True)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.tolist() == [0, 7 * num_lines, 7]
    assert (hashes == np.tile(hashes[-7:], num_lines + 1)).all()
    assert peak_bytes < 10 * texts.nbytes


def test_token_hash_is_stable_across_chunks_and_next_to_invalid_utf8():
    # The invalid UTF-8 byte is synthetic test data.
    hashes, _ = token_hashes(
        pa.array([b"word", b" " * 300_000 + b"Word", b"\xffword"]), punctuation=False
    )
    assert len(hashes) == 3 and len(set(hashes)) == 1
