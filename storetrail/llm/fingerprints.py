"""Document fingerprinting using locally consistent parsing.

A text's bytes are split into phrases of a few symbols, each phrase is hashed, and the hashes become the
symbols of the next level, until one root hash remains. Boundaries are chosen by deterministic coin tossing (Cole and
Vishkin, 1986; Mehlhorn, Sundar and Uhrig, 1997) and depend only on a few symbols to either side. A passage is
therefore parsed into the same phrases at any offset, except near its ends, and similar texts share many hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    sort_array,
    split,
    substring_index,
)

from storetrail.llm.arrays import (
    GOLDEN_GAMMA,
    chunk_bounds,
    mix64,
    segment_offsets,
    segment_positions,
    run_start_mask,
    text_chunks,
)
from storetrail.llm.corpus import select_texts

SKETCH_SIZE = 64

# Shorter phrases occur in any two texts in the same language, so they do not indicate similarity.
MIN_PHRASE_BYTES = 10

# Four rounds of coin tossing reduce 64-bit symbols to six labels.
_COIN_TOSS_ROUNDS = 4

# Small enough for one level's arrays to fit in the CPU cache.
_CHUNK_BYTES = 256 << 10


class PhraseLevel(NamedTuple):
    """The phrases at one parse level of several concatenated texts. ``names`` holds the phrase hashes."""

    names: np.ndarray
    # Start byte offset of each phrase in the concatenated texts, followed by the end offset of the last one.
    bounds: np.ndarray
    # Whether each phrase is the first of its text.
    opens: np.ndarray


def fingerprint(
    text: Column, names: int = SKETCH_SIZE, min_bytes: int = MIN_PHRASE_BYTES
) -> Column:
    """Return the fingerprint of a full text of any length, as hexadecimal ``<root>:<hash>,<hash>,...``.

    The root is the 64-bit hash of the entire text. The list is a bottom-k sketch (k = ``names``) of the 32-bit
    hashes of the root and of the phrases at any level that span at least ``min_bytes``. Identical texts have
    identical fingerprints, and null is treated as an empty text.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start:end].to_pylist()
            for start, end in chunk_bounds(texts, _CHUNK_BYTES)
        )
        return pa.array(
            [
                fp
                for chunk in chunks
                for fp in compute_fingerprints(chunk, names, min_bytes)
            ],
            pa.string(),
        )

    return arrow_udf(sketch, "string")(coalesce(text.cast("binary"), lit(b"")))


def fingerprint_similarity(
    left: Column, right: Column, names: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints; null if either is null.

    The k smallest hashes (k = ``names``) across both sketches are a random sample of the union of the phrase sets.
    """
    left_hashes, right_hashes = (
        split(substring_index(fp, ":", -1), ",") for fp in (left, right)
    )
    sample = F.slice(sort_array(array_union(left_hashes, right_hashes)), 1, names)
    shared = array_intersect(array_intersect(left_hashes, right_hashes), sample)
    return array_size(shared) / array_size(sample)


def phrase_signatures(
    docs_df: DataFrame, min_bytes: int = MIN_PHRASE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``level``, ``start``, ``length`` and ``name`` (the hash) of phrases of ``min_bytes`` or more.

    Offsets and lengths are in UTF-8 bytes. Joining on ``name`` finds shared passages at any offset. Null and empty
    texts have no phrases, and each row is parsed independently, regardless of its id. Empty input gives empty output.
    """
    schema = "doc_id bigint, level int, start bigint, length bigint, name bigint"
    return select_texts(docs_df).mapInArrow(partial(_list_phrases, min_bytes), schema)


def parse_phrase_levels(texts: list[bytes]) -> Iterator[tuple[PhraseLevel, np.ndarray]]:
    """Yield each parse level above the raw bytes with a mask of its new phrases, until every text is one phrase.

    A text already reduced to one phrase keeps its hash at higher levels, where that phrase is no longer marked new.
    """
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    is_text_start = np.zeros(len(symbols) + 1, bool)
    is_text_start[_text_starts(texts)] = True
    level = PhraseLevel(symbols, np.arange(len(symbols) + 1), is_text_start[:-1])
    is_root = np.zeros(len(symbols), bool)
    while not is_root.all():
        run_starts = np.flatnonzero(run_start_mask(level.names) | level.opens)
        phrase_starts = run_starts[
            _find_phrase_boundaries(level.names[run_starts], level.opens[run_starts])
        ]
        offsets = np.append(phrase_starts, len(level.names))
        # A phrase's hash is the sum of its symbol hashes, each salted with its position in the phrase.
        salted = (
            segment_positions(np.diff(offsets)).view(np.uint64) + 1
        ) * GOLDEN_GAMMA + level.names
        hashes = np.where(
            is_root[phrase_starts],
            level.names[phrase_starts],
            np.add.reduceat(mix64(salted), phrase_starts),
        )
        level = PhraseLevel(hashes, level.bounds[offsets], level.opens[phrase_starts])
        yield level, ~is_root[phrase_starts]
        is_root = level.opens & np.roll(level.opens, -1)


def compute_fingerprints(
    texts: list[bytes], names: int = SKETCH_SIZE, min_bytes: int = MIN_PHRASE_BYTES
) -> list[str]:
    """Compute the fingerprint of each text, in the format described by ``fingerprint``."""
    text_offsets = _text_starts(texts)
    roots = np.zeros(len(texts), np.uint64)
    candidates = []
    nonempty_indices = np.flatnonzero(np.diff(text_offsets)).astype(np.uint64)
    for level, is_new in parse_phrase_levels(texts):
        selected = np.flatnonzero(is_new & (np.diff(level.bounds) >= min_bytes))
        candidates.append(
            nonempty_indices[np.cumsum(level.opens)[selected] - 1] << 32
            | level.names[selected] >> 32
        )
        roots[nonempty_indices] = level.names[level.opens]
    # Pack the text index into the high 32 bits, so a single sort orders the hashes of all texts.
    text_prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << 32
    sorted_keys = np.sort(
        np.concatenate([*candidates, text_prefixes[:-1] | roots >> 32])
    )
    sorted_keys = sorted_keys[run_start_mask(sorted_keys)]
    hash_offsets = np.searchsorted(sorted_keys, text_prefixes).tolist()
    short_hashes = sorted_keys.astype(">u4")
    return [
        f"{root:016x}:{short_hashes[start : min(end, start + names)].tobytes().hex(',', 4)}"
        for root, start, end in zip(roots.tolist(), hash_offsets, hash_offsets[1:])
    ]


def _find_phrase_boundaries(
    symbols: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Return a mask of phrase starts in ``symbols``. Adjacent symbols within a text must differ.

    Each round labels a symbol by the lowest bit in which it differs from its left neighbour, and by that bit's value.
    Adjacent labels remain distinct, so with six labels a local maximum occurs every two to ten symbols.
    """
    labels = symbols
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = np.bitwise_count(lowest_bit - 1) * 2 + (labels & lowest_bit != 0)
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    # Do not start a phrase at a text's second or last symbol, so that every phrase has at least two symbols.
    return is_text_start | is_local_max & ~np.roll(is_text_start, 1) & ~np.roll(
        is_text_start, -1
    )


def _text_starts(texts: list[bytes]) -> np.ndarray:
    return segment_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))


def _list_phrases(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        text_offsets = _text_starts(texts)
        for level_number, (level, is_new) in enumerate(parse_phrase_levels(texts), 1):
            lengths = np.diff(level.bounds)
            selected = np.flatnonzero(is_new & (lengths >= min_bytes))
            text_indices = (
                np.searchsorted(text_offsets, level.bounds[selected], "right") - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(text_indices),
                    "level": np.full(len(selected), level_number, np.int32),
                    "start": level.bounds[selected] - text_offsets[text_indices],
                    "length": lengths[selected],
                    "name": level.names[selected].view(np.int64),
                }
            )
