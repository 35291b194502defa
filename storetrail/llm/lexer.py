"""Vectorized tokenization and token hashing for the n-gram models, avoiding a Python object per token."""

from itertools import chain

import numpy as np
import pyarrow as pa

from storetrail.llm.arrays import (
    GOLDEN_GAMMA,
    chunk_bounds,
    mix64,
    segment_offsets,
    segment_positions,
    run_start_mask,
    split_at_whitespace,
)

_SPACE, _WORD, _PUNCTUATION = range(3)

# Small enough for the per-character arrays to fit in the CPU cache.
_CHUNK_BYTES = 128 << 10


def token_hashes(
    texts: pa.Array, punctuation: bool, longest: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes of the lowercased tokens in ``texts``, and the token count per text.

    A token is a run of letters, digits and underscores or, with ``punctuation``, of other non-whitespace characters.
    Runs are split every ``longest`` characters. Long texts are processed in chunks.
    """
    parts_by_text = [
        list(split_at_whitespace(text, _CHUNK_BYTES)) for text in texts.to_pylist()
    ]
    parts = pa.array(chain.from_iterable(parts_by_text), pa.large_binary())
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for chunk_start, chunk_end in chunk_bounds(parts, _CHUNK_BYTES):
        padded_parts = [
            part.decode(errors="replace").lower() + " "
            for part in parts[chunk_start:chunk_end].to_pylist()
        ]
        code_points = np.frombuffer(
            "".join(padded_parts).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        char_classes = _classify_characters(code_points, punctuation)
        starts = np.flatnonzero(run_start_mask(char_classes))
        if longest:
            splits_per_run = -(-np.diff(starts, append=len(code_points)) // longest)
            starts = (
                np.repeat(starts, splits_per_run)
                + segment_positions(splits_per_run) * longest
            )
        token_indices = np.flatnonzero(char_classes[starts] != _SPACE)
        hashes.append(
            _hash_ranges(
                code_points.view(np.uint64),
                starts[token_indices],
                starts[token_indices + 1],
            )
        )
        counts.append(
            np.diff(
                np.searchsorted(
                    starts[token_indices], segment_offsets(list(map(len, padded_parts)))
                )
            )
        )
    part_offsets = segment_offsets(list(map(len, parts_by_text)))
    return np.concatenate(hashes), np.diff(
        segment_offsets(np.concatenate(counts))[part_offsets]
    )


def _classify_characters(code_points: np.ndarray, punctuation: bool) -> np.ndarray:
    """Return the class of each character, using a lookup table built from the distinct code points."""
    lookup = np.full(code_points.max() + 1, _SPACE, np.uint8)
    for character in map(chr, np.flatnonzero(np.bincount(code_points)).tolist()):
        if character.isalnum() or character == "_":
            lookup[ord(character)] = _WORD
        elif punctuation and not character.isspace():
            lookup[ord(character)] = _PUNCTUATION
    return lookup[code_points]


def _hash_ranges(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash modulo 2^64 for each range using prefix sums."""
    powers = np.cumprod(np.full(len(code_points), GOLDEN_GAMMA))
    prefix_sums = np.cumsum(np.append(np.uint64(0), (code_points + 1) * powers))
    # Rescale each difference as if its range started at 0. The base is odd, so it is invertible modulo 2^64.
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[::-1][starts]
        * pow(int(powers[-1]), -1, 2**64)
    )
