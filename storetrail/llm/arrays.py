"""NumPy helpers for tasks that represent a chunk of documents as one flat array plus per-document lengths."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that large batches of empty texts are also split into chunks.
_ROW_BYTES = 256

_WHITESPACE = re.compile(rb"\s")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` of ``text``. A single text is never split, however long."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], chunk_bytes):
            yield batch.slice(start, end - start)


def chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges of about ``chunk_bytes`` each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    return run_bounds(cumulative_bytes // chunk_bytes)


def split_at_whitespace(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield the full text in chunks that end at the first whitespace after ``chunk_bytes``, keeping words intact."""
    start = 0
    while match := _WHITESPACE.search(text, start + chunk_bytes):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def word_hashes(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes for all texts, and the word count of each text."""
    tokenized = (
        chain.from_iterable(map(bytes.split, split_at_whitespace(text)))
        for text in texts
    )
    hashes = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        for words in tokenized
    ]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.fromiter(
        map(len, hashes), np.int64, len(hashes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the lengths of consecutive segments."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any of the ``keys`` changes value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indices of each run of equal ``keys``."""
    return pairwise(
        chain(np.flatnonzero(run_start_mask(*keys)).tolist(), [len(keys[0])])
    )


def lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the distinct ``keys``, or ``len(keys)`` if it is not found."""
    return (
        pc.index_in(pa.array(values), pa.array(keys))
        .fill_null(len(keys))
        .to_numpy()
        .astype(np.int64)
    )
