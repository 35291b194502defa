"""Deduplicate passages across a corpus using Rabin-Karp hashes of sliding word windows.

Each task hashes every window in a chunk of documents. Only the first occurrence per chunk is shuffled to the window's
bucket for counting. This limits skew: even a very common passage adds each window to its bucket only once per chunk.
A 64-bit hash identifies a window within a bucket, and a further 32 bits select the bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from storetrail.llm.arrays import (
    mix64,
    segment_offsets,
    segment_ids,
    run_start_mask,
    split_at_whitespace,
    text_chunks,
    word_hashes,
)
from storetrail.llm.corpus import (
    snapshot_and_free_shuffle,
    unnest_columns,
    nest_columns,
    text_bytes,
    select_texts,
    utf8,
)
from storetrail.llm.packets import PACKET_SCHEMA, Buckets, apply_per_bucket

WINDOW_WORDS = 20

# Target bytes of input text per bucket.
BUCKET_BYTES = 4 << 20

# Batch size for hashing and emitting the windows of very long texts.
_WINDOWS_PER_BATCH = 1 << 19

# Three polynomial hashes: the largest primes below 2^32, each with an arbitrary base.
_MODULI_AND_BASES = (
    (4_294_967_291, 1_779_033_703),
    (4_294_967_279, 3_144_134_277),
    (4_294_967_231, 1_013_904_242),
)

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, buckets: Buckets | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that repeats ``window`` consecutive words.

    A window is a duplicate if the same words occur in a document with a smaller id, or earlier in the same document.
    Spans are the sorted, maximal word ranges covered by duplicate windows, from ``start`` (zero-based, inclusive)
    to ``end`` (exclusive). By default, ``buckets`` is derived from the corpus size.

    Null texts and texts shorter than a window have no duplicates. Rows with a null id are ignored. Rows that share
    an id are treated as one document, so a repeated row does not count as a duplicate of itself.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    valid_docs = docs.filter(col("doc_id").isNotNull())
    buckets = buckets or Buckets.holding(text_bytes(valid_docs), BUCKET_BYTES)
    # Sort so that a retried task produces the same chunks and routes each window to the same bucket.
    texts = select_texts(valid_docs).sortWithinPartitions("doc_id", "text")
    windows = texts.mapInArrow(partial(_hash_windows, window, buckets), PACKET_SCHEMA)
    repeats = apply_per_bucket(
        windows, buckets, partial(_find_repeats, buckets), PACKET_SCHEMA
    )
    spans = apply_per_bucket(
        repeats,
        buckets,
        partial(_merge_into_spans, window),
        f"doc_id bigint, spans {_SPANS_TYPE}",
    )
    return snapshot_and_free_shuffle(spans, "spans")


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, buckets: Buckets | None = None
) -> DataFrame:
    """Return every row of ``docs`` with its ``repeated_spans`` removed from ``text``.

    Adds ``n_words`` (original word count), ``n_removed`` (words removed) and ``removed_spans``, replacing existing
    columns with these names. Remaining words keep their preceding whitespace. Texts without duplicates, including
    nulls, are unchanged, and fully duplicated texts become empty. Long texts are not truncated.
    Empty input returns an empty DataFrame.
    """
    remove_spans_udf = arrow_udf(
        _cut_spans, "n_words bigint, n_removed bigint, text binary"
    )
    return unnest_columns(
        nest_columns(docs, doc_id=col("doc_id").cast("bigint"))
        .join(repeated_spans(docs, window, buckets), "doc_id", "left")
        .withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))
        .withColumn("cut", remove_spans_udf(utf8("row.text"), "spans")),
        text=coalesce(col("cut.text").cast("string"), "row.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("spans"),
    )


def rolling_hashes(
    symbols: np.ndarray, window: int, modulus: int, base: int
) -> np.ndarray:
    """Compute the polynomial hash of every ``window`` consecutive symbols by repeatedly doubling the width."""
    digits = _remainder(symbols, modulus)
    hashes, width = digits, 1
    for bit in f"{window:b}"[1:]:
        hashes = _remainder(
            hashes[:-width] * pow(base, width, modulus) + hashes[width:], modulus
        )
        width *= 2
        if bit == "1":
            hashes = _remainder(hashes[:-1] * base + digits[width:], modulus)
            width += 1
    return hashes


def _remainder(values: np.ndarray, modulus: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than modulo.
    return values - values // modulus * modulus


def _hash_windows(
    window: int, buckets: Buckets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit (hash, doc_id, start, is_duplicate) for each window. The flag marks duplicates found within the chunk."""
    for hashes, bucket_keys, doc_ids, starts in chain.from_iterable(
        _iter_window_batches(window, chunk) for chunk in text_chunks(batches)
    ):
        is_duplicate = _has_earlier_occurrence(hashes, doc_ids, starts)
        # Known duplicates need no further comparison, so bucket them by document id to avoid skew.
        bucket_keys[is_duplicate], hashes[is_duplicate] = (
            mix64(doc_ids[is_duplicate].view(np.uint64)),
            0,
        )
        yield buckets.pack(
            bucket_keys, np.stack([hashes, doc_ids, starts, is_duplicate])
        )


def _iter_window_batches(
    window: int, chunk: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hash, bucket key, document id and start of every window in a chunk, in bounded batches."""
    words, lengths = word_hashes(chunk["text"].to_pylist())
    doc_ids = chunk["doc_id"].to_numpy()
    doc_offsets = segment_offsets(lengths)
    for batch_start in range(0, len(words), _WINDOWS_PER_BATCH):
        batch_end = batch_start + _WINDOWS_PER_BATCH
        doc_idx = segment_ids(np.diff(doc_offsets.clip(batch_start, batch_end)))
        starts = batch_start + np.arange(len(doc_idx)) - doc_offsets[doc_idx]
        valid_idx = np.flatnonzero(starts + window <= lengths[doc_idx])
        batch_words = words[batch_start : batch_end + window - 1]
        high, low, bucket_keys = (
            rolling_hashes(batch_words, window, *params)[valid_idx]
            for params in _MODULI_AND_BASES
        )
        yield (high << 32 | low).view(np.int64), bucket_keys, doc_ids[
            doc_idx[valid_idx]
        ], starts[valid_idx]


def _find_repeats(buckets: Buckets, windows: np.ndarray) -> pa.RecordBatch:
    """Emit (doc_id, start) for each duplicate window in a bucket, rebucketed by document id."""
    is_duplicate = windows[3] == 1
    is_duplicate[~is_duplicate] = _has_earlier_occurrence(
        *windows[:3].compress(~is_duplicate, axis=1)
    )
    positions = windows[1:3].compress(is_duplicate, axis=1)
    return buckets.pack(mix64(positions[0].view(np.uint64)), positions)


def _has_earlier_occurrence(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs at an earlier (doc_id, start) position."""
    _, group_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    shared_idx = np.flatnonzero(counts[group_ids] > 1)
    shared_idx = shared_idx[
        np.lexsort([starts[shared_idx], doc_ids[shared_idx], group_ids[shared_idx]])
    ]
    is_group_start = run_start_mask(group_ids[shared_idx])
    first_idx = shared_idx[is_group_start][np.cumsum(is_group_start) - 1]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[shared_idx] = (doc_ids[shared_idx] != doc_ids[first_idx]) | (
        starts[shared_idx] != starts[first_idx]
    )
    return is_duplicate


def _merge_into_spans(window: int, repeats: np.ndarray) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent duplicate windows into spans."""
    doc_ids, starts = repeats[:, np.lexsort(repeats[::-1])]
    is_span_start = run_start_mask(doc_ids)
    is_span_start[1:] |= np.diff(starts) > window
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], starts[np.roll(is_span_start, -1)] + window],
        ["start", "end"],
    )
    unique_doc_ids, span_offsets = np.unique(doc_ids[is_span_start], return_index=True)
    return pa.record_batch(
        {
            "doc_id": unique_doc_ids,
            "spans": pa.ListArray.from_arrays(
                np.append(span_offsets, len(spans)), spans
            ),
        }
    )


def _cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.binary()}
    )
    return pa.array(
        [
            _cut_text(text.as_py(), doc_spans)
            for text, doc_spans in zip(texts, spans.to_pylist())
        ],
        result_type,
    )


def _cut_text(
    text: bytes, spans: list[dict[str, int]]
) -> tuple[int, int, bytes | None]:
    """Return the word count, the removed word count and the remaining text (None if there are no spans)."""
    if not spans:
        return sum(len(part.split()) for part in split_at_whitespace(text)), 0, None
    codes = np.frombuffer(text + b" ", np.uint8)
    is_whitespace = (codes == 0x20) | (codes - 0x09 <= 0x0D - 0x09)
    # Word i, including its preceding whitespace, lies between offsets i and i + 1.
    word_offsets = np.append(
        0, np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    )
    n_words = len(word_offsets) - 1
    bounds = np.minimum(
        [0, *chain.from_iterable(span.values() for span in spans), n_words], n_words
    )
    remaining = b"".join(
        text[start:end] for start, end in word_offsets[bounds].reshape(-1, 2)
    )
    return (
        n_words,
        int(np.diff(bounds)[1::2].sum()),
        remaining.lstrip() if spans[0]["start"] == 0 else remaining,
    )
