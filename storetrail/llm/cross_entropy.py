"""Score documents by similarity to a target set, using cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is estimated from the target documents and one from the whole corpus. They share the same vocabulary
(every word in the corpus), order and smoothing: a Dirichlet prior whose mean is the next lower-order
model (MacKay and Peto, 1995). Scoring is leave-one-out: a document's own counts are excluded, so neither model
benefits from having seen it.

The models are never pruned, collected or broadcast. Documents are hash-partitioned into buckets. Each bucket
pre-aggregates its n-gram counts, shuffles them by n-gram for global aggregation, and receives the totals back. Even
the most frequent n-gram therefore costs only one record per bucket. Frequent words are dictionary-encoded for the
shuffle, and all others are represented by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, log2, pmod, when, xxhash64

from storetrail.functions.numbers import floor_div
from storetrail.llm.arrays import (
    lookup_indices,
    mix64,
    segment_offsets,
    segment_ids,
    segment_positions,
    text_chunks,
)
from storetrail.llm.corpus import text_bytes, select_texts
from storetrail.llm.lexer import token_hashes
from storetrail.llm.packets import (
    PACKET_SCHEMA,
    Buckets,
    group_by_route,
    shuffle_packets,
    apply_per_bucket,
    unpack,
)
from storetrail.workspace import brief_snapshot

# Bytes of input text per bucket, used to size both the document buckets and the n-gram buckets.
BUCKET_BYTES = 4 << 20

# Placeholder code for a word that is represented by its hash.
_UNCODED = 0

# End-of-document token, also used as start padding. Word codes begin after this value.
_BOUNDARY = 1

_ENCODED_SCHEMA = "doc_id bigint, tokens array<int>, uncoded array<bigint>"
_SCORES_SCHEMA = "doc_id bigint, in_target boolean, n_tokens bigint, target_loss double, background_loss double"


@dataclass(frozen=True)
class NgramConfig:
    """Configuration shared by the target and background models.

    ``prior`` is the weight of the next lower-order model, as a pseudo-count of context observations. At most
    ``coded_words`` words are dictionary-encoded. This bounds the broadcast table and affects space, never scores.
    """

    order: int = 2
    prior: float = 1000.0
    coded_words: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            min(self.order, self.coded_words, self.prior) <= 0
            or self.radix**self.order >= 2**63
        ):
            raise ValueError(
                "Order, prior and coded words must be positive, and an n-gram's codes must fit 63 bits."
            )

    @property
    def radix(self) -> int:
        """Odd base for packing tokens into an n-gram key, modulo 2^64. No token is 0, so orders do not collide."""
        return (self.coded_words + _BOUNDARY + 1) | 1


def cross_entropy_difference(
    docs_df: DataFrame,
    target_ids_df: DataFrame,
    config: NgramConfig = NgramConfig(),
    buckets: Buckets | None = None,
) -> DataFrame:
    """Score every row of ``docs_df`` against the documents whose ``doc_id`` is in ``target_ids_df``.

    Returns ``doc_id``, ``in_target``, ``n_tokens`` (words plus the end token), ``target_loss`` and ``background_loss``
    in bits per token, and ``score``, the target loss minus the background loss. Lower scores are closer to the target.

    A null or empty text has only the end token. Rows are counted and scored individually, so duplicates contribute to
    each other's counts. A row with a null id is never in the target. Null, duplicate and unknown target ids have no
    effect, and an empty target gives a uniform target model. Texts are not truncated. Empty input gives empty output.
    """
    buckets = buckets or Buckets.holding(text_bytes(docs_df), BUCKET_BYTES)
    texts_df = select_texts(docs_df)
    n_words, frequent = _build_vocabulary(texts_df, config)
    encode = partial(_encode, docs_df.sparkSession.sparkContext.broadcast(frequent))
    vocab_size = n_words + 1
    # Shuffle target ids to their document's bucket as marker rows with null tokens, to avoid joining the texts.
    markers_df = target_ids_df.select(col("doc_id").cast("bigint")).dropna()
    encoded_df = texts_df.mapInArrow(encode, _ENCODED_SCHEMA).unionByName(
        markers_df, allowMissingColumns=True
    )
    encoded_df = encoded_df.withColumn("home", _document_bucket(buckets))
    doc_groups = group_by_route(
        encoded_df.withColumn(
            "route", floor_div(col("home"), buckets.per_route).cast("int")
        )
    )

    def count_ngrams(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _count_bucket_ngrams(config, buckets, bucket_id, bucket)
            for bucket_id, bucket in _split_by_bucket(group)
        )

    def score_documents(group: pa.Table, count_packets: pa.Table) -> pa.Table:
        packets = buckets.split(count_packets)
        return pa.concat_tables(
            _score(config, vocab_size, bucket, packets[bucket_id])
            for bucket_id, bucket in _split_by_bucket(group)
        )

    totals_df = apply_per_bucket(
        doc_groups.applyInArrow(count_ngrams, PACKET_SCHEMA),
        buckets,
        partial(_aggregate_ngram_counts, buckets),
        PACKET_SCHEMA,
    )
    scores_df = doc_groups.cogroup(shuffle_packets(totals_df, buckets)).applyInArrow(
        score_documents, _SCORES_SCHEMA
    )
    return scores_df.withColumn("score", col("target_loss") - col("background_loss"))


def _document_bucket(buckets: Buckets) -> Column:
    doc_hash = when(col("doc_id").isNull(), xxhash64("tokens")).otherwise(
        xxhash64("doc_id")
    )
    return pmod(doc_hash, lit(buckets.count)).cast("int")


def _build_vocabulary(
    texts_df: DataFrame, config: NgramConfig
) -> tuple[int, np.ndarray]:
    """Return the distinct word count and the hashes of the words to dictionary-encode, most frequent first."""
    counts_df = (
        texts_df.mapInArrow(_count_words, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("n"))
    )
    with brief_snapshot(
        counts_df.withColumn("octave", floor(log2("n"))), "vocabulary"
    ) as vocab_df:
        # There are at most 64 log2 frequency bins. Selecting whole bins caps the dictionary without a global sort.
        bin_sizes = dict(
            vocab_df.groupBy("octave").count().orderBy(desc("octave")).collect()
        )
        top_bins = [
            bin_id
            for bin_id, total in zip(bin_sizes, accumulate(bin_sizes.values()))
            if total <= config.coded_words
        ]
        frequent = vocab_df.filter(col("octave").isin(top_bins)).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])
    return sum(bin_sizes.values()), frequent["word"].to_numpy().view(np.uint64)


def _tokenize_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    # Treat punctuation runs as words too, since they are a strong signal of the type of text.
    return token_hashes(chunk["text"], punctuation=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, 4 * BUCKET_BYTES):
        words, counts = np.unique(_tokenize_chunk(chunk)[0], return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _encode(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, 2 * BUCKET_BYTES):
        words, lengths = _tokenize_chunk(chunk)
        indices = lookup_indices(frequent.value, words)
        offsets = segment_offsets(lengths)
        rare_positions = np.flatnonzero(indices == len(frequent.value))
        codes = indices.astype(np.int32) + _BOUNDARY + 1
        codes[rare_positions] = _UNCODED
        tokens = pa.ListArray.from_arrays(
            segment_offsets(lengths + 1), np.insert(codes, offsets[1:], _BOUNDARY)
        )
        uncoded = pa.ListArray.from_arrays(
            np.searchsorted(rare_positions, offsets),
            words[rare_positions].view(np.int64),
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "tokens": tokens, "uncoded": uncoded}
        )


def _split_by_bucket(group: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for bucket_id in pc.unique(group["home"]):
        yield bucket_id.as_py(), group.filter(pc.equal(group["home"], bucket_id))


def _unpack_documents(
    bucket: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, target membership flags, lengths and flattened tokens of a bucket's documents."""
    has_tokens = pc.is_valid(bucket["tokens"])
    docs = bucket.filter(has_tokens)
    target_ids = bucket["doc_id"].filter(pc.invert(has_tokens))
    in_target = pc.is_in(docs["doc_id"], target_ids).to_numpy()
    tokens = pc.list_flatten(docs["tokens"]).to_numpy().astype(np.int64)
    tokens[tokens == _UNCODED] = pc.list_flatten(docs["uncoded"]).to_numpy()
    return (
        docs["doc_id"],
        in_target,
        pc.list_value_length(docs["tokens"]).to_numpy().astype(np.int64),
        tokens,
    )


def _ngram_keys(
    config: NgramConfig, tokens: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """For each order from 0, yield the key of the n-gram ending at each token. The order-0 key counts all tokens."""
    keys = np.zeros(len(tokens), np.int64)
    is_doc_start = segment_positions(lengths) == 0
    yield keys
    for _ in range(config.order):
        keys = keys * config.radix + tokens
        tokens = np.where(is_doc_start, _BOUNDARY, np.roll(tokens, 1))
        yield keys


def _count_bucket_ngrams(
    config: NgramConfig, buckets: Buckets, bucket_id: int, bucket: pa.Table
) -> pa.RecordBatch:
    """Emit (key, target count, corpus count, source bucket) for each distinct n-gram in a bucket's documents."""
    _, in_target, lengths, tokens = _unpack_documents(bucket)
    partial_counts = []
    for keys in _ngram_keys(config, tokens, lengths):
        unique_keys, counts = np.unique(keys, return_counts=True)
        target_keys, target_counts = np.unique(
            keys[np.repeat(in_target, lengths)], return_counts=True
        )
        order_counts = np.stack(
            [
                unique_keys,
                np.zeros_like(counts),
                counts,
                np.full_like(counts, bucket_id),
            ]
        )
        order_counts[1, np.searchsorted(unique_keys, target_keys)] = target_counts
        partial_counts.append(order_counts)
    records = np.hstack(partial_counts)
    return buckets.pack(mix64(records[0].view(np.uint64)), records)


def _aggregate_ngram_counts(buckets: Buckets, tallies: np.ndarray) -> pa.RecordBatch:
    """Emit (key, target count, corpus count) to each source bucket, summed over all other buckets, if nonzero."""
    keys = tallies[0]
    counts = tallies[1:3]
    source_buckets = tallies[3]
    key_ids = np.unique(keys, return_inverse=True)[1]
    remote_counts = (
        np.stack(
            [np.bincount(key_ids, row).astype(np.int64)[key_ids] for row in counts]
        )
        - counts
    )
    is_shared = remote_counts[1] > 0
    return buckets.pack(
        source_buckets[is_shared].view(np.uint64),
        np.vstack([keys, remote_counts]).compress(is_shared, axis=1),
    )


def _score(
    config: NgramConfig, vocab_size: int, bucket: pa.Table, packets: list[bytes]
) -> pa.Table:
    """Score a bucket's documents. Count and probability arrays have one row per model: target, then background."""
    doc_ids, in_target, lengths, tokens = _unpack_documents(bucket)
    remote_counts = unpack(packets) if packets else np.empty((3, 0), np.int64)
    doc_indices = segment_ids(lengths)
    offsets = segment_offsets(lengths)
    counts_by_order = (
        _leave_one_out_counts(keys, doc_indices, in_target[doc_indices], remote_counts)
        for keys in _ngram_keys(config, tokens, lengths)
    )

    total_tokens = next(counts_by_order)
    counts = next(counts_by_order)
    probs = (counts + 1) / (total_tokens + vocab_size)
    # Each document has one start and one end, so the end token's count equals the first token's context count.
    other_doc_counts = counts[:, offsets[1:] - 1]
    for ngram_counts in counts_by_order:
        context_counts = np.roll(counts, 1, axis=1)
        context_counts[:, offsets[:-1]] = other_doc_counts
        probs, counts = (ngram_counts + config.prior * probs) / (
            context_counts + config.prior
        ), ngram_counts
    losses = [
        np.bincount(doc_indices, -np.log2(row), len(lengths)) / lengths for row in probs
    ]
    column_names = ["doc_id", "in_target", "n_tokens", "target_loss", "background_loss"]
    return pa.table([doc_ids, in_target, lengths, *losses], column_names)


def _leave_one_out_counts(
    keys: np.ndarray,
    doc_indices: np.ndarray,
    in_target: np.ndarray,
    remote_counts: np.ndarray,
) -> np.ndarray:
    """Return the target and corpus counts of the n-gram at each token, excluding the token's own document."""
    encoded = pc.dictionary_encode(pa.array(keys))
    key_ids = encoded.indices.to_numpy()
    unique_keys = encoded.dictionary.to_numpy()
    totals = np.stack(
        [
            np.bincount(ids, minlength=len(unique_keys) + 1)
            for ids in (key_ids[in_target], key_ids)
        ]
    )
    totals[:, lookup_indices(unique_keys, remote_counts[0])] += remote_counts[1:]
    doc_key_ids = pc.dictionary_encode(
        pa.array(doc_indices * len(unique_keys) + key_ids)
    ).indices.to_numpy()
    in_doc_counts = np.bincount(doc_key_ids)[doc_key_ids]
    return totals.take(key_ids, axis=1) - np.stack(
        [in_doc_counts * in_target, in_doc_counts]
    )
