"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic text and one for ordinary text.

For a class c, with discount D:

    P_c(token | history) = (count_c(history, token) - D) / count_c(history) + backoff_c(history) * P_c(token)
    P_c(token)           = (count_c(token) - D) / count_c                   + backoff_c * P_shared(token)

All counts are continuation counts (the number of distinct tokens preceding an n-gram), so duplicates and
boilerplate count once. Class-specific counts are kept only for strongly discriminative n-grams. The discounts and
all other counts go to a backoff distribution shared by both models. This keeps the model small and stops rare
n-grams that appear in one class by chance from affecting scores.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
    xxhash64,
)

from storetrail.llm.arrays import (
    CHUNK_BYTES,
    chunk_bounds,
    lookup_indices,
    mix64,
    segment_ids,
    segment_positions,
    text_chunks,
)
from storetrail.llm.corpus import (
    unnest_columns,
    repartition_if_small,
    nest_columns,
    select_texts,
    utf8,
)
from storetrail.llm.lexer import token_hashes
from storetrail.operators.ranking import first_per_group
from storetrail.workspace import brief_snapshot

SAMPLE_DOCS = 4_000
DISCOUNT = 0.75

# Thresholds for a discriminative n-gram: the document frequency ratio between the classes, the G statistic,
# and the number of distinct preceding tokens.
_MIN_RATIO = 8.0
_MIN_EVIDENCE = 12.0
_MIN_CONTINUATIONS = 3

# Longer words are split into several tokens so that inflections of the same stem share counts.
_MAX_TOKEN_CHARS = 5

_CLASSES = ("toxic", "ordinary")


class ToxicityModel(NamedTuple):
    """Both models stored as log-likelihood ratios, ln(P_toxic / P_ordinary), in which the shared term cancels.

    Each ratio array has one more entry than its key array: the default for keys that are not found.
    """

    tokens: np.ndarray
    token_ratios: np.ndarray
    histories: np.ndarray
    backoff_ratios: np.ndarray
    bigrams: np.ndarray
    bigram_ratios: np.ndarray
    # A score is the logistic function of slope * margin + intercept.
    slope: float = 0.0
    intercept: float = -math.inf


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, seed: int = 0
) -> ToxicityModel:
    """Fit a model on the full text of a seeded sample of at most ``sample_docs`` documents per class.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Other values, nulls and labels with no matching document are
    ignored, and a document with both labels is treated as toxic. Duplicate rows count once. Unless both classes have
    examples and those examples differ, every score is 0.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    toxic, ordinary = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(sample_docs)
        for label in (True, False)
    )
    sampled = first_per_group(
        select_texts(docs).join(broadcast(toxic.union(ordinary)), "doc_id"),
        ["doc_id"],
        ["text"],
    )
    with brief_snapshot(sampled, "examples") as examples:
        examples = repartition_if_small(examples)
        model = _fit_models(examples)
        margins = examples.select(
            _margin_column(docs, model, col("text")), "toxic"
        ).toArrow()
    slope, intercept = _calibrate(*(column.to_numpy() for column in margins.columns))
    return model._replace(slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``margin`` and ``score`` to every row of ``docs``, replacing any existing columns with those names.

    The margin is the per-token log-likelihood of the full text under the toxic model minus that under the ordinary
    model. The score ranges from 0 to 1 and increases with the margin; 0.5 or higher is considered toxic. Null or
    empty text scores the same as text with no discriminative n-grams. Rows are scored independently, and empty input
    returns an empty result.
    """
    scored = nest_columns(
        repartition_if_small(docs), margin=_margin_column(docs, model, utf8("text"))
    )
    log_odds = col("margin") * model.slope + model.intercept
    return unnest_columns(scored, margin=col("margin"), score=1 / (1 + exp(-log_odds)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return unnest_columns(
        score_toxicity(nest_columns(docs, text=col("text")), model).filter(
            col("score") < threshold
        )
    )


def compute_margins(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return the mean of ln(P_toxic / P_ordinary) over the tokens of each text."""
    tokens, lengths = _tokenize(texts)
    histories = _previous_tokens(tokens, lengths)
    ratios = model.backoff_ratios[lookup_indices(model.histories, histories)]
    ratios += model.token_ratios[lookup_indices(model.tokens, tokens)]
    bigram_idx = lookup_indices(model.bigrams, _bigram_keys(histories, tokens))
    ratios = np.where(
        bigram_idx < len(model.bigrams), model.bigram_ratios[bigram_idx], ratios
    )
    default_ratio = model.token_ratios[-1]
    return default_ratio + np.bincount(
        segment_ids(lengths), ratios - default_ratio, len(texts)
    ) / np.maximum(lengths, 1)


def _margin_column(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    # Safe to broadcast: the model size is bounded by the training sample.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return arrow_udf(lambda texts: _batch_margins(broadcast_model, texts), "double")(
        text
    )


def _batch_margins(broadcast_model: Broadcast, texts: pa.Array) -> pa.Array:
    model = ToxicityModel(*broadcast_model.value)
    chunks = [
        compute_margins(model, texts[start:end])
        for start, end in chunk_bounds(texts, CHUNK_BYTES)
    ]
    return pa.array(np.concatenate([[], *chunks]))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return token_hashes(texts, punctuation=False, longest=_MAX_TOKEN_CHARS)


def _previous_tokens(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the preceding token at each position, or 0 at the start of a text."""
    return np.where(segment_positions(lengths) > 0, np.roll(tokens, 1), 0)


def _bigram_keys(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix64(histories) + tokens


def _emit_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per token with the two preceding tokens and per-document first-occurrence flags for token and bigram."""
    for chunk in text_chunks(batches):
        tokens, lengths = _tokenize(chunk["text"])
        histories = _previous_tokens(tokens, lengths)
        doc_idx = segment_ids(lengths)
        columns = {
            "toxic": chunk["toxic"].take(doc_idx),
            "before": _previous_tokens(histories, lengths).astype(np.int32),
            "history": histories.view(np.int64),
            "token": tokens.view(np.int64),
        }
        for name, keys in (
            ("new_token", tokens),
            ("new_bigram", _bigram_keys(histories, tokens)),
        ):
            columns[name] = np.zeros(len(keys), bool)
            columns[name][
                np.unique(keys + doc_idx.view(np.uint64), return_index=True)[1]
            ] = True
        yield pa.record_batch(columns)


def _fit_models(examples: DataFrame) -> ToxicityModel:
    """Count n-grams in Spark and collect only the discriminative ones to the driver to build the model."""
    class_filters = dict(zip(_CLASSES, (col("toxic"), ~col("toxic"))))
    is_discriminative = _is_discriminative(
        *examples.agg(*map(count_if, class_filters.values())).first()
    )
    schema = "toxic boolean, before int, history bigint, token bigint, new_token boolean, new_bigram boolean"
    aggregates = {}
    for name, in_class in class_filters.items():
        aggregates[name] = F.max(in_class.cast("int"))
        aggregates[f"{name}_docs"] = count_if(in_class & col("new_bigram"))
        aggregates[f"{name}_token_docs"] = count_if(in_class & col("new_token"))
    bigrams = (
        examples.mapInArrow(_emit_token_occurrences, schema)
        .groupBy("history", "token", "before")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .groupBy("history", "token")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    with brief_snapshot(bigrams, "bigrams") as bigrams:
        continuation_counts = [count_if(col(name) > 0).alias(name) for name in _CLASSES]
        doc_counts = [
            F.sum(f"{name}_token_docs").alias(f"{name}_docs") for name in _CLASSES
        ]
        is_needed = bool_or(is_discriminative).alias("needed")
        tokens = (
            bigrams.groupBy("token")
            .agg(*continuation_counts, *doc_counts, is_needed)
            .withColumn("own", is_discriminative)
        )
        histories = bigrams.groupBy("history").agg(
            *(F.sum(name).alias(name) for name in _CLASSES), is_needed
        )
        return _interpolate(
            np.array(bigrams.agg(*continuation_counts).first()),
            tokens.filter("own OR needed").toArrow().sort_by("token"),
            histories.filter("needed").toArrow().sort_by("history"),
            bigrams.filter(is_discriminative)
            .toArrow()
            .sort_by([("history", "ascending"), ("token", "ascending")]),
        )


def _is_discriminative(num_toxic_docs: int, num_ordinary_docs: int) -> Column:
    """Check whether an n-gram's document frequency differs between classes by a large, statistically significant ratio."""
    if not (num_toxic_docs and num_ordinary_docs):
        return lit(False)
    # Cap at the continuation count, since near-duplicates add documents but no new contexts.
    counts = [least(name, f"{name}_docs") for name in _CLASSES]
    rates = [
        count / num_docs
        for count, num_docs in zip(counts, (num_toxic_docs, num_ordinary_docs))
    ]
    pooled_rate = sum(counts) / (num_toxic_docs + num_ordinary_docs)
    g_statistic = sum(
        when(n > 0, 2 * n * log(rate / pooled_rate)).otherwise(0)
        for n, rate in zip(counts, rates)
    )
    meets_min_ratio = greatest(*rates) >= _MIN_RATIO * least(*rates)
    return (
        (greatest(*counts) >= _MIN_CONTINUATIONS)
        & meets_min_ratio
        & (g_statistic >= _MIN_EVIDENCE)
    )


def _interpolate(
    totals: np.ndarray, tokens: pa.Table, histories: pa.Table, bigrams: pa.Table
) -> ToxicityModel:
    """Apply the Kneser-Ney formulas in the module docstring. Count and probability arrays have one row per class."""

    def get_counts(table: pa.Table) -> np.ndarray:
        return np.stack([table[name].to_numpy() for name in _CLASSES])

    def get_keys(table: pa.Table, name: str) -> np.ndarray:
        return table[name].to_numpy().view(np.uint64)

    def compute_log_ratios(probs: np.ndarray, default: np.ndarray) -> np.ndarray:
        return np.subtract(*np.log(np.hstack([probs, default])))

    # Reserve one extra count for all unseen tokens.
    totals = totals[:, None] + 1
    class_counts = (
        np.maximum(get_counts(tokens) - DISCOUNT, 0) * tokens["own"].to_numpy()
    )
    shared_probs = (get_counts(tokens) - class_counts).sum(axis=0) / (
        totals.sum() - class_counts.sum()
    )
    backoff = 1 - class_counts.sum(axis=1, keepdims=True) / totals
    token_probs = class_counts / totals + backoff * shared_probs

    history_idx = lookup_indices(
        get_keys(histories, "history"), get_keys(bigrams, "history")
    )
    token_idx = lookup_indices(get_keys(tokens, "token"), get_keys(bigrams, "token"))
    discounted_probs = np.maximum(get_counts(bigrams) - DISCOUNT, 0) / np.maximum(
        get_counts(histories)[:, history_idx], 1
    )
    history_backoff = 1 - np.stack(
        [np.bincount(history_idx, row, len(histories)) for row in discounted_probs]
    )
    bigram_probs = (
        discounted_probs + history_backoff[:, history_idx] * token_probs[:, token_idx]
    )
    return ToxicityModel(
        get_keys(tokens, "token"),
        compute_log_ratios(token_probs, backoff),
        get_keys(histories, "history"),
        compute_log_ratios(history_backoff, np.ones((2, 1))),
        _bigram_keys(get_keys(bigrams, "history"), get_keys(bigrams, "token")),
        compute_log_ratios(bigram_probs, np.ones((2, 1))),
    )


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept to the labels using Newton's method (Platt, 1999)."""
    if is_toxic.all() or not is_toxic.any():
        return 0.0, -math.inf
    order = np.lexsort([is_toxic, margins])
    margins = margins[order]
    is_toxic = is_toxic[order]
    baseline = np.median(margins[~is_toxic])
    toxic_above_baseline = margins[is_toxic & (margins > baseline)]
    if not len(toxic_above_baseline):
        return 0.0, -math.inf
    scale = np.median(toxic_above_baseline) - baseline
    # Clip the extreme margins of very short texts, which would otherwise flatten the curve.
    features = np.stack(
        [np.clip((margins - baseline) / scale, -1, 1), np.ones(len(margins))]
    )
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    weights = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(weights @ features / 2)) / 2
        hessian = features * (probs * (1 - probs)) @ features.T + 1e-9 * np.eye(2)
        weights += np.linalg.solve(hessian, features @ (targets - probs))
    return float(weights[0] / scale), float(weights[1] - weights[0] * baseline / scale)
