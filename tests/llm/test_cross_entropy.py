"""Tests for cross-entropy difference against a brute-force leave-one-out reference."""

import math
import re
from collections import Counter
from random import Random

import pytest

from storetrail.llm import plans
from storetrail.llm.corpus import held_out, read_table
from storetrail.llm.cross_entropy import NgramConfig, cross_entropy_difference
from storetrail.llm.packets import Buckets
from tests.builders import make_df
from tests.comparison import assert_rows, assert_scalable, collect_rows
from tests.llm.builders import make_documents_df


def brute_force(
    rows: list[tuple], target_ids: set[int], config: NgramConfig
) -> list[tuple]:
    tokenized_docs = [
        re.findall(r"\w+|[^\w\s]+", (text or "").lower()) for _, text in rows
    ]
    vocabulary = {"</s>"}.union(*tokenized_docs)

    def extract_ngrams(tokens):
        padded = ["<s>"] * (config.order - 1) + tokens + ["</s>"]
        return [
            tuple(padded[start : start + config.order])
            for start in range(len(tokens) + 1)
        ]

    def compute_loss(tokens, training_docs):
        training_ngrams = [
            ngram[start:]
            for doc in training_docs
            for ngram in extract_ngrams(doc)
            for start in range(config.order)
        ]
        ngram_counts = Counter(training_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in training_ngrams)
        bits = 0.0
        for ngram in extract_ngrams(tokens):
            prob = (ngram_counts[ngram[-1:]] + 1) / (
                context_counts[()] + len(vocabulary)
            )
            for size in range(2, config.order + 1):
                prob = (ngram_counts[ngram[-size:]] + config.prior * prob) / (
                    context_counts[ngram[-size:-1]] + config.prior
                )
            bits -= math.log2(prob)
        return bits / (len(tokens) + 1)

    results = []
    for doc_index, ((doc_id, _), tokens) in enumerate(zip(rows, tokenized_docs)):
        other_indices = [i for i in range(len(rows)) if i != doc_index]
        target_loss = compute_loss(
            tokens,
            [tokenized_docs[i] for i in other_indices if rows[i][0] in target_ids],
        )
        corpus_loss = compute_loss(tokens, [tokenized_docs[i] for i in other_indices])
        results.append(
            (
                doc_id,
                doc_id in target_ids,
                len(tokens) + 1,
                target_loss,
                corpus_loss,
                target_loss - corpus_loss,
            )
        )
    return results


def ids(spark, values):
    return make_df(spark, "doc_id bigint", zip(values))


@pytest.mark.parametrize(("order", "coded_words"), [(2, 1_000_000), (2, 1), (3, 4)])
def test_losses_match_brute_force_on_edge_cases_for_any_encoded_vocabulary_size(
    spark, order, coded_words
):
    rng = Random(order)
    rows = [
        (
            n,
            " ".join(
                rng.choices(["a", "B,", "b", "ü", f"rare{n}"], [9, 3, 3, 2, 1], k=n)
            ),
        )
        for n in range(25)
    ]
    rows += [(30, None), (31, " "), (None, "a b"), (None, "b a"), (4, rows[4][1])]
    config = NgramConfig(order, prior=3.0, coded_words=coded_words)
    target_df = ids(spark, [4, 4, 9, 20, 30, 99, None])
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows),
        target_df,
        config,
        Buckets(7, fan_out=order, per_task=3),
    )
    assert_scalable(scores_df)
    assert_rows(scores_df, brute_force(rows, {4, 9, 20, 30}, config))


def test_identifies_unlabelled_target_documents_by_word_order_alone(spark):
    def make_random_walk_text(seed, steps, length):
        rng, word_id = Random(seed), 0
        return " ".join(
            f"w{(word_id := (word_id + rng.choice(steps)) % 30)}" for _ in range(length)
        )

    rows = [
        (
            n,
            make_random_walk_text(
                n, (1, 2) if n < 60 else (7, 11), 500_000 if n == 199 else 200
            ),
        )
        for n in range(200)
    ]
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows),
        ids(spark, range(40)),
        NgramConfig(coded_words=25),
    )
    scores = dict(collect_rows(scores_df.select("doc_id", "score")))
    assert (
        max(scores[n] for n in range(40, 60))
        < 0
        < min(scores[n] for n in range(60, 200))
    )


def test_held_out_low_quality_documents_have_higher_cross_entropy_difference(
    spark, large_sample_dir
):
    labels_df = read_table(spark, large_sample_dir, "labels").where(held_out())
    scores_pdf = (
        plans.quality_likeness(spark, large_sample_dir)
        .join(labels_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    low_quality, high_quality = (
        scores_pdf.score[scores_pdf.quality == label].to_numpy() for label in (0, 1)
    )
    assert (
        not scores_pdf.in_target.any()
        and (low_quality[:, None] > high_quality).mean() > 0.9
    )


def test_handles_empty_target_and_empty_corpus(spark):
    rows = [(1, "a a")]
    assert_rows(
        cross_entropy_difference(make_documents_df(spark, rows), ids(spark, [])),
        brute_force(rows, set(), NgramConfig()),
    )
    assert_rows(
        cross_entropy_difference(make_documents_df(spark, []), ids(spark, [1])), []
    )


def test_rejects_config_that_overflows_ngram_keys():
    with pytest.raises(ValueError, match="63 bits"):
        NgramConfig(order=4)
