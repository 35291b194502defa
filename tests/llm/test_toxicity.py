"""Tests for toxicity scores against the Kneser-Ney formulas and held-out labels. Toxic terms are synthetic."""

import math
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from storetrail.llm import plans
from storetrail.llm.corpus import held_out, read_table
from storetrail.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    compute_margins,
    score_toxicity,
)
from tests.builders import make_df
from tests.comparison import assert_rows, collect_column
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_words,
    make_text,
)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


def with_phrases(seed: int, length: int, *phrases: str) -> str:
    words = make_words(seed, length) + list(phrases)
    Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on one toxic unigram and one toxic bigram whose words are non-toxic individually."""
    phrase_groups = [
        ("zorg", "zorg", "mud", "head"),
        ("mud head", "mud head"),
        *[("mud", "head")] * 4,
    ]
    rows = [(n, with_phrases(n, 60, *phrase_groups[n % 6])) for n in range(300)]
    edge_case_labels = [
        (0, 0),
        (2, 0),
        (3, None),
        (4, 7),
        (None, 1),
        (999, 1),
        (300, 0),
    ]
    docs_df = make_documents_df(spark, [*rows, rows[0], (300, None), (None, "zorg")])
    return fit_toxicity(
        docs_df,
        make_labels_df(
            spark, [(n, int(n % 6 < 2)) for n in range(300)] + edge_case_labels
        ),
    )


def test_margins_match_kneser_ney_formulas(spark):
    rows = [(n, f"a{n} bad word") for n in range(20)] + [
        (n, f"a{n} b{n} word") for n in range(20, 40)
    ]
    model = fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, int(n < 20)) for n in range(40)]),
    )
    # Toxic texts have 41 distinct bigrams and clean texts have 60, plus one each for unseen tokens. "bad" follows
    # 20 tokens (toxic only), "word" follows 1 in toxic texts and 20 in clean texts, and "bad word" is toxic only.
    toxic_backoff = 1 - 19.5 / 42
    clean_backoff = 1 - 19.25 / 61
    shared_denominator = 103 - 38.75
    bad_ratio = (19.25 / 42 + toxic_backoff * 0.75 / shared_denominator) / (
        clean_backoff * 0.75 / shared_denominator
    )
    word_probs = (
        0.25 / 42 + toxic_backoff * 1.5 / shared_denominator,
        19.25 / 61 + clean_backoff * 1.5 / shared_denominator,
    )
    unseen_ratio = toxic_backoff / clean_backoff
    expected = {
        b"": math.log(unseen_ratio),
        b"a3 b25 new": math.log(unseen_ratio),
        b"BAD!": math.log(bad_ratio),
        b"bad word": math.log(
            bad_ratio * (19.25 / 20 + 0.75 / 20 * word_probs[0]) / word_probs[1]
        )
        / 2,
        b"bad new": math.log(bad_ratio * 0.75 / 20 * unseen_ratio) / 2,
    }
    assert compute_margins(model, pa.array(list(expected))) == pytest.approx(
        list(expected.values())
    )


def test_drop_toxic_handles_unseen_and_edge_case_documents(spark, model):
    clean = [(n, with_phrases(1000 + n, 60, "head mud")) for n in range(20)] + [
        (30, make_text("long", 500_000))
    ]
    clean += [(31, None), (32, ""), (33, "?!"), (None, "w1"), (34, "w2"), (34, "w2")]
    toxic = [(40, "Zorg!"), (41, with_phrases(7, 60, "mud head", "mud head"))]
    toxic += [
        (
            42,
            make_text("long", 100_000)
            + " "
            + with_phrases(8, 20_000, *["zorg"] * 5000),
        )
    ]
    assert_rows(
        drop_toxic(make_documents_df(spark, clean + toxic), model),
        [(*row, *CONFLICTING_COLUMNS) for row in clean],
    )


def test_scoring_overwrites_existing_score_column(spark, model):
    scored_df = score_toxicity(
        make_df(spark, "text string, score string", [("zorg", "old"), (None, "old")]),
        model,
    )
    assert scored_df.columns == ["text", "score", "margin"]
    low_score, high_score = collect_column(scored_df, "score")
    assert 0 <= low_score < 0.5 < high_score <= 1


@pytest.mark.parametrize(
    "rows", [[], [(1, 1)], [(1, 1), (2, 0)]], ids=["none", "one class", "no difference"]
)
def test_degenerate_training_data_yields_zero_scores(spark, rows):
    docs_df = make_documents_df(spark, [(doc_id, "same text") for doc_id, _ in rows])
    assert collect_column(
        score_toxicity(docs_df, fit_toxicity(docs_df, make_labels_df(spark, rows))),
        "score",
    ) == [0.0] * len(rows)


def test_predicts_held_out_labels_without_leakage(spark, large_sample_dir, tmp_path):
    labels_df = read_table(spark, large_sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    eval_pdf = (
        plans.toxicity_scores(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (eval_pdf.predicted == eval_pdf.toxic).mean() > 0.98
    assert (
        eval_pdf[eval_pdf.toxic == 1].predicted.mean() > 0.9
        and eval_pdf[eval_pdf.toxic == 0].predicted.mean() < 0.01
    )
