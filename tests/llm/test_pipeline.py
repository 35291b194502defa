"""End-to-end pipeline tests on a corpus with one test case per stage. The toxic term is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from storetrail.llm.corpus import SCHEMAS, read_table
from storetrail.workspace import snapshot
from tests.builders import arrow_table
from tests.comparison import assert_rows, collect_rows, collect_column
from tests.llm.builders import make_text, with_conflicting_columns

TOXIC, CLEAN = range(40), range(40, 140)
PASSAGE = make_text("passage", 60)

TEXTS = {
    **{n: f"{make_text(n, 20)} zorg {make_text(-n - 1, 20)}" for n in TOXIC},
    **{n: make_text(n, 40) for n in CLEAN},
    200: f"{make_text(200, 100)}\n{PASSAGE}",
    201: f"{make_text(200, 100)}\n{PASSAGE} again",
    202: f"{PASSAGE}\n{make_text(202, 100)}",
    203: None,
    204: "",
    205: "long" * 100_000,
    None: "no id",
}


def save_corpus(corpus_dir, texts: dict) -> str:
    docs = [
        (n, text, None, ("a", "b", None)[(n or 0) % 3], text and len(text) or 0)
        for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in TOXIC)) for n in texts]
    for name, rows in (("documents", docs + docs[50:51]), ("labels", labels)):
        pq.write_table(arrow_table(SCHEMAS[name], rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    corpus_dir = save_corpus(tmp_path_factory.mktemp("corpus"), TEXTS)
    docs_df = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = snapshot(stage(spark, docs_df, corpus_dir), name)
    return results


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        df.dtypes == outputs["input"].dtypes for df in list(outputs.values())[:-1]
    )


def test_filters_drop_only_toxic_documents_then_near_duplicate(outputs):
    assert set(collect_column(outputs["toxicity"], "doc_id")) == set(TEXTS) - set(TOXIC)
    assert set(collect_column(outputs["near_dedup"], "doc_id")) == set(TEXTS) - {
        *TOXIC,
        201,
    }


def test_substring_dedup_removes_only_later_occurrence(outputs):
    before_df, after_df = (
        outputs[name].select("doc_id", "text", "n_chars")
        for name in ("near_dedup", "substring_dedup")
    )
    remaining_text = make_text(202, 100)
    assert_rows(
        after_df,
        [
            (202, remaining_text, len(remaining_text)) if row[0] == 202 else row
            for row in collect_rows(before_df)
        ],
    )


def test_mixing_meets_budget_and_all_repetitions_are_packed(outputs):
    def count_words(stage_name):
        return sum(
            len((text or "").split())
            for text in collect_column(outputs[stage_name], "text")
        )

    assert count_words("mixing") == pytest.approx(
        1.5 * count_words("substring_dedup"), rel=0.02
    )
    packed_doc_ids = collect_column(outputs["packing"].filter("piece = 0"), "doc_id")
    assert Counter(packed_doc_ids) == Counter(
        collect_column(outputs["mixing"], "doc_id")
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run(spark, save_corpus(tmp_path, {}), f"{tmp_path}/out"), []
    )
    assert {stage_dir.name for stage_dir in (tmp_path / "out").iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )
