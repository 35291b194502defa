"""Tests for the helpers shared by all corpus operators."""

from zlib import crc32

from pyspark.sql.functions import col, lit

from storetrail.llm.corpus import held_out, unnest_columns, nest_columns, word_count
from tests.builders import make_df
from tests.comparison import assert_rows


def test_output_columns_overwrite_existing_and_temporary_columns_do_not_conflict(spark):
    nested_df = nest_columns(
        make_df(spark, "row int, Size string, draw int", [(1, "old", 3)]),
        draw=col("draw") * 10,
    )
    result_df = unnest_columns(nested_df, size=col("draw"), extra=lit(None).cast("int"))
    assert result_df.columns == ["row", "size", "draw", "extra"]
    assert_rows(result_df, [(1, 30, 3, None)])


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts = {None: 0, "": 0, " \t": 0, "a\x0bb\x0cc\r\nd ": 4, "a\u00a0b\x1cc\x85d": 1}
    assert_rows(
        make_df(spark, "text string", zip(counts)).select("text", word_count("text")),
        counts.items(),
    )


def test_holds_out_one_fifth_of_ids_by_crc32(spark):
    expected = [(n, crc32(str(n).encode()) % 5 == 0) for n in range(-20, 20)] + [
        (None, False)
    ]
    assert_rows(
        make_df(spark, "doc_id bigint", expected).select("doc_id", held_out()), expected
    )
