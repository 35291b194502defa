"""Tests for the directory layout, raw log tree, line archive and scratch storage."""

import re
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from storetrail.plans.ingest import ingest_with_quarantine
from storetrail.session import overridden
from storetrail.sources.archive import (
    LINE_NUMBERS_PER_CHUNK,
    archive_tree,
    split_into_chunks,
    restore_files,
    restore_tree,
    staged_tree,
    original_file_path,
)
from storetrail.sources.layout import PROVIDER_SETTING, hour_globs, extract_path_fields
from storetrail.sources.log_table import table_name_for
from storetrail.sources.raw_tree import RawTree
from storetrail.workspace import create_scratch_folder, get_shared_folder, snapshot
from tests.builders import START, append_lines, make_df, log_line, log_path, save
from tests.comparison import assert_rows, query_plan, collect_rows, collect_column


@settings(database=None, deadline=None, max_examples=60)
@given(
    first=st.integers(0, 20_000),
    hours=st.one_of(st.integers(0, 60), st.integers(0, 20_000)),
)
def test_hour_globs_match_each_hour_in_range_exactly_once(first, hours):
    start = datetime(2023, 12, 30) + timedelta(hours=first)
    globs = hour_globs(start, start + timedelta(hours=hours))
    patterns = [
        re.compile(glob.translate(str.maketrans("{,}", "(|)"))) for glob in globs
    ]
    assert len(globs) <= 7
    for offset in range(-800, hours + 800):
        partition_path = f"{start + timedelta(hours=offset):y=%Y/m=%m/d=%d/h=%H}"
        assert sum(bool(pattern.match(partition_path)) for pattern in patterns) == (
            0 <= offset < hours
        )


def test_path_parsing_distinguishes_month_from_minute(spark):
    paths = [
        log_path("2025-03-04T05", "write").replace("/m=00/", "/m=45/"),
        log_path("2025-02-30T05"),
    ]
    fields_df = make_df(spark, "path string", zip(paths)).select(
        *extract_path_fields("path").values()
    )
    resource = ("sub-1", "group-1", "lake")
    assert_rows(
        fields_df,
        [
            ("acme", "write", *resource, datetime(2025, 3, 4, 5, 45)),
            ("acme", "read", *resource, None),
        ],
    )


def test_reads_only_files_matching_layout(spark, raw):
    path = log_path()
    replacements = [
        ("/read/", "/audit/"),
        ("/m=00/", "/"),
        ("/m=00/", "/m=00/x/"),
        ("h=10", "h=1"),
        ("Cloud.", "Other."),
    ]
    append_lines(
        raw,
        {
            path: ["kept"],
            "acme/notes.txt": ["stray"],
            **{path.replace(*r): [r[1]] for r in replacements},
        },
    )
    assert_rows(
        RawTree(spark, raw).lines("acme").select("file_path", "line_text"),
        [(path, "kept")],
    )
    with overridden(spark, {PROVIDER_SETTING: "Other.Storage"}):
        assert collect_column(RawTree(spark, raw).lines("acme"), "line_text") == [
            "Other."
        ]


def test_row_level_path_filter_is_applied_only_when_invalid_paths_exist(spark, raw):
    def read_lines():
        return RawTree(spark, raw).lines("acme", hours=("2025-01-01", "2025-03-01"))

    append_lines(raw, {log_path(): ["kept"]})
    assert "RLIKE" not in query_plan(read_lines())
    append_lines(raw, {log_path("2025-02-30T00"): ["no such day"]})
    assert collect_column(read_lines(), "line_text") == ["kept"]


def test_share_names_are_matched_literally(spark, raw):
    shares = sorted(["a*", "ab", "a{b,c}", "a b+c%20", "Énergie"])
    append_lines(
        raw,
        {
            **{log_path(share=share): [share] for share in shares},
            "no-logs/readme.txt": ["stray"],
        },
    )
    tree = RawTree(spark, raw)
    assert tree.shares() == shares
    for share in shares:
        assert_rows(
            tree.lines(share).select("file_path", "line_text"),
            [(log_path(share=share), share)],
        )


def test_missing_share_is_empty_and_invalid_category_raises(spark, raw):
    assert RawTree(spark, raw).lines("nobody").isEmpty()
    with pytest.raises(ValueError, match="categories"):
        RawTree(spark, raw).lines("acme", ["audit"])


def test_similar_shares_get_different_table_names():
    names = {
        table_name_for(share)
        for share in ("a-b", "a--b", "A-b", "a_b", "a b", "ü", "ö")
    }
    assert len(names) == 7 and all(re.fullmatch("[a-z0-9_]+", name) for name in names)


def test_archived_lines_are_restored_in_order(spark, raw):
    archive_df = make_df(
        spark,
        "log_lines",
        [("a/f", 9, START, "ü\rlast"), ("a/f", 2, START, ""), ("g", 1, START, "x")],
    )
    restore_files(archive_df, raw)
    assert Path(raw, "a/f").read_bytes() == "\nü\rlast\n".encode()
    assert sorted(file.name for file in Path(raw).rglob("*")) == ["a", "f", "g"]


def test_staging_splits_large_file_and_cleans_up_on_exit(spark):
    rows = [
        ("f", number * LINE_NUMBERS_PER_CHUNK // 2, START, str(number))
        for number in range(40)
    ]
    with staged_tree(make_df(spark, "log_lines", rows)) as root:
        chunks = [file.read_text().split() for file in sorted(Path(root).iterdir())]
    assert chunks == [[str(number), str(number + 1)] for number in range(0, 40, 2)]
    assert not Path(root).exists()


def test_ingest_preserves_original_paths_for_special_file_names(spark, tmp_path):
    names = ["_x.json", ".x.json", "x", "x.piece-3", "x.gz", "piece-x.8000000000000000"]
    paths = [log_path().replace("PT1H.json", name) for name in names]
    save(tmp_path, "log_lines", [(path, 1, START, log_line("a")) for path in paths])
    assert_rows(
        ingest_with_quarantine(spark, str(tmp_path)),
        [(path, "accepted", 1) for path in paths],
    )


def test_multi_partition_file_round_trips_through_archive_byte_for_byte(
    spark, raw, tmp_path
):
    append_lines(
        raw, {log_path(): [f"line {number} ü" * (number % 5) for number in range(2000)]}
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        archive_tree(RawTree(spark, raw), f"{tmp_path}/data")
    assert restore_tree(spark, f"{tmp_path}/data", f"{tmp_path}/again") == 1
    assert (
        Path(tmp_path, "again", log_path()).read_bytes()
        == Path(raw, log_path()).read_bytes()
    )
    with pytest.raises(FileExistsError):
        restore_tree(spark, f"{tmp_path}/data", raw)


def test_restored_files_are_complete_when_aqe_switches_to_broadcast_join(spark, raw):
    lines_df = make_df(
        spark,
        "log_lines",
        [(f"f{number % 20}", number, START, "x") for number in range(2000)],
    )
    aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, aqe_conf):
        restore_files(
            lines_df.join(
                lines_df.select("file_path").distinct(), "file_path", "left_semi"
            ),
            raw,
        )
    assert [file.read_text().count("x") for file in Path(raw).iterdir()] == [100] * 20


def test_splitting_large_file_preserves_all_lines(spark):
    rows = [("long", number, START, str(number)) for number in range(-25, 75)] + [
        ("short", 1, START, "x")
    ]
    chunks_df = split_into_chunks(make_df(spark, "log_lines", rows), line_numbers=25)
    assert len(set(collect_column(chunks_df, "file_path"))) == 5
    assert [row[1:] for row in sorted(collect_rows(chunks_df))] == [
        row[1:] for row in rows
    ]
    assert_rows(
        chunks_df.withColumn("file_path", original_file_path("file_path")), rows
    )


def test_restore_rejects_path_traversal(spark, raw):
    with pytest.raises(PythonException, match="plain relative path"):
        restore_files(make_df(spark, "log_lines", [("../outside", 1, START, "x")]), raw)


def test_scratch_data_is_stored_in_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in file for file in snapshot(spark.range(3), "numbers").inputFiles()
    )
    with create_scratch_folder(spark, "first") as first_dir, create_scratch_folder(
        spark, "first"
    ) as second_dir:
        assert first_dir != second_dir and first_dir.startswith(shared_dir)


def test_cluster_requires_configured_shared_folder():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
