"""Tests for log table refresh, merge, reconciliation, compaction and crash recovery. Malformed lines are synthetic."""

import os
from itertools import permutations
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from storetrail.ingest.compaction import compact
from storetrail.ingest.load import load_share
from storetrail.ingest.merge import merge_deliveries, merge_share
from storetrail.ingest.parse import parse_log_rows
from storetrail.ingest.reconcile import reconcile
from storetrail.ingest.refresh import refresh_share, refresh_with_report
from storetrail.sources.archive import (
    LINE_NUMBERS_PER_CHUNK,
    archive_tree,
    restore_tree,
)
from storetrail.sources.log_table import LOG_COLUMNS, LogTable
from storetrail.sources.partitioned import PartitionedTable
from storetrail.sources.raw_tree import RawTree
from tests.builders import (
    append_lines,
    at,
    data_files_by_partition,
    make_df,
    in_time_order,
    log_line,
    log_path,
    stopped_at,
)
from tests.comparison import assert_rows, query_plan, collect_rows, collect_column

# Fail before a pending change is recorded, before its files are published, and before it is marked complete.
FAILURE_POINTS = [
    (PartitionedTable, "_write_note"),
    (PartitionedTable, "_publish"),
    (LogTable, "_published"),
]
parametrize_failure_points = pytest.mark.parametrize(
    "stop", FAILURE_POINTS, ids=[method for _, method in FAILURE_POINTS]
)


def partition(hour: int) -> str:
    return f"year=2025/month=1/day=1/hour={hour}"


def make_line(request_id: str | None, hour: int, minute: int = 0, **fields) -> str:
    return log_line(request_id, f"2025-01-01T{hour:02}:{minute:02}:00Z", **fields)


def path_for_hour(hour: int) -> str:
    return log_path(f"2025-01-01T{hour:02}")


def make_archive_df(spark, *lines: tuple[int, str]):
    """Build a DataFrame of archived log lines from (append minute, text) pairs."""
    rows = [
        ("f", line_number, at(minutes=minute), text)
        for line_number, (minute, text) in enumerate(lines)
    ]
    return make_df(spark, "log_lines", rows).withColumn("category", lit("read"))


def assert_equals_full_load(spark, raw_dir, target):
    assert_rows(
        spark.table(target[1]).select(*LOG_COLUMNS),
        collect_rows(parse_log_rows(RawTree(spark, raw_dir).lines("acme"))),
    )


def test_refresh_overwrites_only_partitions_with_new_rows(spark, raw, target):
    append_lines(
        raw,
        {
            path_for_hour(1): [make_line("a", 1)],
            path_for_hour(2): [make_line("b", 2)],
            path_for_hour(3): [make_line("c", 3)],
        },
    )
    assert refresh_share(spark, raw, "acme", *target) == [
        partition(1),
        partition(2),
        partition(3),
    ]
    files_before = data_files_by_partition("/".join(target))

    append_lines(
        raw,
        {
            path_for_hour(3): [make_line("a", 1), "cut{"],
            path_for_hour(4): [make_line("d", 4)],
            path_for_hour(2): [""],
        },
    )
    report_df = refresh_with_report(spark, raw, "acme", *target).drop(
        "year", "month", "day"
    )
    assert_rows(
        report_df,
        [
            (1, 1, 2, True),
            (2, 1, 1, False),
            (3, 1, 1, False),
            (4, 0, 1, True),
            (None, 0, 1, True),
        ],
    )
    files_after = data_files_by_partition("/".join(target))
    assert [
        files_before[partition(hour)] == files_after[partition(hour)]
        for hour in (1, 2, 3)
    ] == [False, True, True]
    assert_equals_full_load(spark, raw, target)


def test_refresh_without_new_data_writes_nothing(spark, raw, target):
    def get_mtimes():
        return {file: file.stat().st_mtime_ns for file in Path(*target).rglob("*")}

    append_lines(raw, {path_for_hour(1): [make_line("a", 1)], path_for_hour(2): [" "]})
    refresh_share(spark, raw, "acme", *target)
    mtimes_before = get_mtimes()
    assert refresh_share(spark, raw, "acme", *target) == []
    assert get_mtimes() == mtimes_before


def test_refresh_replaces_partial_line_once_complete(spark, raw, target):
    full_line = make_line("b", 1)
    append_lines(raw, {path_for_hour(1): [make_line("a", 1), full_line[:20]]}, end="")
    refresh_share(spark, raw, "acme", *target)
    append_lines(raw, {path_for_hour(1): [full_line[20:]]})
    refresh_share(spark, raw, "acme", *target)
    assert collect_column(spark.table(target[1]), "correlationId") == ["a", "b"]


def test_refresh_defers_changes_outside_hour_range(spark, raw, target):
    append_lines(
        raw,
        {path_for_hour(1): [make_line("a", 1)], path_for_hour(5): [make_line("b", 5)]},
    )
    recent_hours = ("2025-01-01T04:00", "2025-01-02")
    initial_partitions = refresh_share(spark, raw, "acme", *target, hours=recent_hours)
    assert initial_partitions == [partition(1), partition(5)]
    append_lines(
        raw,
        {path_for_hour(1): [make_line("c", 1)], path_for_hour(5): [make_line("d", 5)]},
    )
    assert refresh_share(spark, raw, "acme", *target, hours=recent_hours) == [
        partition(5)
    ]
    assert refresh_share(spark, raw, "acme", *target) == [partition(1)]
    assert_equals_full_load(spark, raw, target)


def test_refresh_processes_backlog_in_bounded_batches(spark, raw, target):
    append_lines(raw, {path_for_hour(1): [make_line("a", 1)]})
    refresh_share(spark, raw, "acme", *target)
    append_lines(
        raw,
        {
            path_for_hour(hour): [make_line("b", hour), make_line("late", 1)]
            for hour in (1, 2, 3)
        },
    )
    with mock.patch.object(
        RawTree, "lines_of", autospec=True, side_effect=RawTree.lines_of
    ) as read_spy:
        assert refresh_share(spark, raw, "acme", *target, files_per_step=2) == [
            partition(hour) for hour in (1, 2, 3)
        ]
    assert [sorted(call.args[2]) for call in read_spy.call_args_list] == [
        [path_for_hour(1), path_for_hour(2)],
        [path_for_hour(3)],
    ]
    assert_equals_full_load(spark, raw, target)


def test_refresh_retains_rows_from_deleted_raw_files(spark, tmp_path, target):
    append_lines(f"{tmp_path}/then", {path_for_hour(1): [make_line("a", 1)]})
    append_lines(f"{tmp_path}/now", {path_for_hour(2): [make_line("late", 1)]})
    for snapshot in ("then", "now"):
        refresh_share(spark, f"{tmp_path}/{snapshot}", "acme", *target)
    assert collect_column(spark.table(target[1]), "correlationId") == ["a", "late"]


@parametrize_failure_points
def test_interrupted_refresh_can_be_retried(spark, raw, target, stop):
    append_lines(raw, {path_for_hour(1): [make_line("a", 1)]})
    refresh_share(spark, raw, "acme", *target)
    append_lines(
        raw,
        {path_for_hour(1): [make_line("b", 1)], path_for_hour(2): [make_line("c", 2)]},
    )
    with stopped_at(*stop):
        refresh_share(spark, raw, "acme", *target)
    spark.sql(f"DROP TABLE {target[1]}")
    refresh_share(spark, raw, "acme", *target)
    assert_equals_full_load(spark, raw, target)


@pytest.mark.parametrize("order", list(permutations(range(2))), ids=str)
def test_merge_keeps_latest_record_regardless_of_batch_order(spark, target, order):
    batches = [
        make_archive_df(
            spark,
            (1, make_line("moved", 1)),
            (1, make_line("twice", 2, uri="old")),
            (1, make_line("twice", 2, uri="new")),
        ),
        make_archive_df(
            spark,
            (2, make_line("moved", 3)),
            (2, make_line("fresh", 2)),
            (2, make_line(None, 2)),
            (2, "cut{"),
        ),
    ]
    for index in (*order, order[0]):
        table = merge_deliveries(spark, batches[index], *target)
    merged_df = table.read().select("correlationId", "hour", "uri")
    assert_rows(
        merged_df, [("moved", 3, None), ("twice", 2, "new"), ("fresh", 2, None)]
    )


@parametrize_failure_points
def test_interrupted_merge_can_be_retried(spark, target, stop):
    merge_deliveries(
        spark,
        make_archive_df(spark, (1, make_line("a", 1)), (1, make_line("b", 1))),
        *target,
    )
    updates_df = make_archive_df(spark, (2, make_line("a", 2)))
    with stopped_at(*stop):
        merge_deliveries(spark, updates_df, *target)
    assert_rows(
        merge_deliveries(spark, updates_df, *target)
        .read()
        .select("correlationId", "hour"),
        [("a", 2), ("b", 1)],
    )


def test_merge_upserts_late_lines_without_restoring_stale_records(spark, raw, target):
    def append_and_merge(mtime_minute, hour, *lines, end="\n"):
        append_lines(raw, {path_for_hour(hour): lines}, end)
        os.utime(Path(raw, path_for_hour(hour)), (60 * mtime_minute,) * 2)
        return dict(
            collect_rows(
                merge_share(spark, raw, "acme", *target)
                .read()
                .select("correlationId", "uri")
            )
        )

    late_line = make_line("b", 10, uri="last")
    append_and_merge(1, 10, make_line("a", 10, uri="stale"), late_line[:20], end="")
    append_and_merge(
        2, 11, make_line("a", 10, uri="revised"), make_line("b", 10, uri="first")
    )
    assert append_and_merge(3, 10, late_line[20:], make_line("c", 10)) == {
        "a": "revised",
        "b": "last",
        "c": None,
    }


def test_multi_chunk_file_round_trips_and_merge_keeps_latest_records(
    spark, raw, target, tmp_path
):
    versions = [
        [make_line(f"id-{i}", 1, uri=version) for i in range(50)]
        for version in ("stale", "revised")
    ]
    append_lines(
        raw,
        {
            path_for_hour(1): [
                *versions[0],
                *[""] * LINE_NUMBERS_PER_CHUNK,
                *versions[1],
            ]
        },
    )
    archive_tree(RawTree(spark, raw), f"{tmp_path}/data")
    assert restore_tree(spark, f"{tmp_path}/data", f"{tmp_path}/again") == 1
    assert (
        Path(tmp_path, "again", path_for_hour(1)).read_bytes()
        == Path(raw, path_for_hour(1)).read_bytes()
    )
    assert (
        collect_column(
            merge_share(spark, f"{tmp_path}/again", "acme", *target).read(), "uri"
        )
        == ["revised"] * 50
    )


def test_merge_rejects_table_created_by_another_job_type(spark, raw, target):
    append_lines(raw, {path_for_hour(1): [make_line("a", 1)]})
    load_share(spark, raw, "acme", *target)
    with pytest.raises(ValueError, match="Another kind of job"):
        merge_deliveries(spark, make_archive_df(spark, (1, make_line("b", 1))), *target)


def test_reconcile_detects_missing_duplicate_and_modified_rows(spark):
    def make_lines_df(*lines):
        return make_archive_df(spark, *((0, line) for line in lines))

    raw_df = make_lines_df(
        make_line("a", 1),
        make_line("b", 2),
        make_line("b", 2),
        make_line("c", 3),
        make_line("d", 4, uri="x"),
        "cut{",
    )
    table_df = make_lines_df(
        make_line("a", 1),
        make_line("b", 2),
        make_line("c", 3),
        make_line("c", 3),
        make_line("d", 4, statusText="x"),
        make_line("e", 5),
    )
    report_df = reconcile(parse_log_rows(table_df), raw_df).select(
        "hour", "missing_rows", "surplus_rows"
    )
    assert_rows(
        report_df, [(1, 0, 0), (2, 1, 0), (3, 0, 1), (4, 1, 1), (5, 0, 1), (None, 1, 0)]
    )


@pytest.fixture
def fragmented(spark, target) -> LogTable:
    """Build a table with four files each in the hour 1 and null partitions, and one file in hour 2."""
    table = LogTable(spark, *target)
    for batch in range(4):
        lines = [
            make_line("same", 1, 59 - minute) for minute in range(batch, 60, 4)
        ] + ["cut{"]
        if batch == 0:
            lines.append(make_line("b", 2))
        table.append(
            parse_log_rows(make_archive_df(spark, *((0, line) for line in lines)))
        )
    return table


def test_read_partitions_filters_directly_on_partition_columns(fragmented):
    filtered_df = fragmented.read_partitions(
        [
            name
            for name in data_files_by_partition(fragmented.location)
            if name != partition(1)
        ]
    )
    assert collect_column(filtered_df, "hour") == [2, *[None] * 4]
    assert "concat" not in query_plan(filtered_df, "formatted")


def test_compaction_rewrites_only_fragmented_partitions(spark, target, fragmented):
    original_rows = collect_rows(fragmented.read())
    files_before = data_files_by_partition(fragmented.location)
    report_df = compact(spark, *target).select(
        "hour", "row_count", "files_before", "files_after"
    )
    assert_rows(report_df, [(1, 60, 4, 1), (2, 1, 1, 1), (None, 4, 4, 1)])
    files_after = data_files_by_partition(fragmented.location)
    assert files_after[partition(2)] == files_before[partition(2)] and in_time_order(
        *files_after[partition(1)]
    )
    assert_rows(fragmented.read(), original_rows)
    compact(spark, *target)
    assert data_files_by_partition(fragmented.location) == files_after


def test_compaction_splits_large_partition_into_multiple_files(
    spark, target, fragmented
):
    original_rows = collect_rows(fragmented.read())
    partition_bytes = sum(
        file.stat().st_size
        for file in data_files_by_partition(fragmented.location)[partition(1)]
    )
    compact(spark, *target, target_bytes=partition_bytes * 2 // 3)
    files = data_files_by_partition(fragmented.location)[partition(1)]
    assert len(files) == 2 and all(map(in_time_order, files))
    assert_rows(fragmented.read(), original_rows)


def test_interrupted_compaction_recovers_deleted_partition_on_retry(
    spark, target, fragmented
):
    original_rows = collect_rows(fragmented.read())
    with stopped_at(PartitionedTable, "_publish"):
        compact(spark, *target)
    for file in data_files_by_partition(fragmented.location)[partition(1)]:
        file.unlink()
    compact(spark, *target)
    assert_rows(fragmented.read(), original_rows)
