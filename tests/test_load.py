"""Tests for full loads, backfills, validation and table lookups. Malformed lines are synthetic."""

import logging
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error

from storetrail.ingest.load import load_all_shares, load_share, union_share_tables
from storetrail.ingest.lookups import (
    earliest_rows,
    operation_counts,
    requests_between,
    requests_of_operation,
)
from storetrail.ingest.quarantine import load_validated
from storetrail.session import overridden
from storetrail.sources.layout import PROVIDER_SETTING
from storetrail.sources.log_table import HOUR_COLUMNS, LogTable
from storetrail.sources.partitioned import NULL_FOLDER
from tests.builders import (
    append_lines,
    data_files_by_partition,
    in_time_order,
    log_line,
    log_path,
)
from tests.comparison import assert_rows, query_plan, collect_rows, collect_column

NULL_HOUR_PARTITION = "/".join(f"{name}={NULL_FOLDER}" for name in HOUR_COLUMNS)

TREE = {
    log_path("2024-12-31T23"): [
        log_line("c", "2024-12-31T23:50:00Z"),
        log_line("a", "2024-12-31T23:10:00Z"),
        "cut{",
    ],
    log_path("2025-01-01T00", "write"): [
        log_line("d", "2025-01-01T00:00:00Z", operationName="AppendFile"),
        log_line("b", "2024-12-31T23:30:00Z", operationName="appendfile"),
    ],
    log_path("2025-01-01T05"): [log_line("e", "2025-01-01T05:00:00Z")],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> LogTable:
    base_dir = tmp_path_factory.mktemp("loaded")
    append_lines(f"{base_dir}/raw", TREE)
    return load_share(
        spark, f"{base_dir}/raw", "acme", f"{base_dir}/tables", "acme_logs"
    )


def test_table_is_external_and_partitioned_by_event_hour(spark, loaded):
    assert spark.catalog.getTable(loaded.name).tableType == "EXTERNAL"
    assert loaded.location.endswith("/tables/acme_logs")
    files = data_files_by_partition(loaded.location)
    hours = {
        "year=2024/month=12/day=31/hour=23",
        "year=2025/month=1/day=1/hour=0",
        "year=2025/month=1/day=1/hour=5",
    }
    assert set(files) == {*hours, NULL_HOUR_PARTITION}
    assert all(len(paths) == 1 and in_time_order(paths[0]) for paths in files.values())


def test_operation_counts_and_lookups_are_case_sensitive(spark, loaded):
    counts = operation_counts(spark, loaded.name)
    appends = requests_of_operation(spark, loaded.name, "AppendFile")
    assert_rows(
        counts, [("ReadFile", 3), ("AppendFile", 1), ("appendfile", 1), (None, 1)]
    )
    assert collect_column(appends, "correlationId") == ["d"]
    assert "ReadSchema: struct<operationName:string>" in query_plan(counts, "formatted")
    assert "EqualTo(operationName,AppendFile)" in query_plan(appends, "formatted")


def test_adjacent_time_ranges_have_no_gaps_or_overlap(spark, loaded):
    def get_ids(start, end):
        return collect_column(
            requests_between(spark, loaded.name, start, end), "correlationId"
        )

    assert get_ids("2024-12-31T23:30", "2025-01-01") == ["b", "c"]
    assert get_ids("2025-01-01T02:00+02:00", datetime(2025, 1, 1, 5)) == ["d"]
    assert get_ids("2024-12-31T23:30", "2025-01-01T05:00:00.000001") == [
        "b",
        "c",
        "d",
        "e",
    ]
    assert get_ids("2025-01-02", "2024-01-01") == []


def test_earliest_rows_returns_malformed_rows_first_without_global_sort(loaded):
    preview_df = earliest_rows(loaded.read(), 3)
    assert [row.correlationId for row in preview_df.collect()] == [None, "a", "b"]
    assert "TakeOrderedAndProject" in query_plan(preview_df)


def test_time_range_lookup_prunes_partitions(spark, raw, target):
    append_lines(raw, TREE)
    table = load_share(spark, raw, "acme", *target)
    for partition in ("year=2025/month=1/day=1/hour=5", NULL_HOUR_PARTITION):
        data_files_by_partition(table.location)[partition][0].write_text(
            "no longer Parquet"
        )
    assert (
        len(
            collect_rows(
                requests_between(spark, table.name, "2024-12-31", "2025-01-01T05:00")
            )
        )
        == 4
    )


def test_load_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, raw, target, caplog
):
    append_lines(
        raw,
        {
            **TREE,
            log_path("2025-06-01T00", share="other"): [
                log_line("z", "2025-06-01T00:00:00Z")
            ],
        },
    )
    load_share(spark, raw, "acme", *target)
    with overridden(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ), caplog.at_level(logging.INFO):
        table = load_share(spark, raw, "other", *target)
    assert collect_column(table.read(), "correlationId") == ["z"]
    assert len(data_files_by_partition(table.location)) == 1
    assert "durationMs: long" in caplog.text


def test_large_partition_is_written_by_multiple_tasks(spark, raw, target):
    for account in range(8):
        lines = [
            log_line(f"{account}-{n}", f"2025-01-01T10:{n * 7 % 60:02}:00Z")
            for n in range(300)
        ]
        append_lines(raw, {log_path(account=f"account{account}"): lines})
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        table = load_share(spark, raw, "acme", *target)
    (files,) = data_files_by_partition(table.location).values()
    assert len(files) > 1 and all(map(in_time_order, files))
    assert table.read().count() == 2400


def test_backfill_reads_only_matching_directories(spark, raw, target):
    corrupt_paths = [
        log_path("2025-01-01T00"),
        log_path("2024-12-31T23", "write"),
        log_path("2025-01-02T01", "write"),
    ]
    append_lines(
        raw, {**TREE, **{f"{path}.gz": ["not compressed"] for path in corrupt_paths}}
    )
    table = load_share(
        spark,
        raw,
        "acme",
        *target,
        categories=["write"],
        hours=("2025-01-01", "2025-01-02T01:00"),
    )
    assert collect_column(table.read(), "correlationId") == ["b", "d"]


def test_loads_min_and_max_sentinel_timestamps(spark, raw, target):
    append_lines(
        raw,
        {
            log_path(): [
                log_line("a", "0001-01-01T00:00:00Z"),
                log_line("z", "9999-12-31T23:59:59Z"),
            ]
        },
    )
    table = load_share(spark, raw, "acme", *target)
    assert_rows(
        table.read().select("correlationId", *HOUR_COLUMNS),
        [("a", 1, 1, 1, 0), ("z", 9999, 12, 31, 23)],
    )


def test_unknown_share_leaves_table_unchanged(spark, raw, target):
    append_lines(raw, TREE)
    table = load_share(spark, raw, "acme", *target)
    with pytest.raises(FileNotFoundError, match="amce"):
        load_share(spark, raw, "amce", *target)
    assert table.read().count() == 6


def test_read_or_write_failure_during_reload_leaves_table_unchanged(spark, raw, target):
    append_lines(raw, TREE)
    original_rows = collect_rows(load_share(spark, raw, "acme", *target).read())
    append_lines(
        raw,
        {
            f"{log_path(share='broken')}.gz": ["not compressed"],
            log_path(share="new"): [log_line("z")],
        },
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_share(spark, raw, "broken", *target)
    assert_rows(spark.table(target[1]), original_rows)

    def failing_writer(table, rows, spread=None, writer=LogTable._writer):
        return writer(
            table,
            rows,
            lambda df: df.withColumn("uri", raise_error("disk full").cast("string")),
        )

    with mock.patch.object(LogTable, "_writer", failing_writer), pytest.raises(
        Exception, match="disk full"
    ):
        load_share(spark, raw, "new", *target)
    assert_rows(spark.table(target[1]), original_rows)
    assert_rows(load_share(spark, raw, "acme", *target).read(), original_rows)


def test_wrong_provider_does_not_truncate_table(spark, raw, target):
    append_lines(raw, TREE)
    table = load_share(spark, raw, "acme", *target)
    with overridden(spark, {PROVIDER_SETTING: "Other"}), pytest.raises(
        ValueError, match="folders are: Cloud.Storage"
    ):
        load_share(spark, raw, "acme", *target)
    assert table.read().count() == 6


def test_empty_share_creates_empty_table(spark, raw, target):
    Path(raw, "acme").mkdir()
    table = load_share(spark, raw, "acme", *target)
    assert table.read().isEmpty() and table.read().columns == table.schema.names


def test_orc_table_can_be_reopened_without_catalog_entry(spark, raw, target):
    append_lines(raw, TREE)
    written_rows = collect_rows(
        load_share(spark, raw, "acme", *target, file_format="orc").read()
    )
    spark.sql(f"DROP TABLE {target[1]}")
    assert_rows(LogTable.open(spark, *target, "orc").read(), written_rows)


def test_rejects_unsafe_arguments(spark, raw, target):
    append_lines(raw, TREE)
    with pytest.raises(ValueError, match="overlaps"):
        load_share(spark, raw, "acme", raw, "acme")
    with pytest.raises(ValueError, match="name of a share"):
        load_share(spark, raw, "..", *target)
    with pytest.raises(ValueError, match="table name"):
        load_share(spark, raw, "acme", target[0], "../raw")
    with pytest.raises(FileNotFoundError):
        load_share(spark, f"{raw}-mistyped", "acme", *target)
    with pytest.raises(FileNotFoundError):
        load_validated(spark, f"{raw}-mistyped", *target)
    assert all(Path(raw, path).exists() for path in TREE)


def test_load_all_shares_is_idempotent_with_one_table_per_share(spark, raw, target):
    shares = ("a-b", "a--b", "A b")
    append_lines(raw, {log_path(share=share): [log_line(share)] for share in shares})
    for _ in range(2):
        tables = load_all_shares(spark, raw, *target)
        assert_rows(
            union_share_tables(spark, tables).select("share_name", "correlationId"),
            zip(shares, shares),
        )
    assert len({table.location for table in tables.values()}) == 3


def test_per_share_containers_require_explicit_share_names(spark, raw, target):
    append_lines(
        raw, {log_path(share=f"{share}@inbox"): [log_line(share)] for share in "ab"}
    )
    tables = load_all_shares(spark, raw + "/{share}@inbox", *target, shares=["b"])
    assert_rows(
        union_share_tables(spark, tables).select("share_name", "correlationId"),
        [("b", "b")],
    )
    with pytest.raises(ValueError, match="name the shares"):
        load_all_shares(spark, raw + "/{share}@inbox", *target)


def test_validation_quarantines_invalid_lines_and_is_idempotent(spark, raw, target):
    invalid = {
        "cut{": "not_json",
        log_line("x", None): "bad_time",
        log_line("y", durationMs="slow"): "bad_number",
    }
    append_lines(
        raw,
        {
            log_path(): [log_line("a"), log_line("a"), "", *invalid],
            log_path(share="007"): [log_line("b")],
        },
    )
    for _ in range(2):
        result = load_validated(spark, raw, *target)
        assert_rows(
            result.quarantine, [(log_path(), *case) for case in invalid.items()]
        )
        valid_df = union_share_tables(spark, result.tables).select(
            "share_name", "correlationId"
        )
        assert_rows(valid_df, [("acme", "a"), ("acme", "a"), ("007", "b")])
        assert sum(collect_column(result.verdicts, "line_count")) == 6
