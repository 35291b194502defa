"""Tests for streaming jobs under restarts, reprocessed batches and late records. The malformed lines are synthetic."""

import os
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from storetrail.ingest.compaction import compact
from storetrail.ingest.load import load_share
from storetrail.session import overridden
from storetrail.streaming.feed import FeedJob, read_feed
from storetrail.streaming.hourly_traffic import HourlyTraffic
from storetrail.streaming.log_files import first_open_hour, stream_closed_hours
from storetrail.streaming.object_state import ObjectState
from storetrail.streaming.read_budget import ReadBudget
from storetrail.streaming.replay import replay
from storetrail.streaming.retry_recovery import RetryRecovery
from storetrail.streaming.throttle_alerts import ThrottleAlerts
from storetrail.streaming.unique_requests import UniqueRequests
from tests.builders import (
    START,
    append_lines,
    arrow_table,
    at,
    data_files_by_partition,
    make_df,
    log_line,
    log_path,
    record,
    uri,
)
from tests.comparison import assert_rows, collect_column


def deliver_batch(job: FeedJob, *records: dict, twice: bool = False) -> None:
    """Write a new file to the job's input directory and run the job; ``twice`` reprocesses the batch."""
    input_dir = Path(f"{job.folder}-inbox")
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table("access_records", records),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    job.catch_up(read_feed(job.spark, str(input_dir)))
    if twice:
        delete_last_commits(job.checkpoints)
        job.catch_up(read_feed(job.spark, str(input_dir)))


def delete_last_commits(checkpoint_root: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(checkpoint_root).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


def test_hour_stays_open_until_grace_period_ends():
    hours = [
        first_open_hour(timedelta(hours=2), f"2025-01-01T{now}")
        for now in ("12:59", "13:00")
    ]
    assert hours == [
        datetime(2025, 1, 1, hour, tzinfo=timezone.utc) for hour in (10, 11)
    ]


def test_files_are_loaded_once_their_hour_has_closed(spark, raw, target):
    def run_stream(closed_before):
        table = stream_closed_hours(
            spark, raw, "acme", *target, closed_before, files_per_batch=1
        )
        return collect_column(table.read(), "correlationId")

    assert run_stream("2025-01-01T10:00") == []
    append_lines(
        raw,
        {
            log_path("2025-01-01T10"): [log_line("a"), "cut{"],
            log_path("2025-01-01T11"): [log_line("b")],
        },
    )
    assert run_stream("2025-01-01T11:30") == ["a", None]
    append_lines(raw, {log_path("2025-01-01T11"): [log_line("c")]})
    append_lines(raw, {log_path("2020-05-05T05", "delete"): [log_line("a")]})
    assert run_stream("2025-01-01T12:00") == ["a", "a", "b", "c", None]
    delete_last_commits(target[0])
    spark.sql(f"DROP TABLE {target[1]}")
    assert run_stream("2025-01-01T12:00") == ["a", "a", "b", "c", None]
    assert "year=2025/month=1/day=1/hour=10" in data_files_by_partition(
        "/".join(target)
    )
    with pytest.raises(ValueError, match="written by a stream"):
        compact(spark, *target)


def test_stream_rejects_batch_loaded_table(spark, raw, target):
    append_lines(raw, {log_path(): [log_line("a")]})
    load_share(spark, raw, "acme", *target)
    with pytest.raises(ValueError, match="loaded in batch"):
        stream_closed_hours(spark, raw, "acme", *target, None)


def test_hourly_totals_count_records_once_and_store_late_records_separately(
    spark, folder
):
    deliver_batch(HourlyTraffic(spark, folder), record(), record(None))
    job = HourlyTraffic(spark, folder)
    on_time_record = record(arrived_at=at(hours=2), status_code=500)
    late_record = record(arrived_at=at(days=9), correlation_id="late")
    deliver_batch(job, on_time_record, late_record, twice=True)
    assert_rows(job.result(), [("lake", "read", START, 2, 1, 200, 1)])
    assert collect_column(spark.read.parquet(f"{folder}/late"), "correlation_id") == [
        "late"
    ]


def test_input_file_with_old_modification_time_is_not_skipped(spark, folder):
    job = HourlyTraffic(spark, folder)
    deliver_batch(job, record())
    pq.write_table(
        arrow_table("access_records", [record()]), f"{folder}-inbox/old.parquet"
    )
    os.utime(f"{folder}-inbox/old.parquet", (1e9, 1e9))
    deliver_batch(job)
    assert collect_column(job.result(), "requests") == [2]


def test_deduplicates_requests_regardless_of_arrival_delay(spark, folder):
    duplicates = [
        record(arrived_at=at(minutes=minute), status_code=200 + minute)
        for minute in (3, 1, 2)
    ]
    deliver_batch(UniqueRequests(spark, folder), *duplicates)
    job = UniqueRequests(spark, folder)
    late_arrival = {"arrived_at": at(days=90)}
    deliver_batch(
        job,
        record(**late_arrival),
        record(account="vault", **late_arrival),
        record(correlation_id=None, **late_arrival),
        twice=True,
    )
    deduplicated_df = job.result().select("account", "arrived_at", "status_code")
    assert_rows(
        deduplicated_df, [("lake", at(minutes=1), 201), ("vault", at(days=90), 200)]
    )
    assert collect_column(
        spark.read.parquet(f"{folder}/unidentified"), "correlation_id"
    ) == [None]
    with overridden(spark, job.settings):
        state_df = spark.read.load(f"{job.checkpoints}/requests", "statestore")
        assert {dtype for _, dtype in state_df.select("value.*").dtypes} == {
            "timestamp"
        } and state_df.count() == 2


def test_alert_fires_immediately_and_is_retracted_when_window_throttle_rate_drops(
    spark, folder
):
    job = ThrottleAlerts(spark, folder)
    future_dated_record = record(at(days=400), arrived_at=at(minutes=1))
    deliver_batch(
        job, *[record(status_code=503)] * 2, *[record()] * 8, future_dated_record
    )
    alerts = [
        ("lake", at(minutes=minute), at(minutes=minute + 5), 10, 2)
        for minute in range(-4, 1)
    ]
    assert_rows(job.result(), alerts)
    late_record = record(arrived_at=at(minutes=16))
    deliver_batch(
        ThrottleAlerts(spark, folder),
        late_record,
        record(at(minutes=3), arrived_at=at(minutes=18)),
        twice=True,
    )
    assert_rows(job.result(), alerts[:3])


def test_late_change_does_not_overwrite_newer_state(spark, folder):
    def make_change(path, operation, minute, **fields):
        return record(
            at(minutes=minute), uri=uri(path), operation_name=operation, **fields
        )

    job = ObjectState(spark, folder, buckets=3)
    job.add_listing(
        make_df(
            spark,
            "stored_objects",
            [(path, "lake", 1, "Hot", START) for path in ("/d/old", "/d/gone")],
        )
    )
    deliver_batch(
        job,
        make_change("/d/gone", "DeleteBlob", 5),
        make_change("/e/new", "PutBlob", 5, etag="v2"),
    )
    late_changes = [
        make_change("/d/gone", "PutBlob", 5),
        make_change("/e/new", "DeleteBlob", 4),
        make_change("/e/new", "FlushFile", 5),
    ]
    denied_delete = make_change("/d/old", "DeleteFile", 9, status_code=403)
    deliver_batch(
        ObjectState(spark, folder, buckets=7), *late_changes, denied_delete, twice=True
    )
    changed_rows = [
        ("/d/gone", False, at(minutes=5), None),
        ("/e/new", True, at(minutes=5), "v2"),
    ]
    assert_rows(
        job.result().drop("account"), [("/d/old", True, START, None), *changed_rows]
    )


def test_base_table_is_not_rewritten_until_batches_are_merged(spark, folder):
    def deliver_changes(operation, minute, object_ids, twice=False):
        changes = [
            record(at(minutes=minute), uri=uri(f"/d{n}/f"), operation_name=operation)
            for n in object_ids
        ]
        deliver_batch(ObjectState(spark, folder, fold_every=2), *changes, twice=twice)

    job = ObjectState(spark, folder)
    job.add_listing(
        make_df(
            spark,
            "stored_objects",
            [(f"/d{n}/f", "lake", 1, "Hot", START) for n in range(40)],
        )
    )
    base_files = data_files_by_partition(job.objects.location)
    deliver_changes("DeleteBlob", 5, range(20))
    deliver_changes("PutBlob", 6, range(10))
    assert (
        data_files_by_partition(job.objects.location) == base_files
        and job.recent.read().count() == 30
    )
    deliver_changes("PutBlob", 4, range(15, 30), twice=True)
    assert data_files_by_partition(job.objects.location) != base_files
    states = [(True, 6), (False, 5), (True, 4), (True, 0)]
    expected = [
        (f"/d{n}/f", states[n // 10][0], at(minutes=states[n // 10][1]))
        for n in range(40)
    ]
    assert_rows(
        job.result().select("object_path", "is_present", "changed_at"), expected
    )


def test_matches_failure_to_retry_across_restarts_in_either_arrival_order(
    spark, folder
):
    def make_attempt(request_id, status, event_minute, arrival_minute):
        return record(
            at(minutes=event_minute),
            client_request_id=request_id,
            status_code=status,
            arrived_at=at(minutes=arrival_minute),
        )

    first_batch = [
        make_attempt("slow", 503, 0, 1),
        make_attempt("never", 500, 0, 1),
        make_attempt("swapped", 200, 6, 7),
    ]
    deliver_batch(
        RetryRecovery(spark, folder), *first_batch, make_attempt("other", 200, 19, 20)
    )
    second_batch = [
        make_attempt("slow", 200, 5, 20),
        make_attempt("never", 200, 5.1, 20),
        make_attempt("swapped", 503, 5, 20),
    ]
    job = RetryRecovery(spark, folder)
    deliver_batch(job, *second_batch, make_attempt("newest", 503, 99, 99), twice=True)
    recovery_times = {
        "slow": at(minutes=5),
        "never": None,
        "swapped": at(minutes=6),
        "newest": None,
    }
    assert_rows(
        job.result().select("client_request_id", "recovered_at"), recovery_times.items()
    )


def test_read_budget_alerts_once_at_arrival_that_crosses_threshold(spark, folder):
    deliver_batch(
        ReadBudget(spark, folder, budget=300), record(), record(account="vault")
    )
    job = ReadBudget(spark, folder, budget=300)
    deliver_batch(
        job, *(record(arrived_at=at(hours=hour)) for hour in (4, 2, 3)), twice=True
    )
    deliver_batch(job, record(arrived_at=at(days=5)))
    day = date(2024, 12, 16)
    assert_rows(
        job.result(), [("lake", day, 500, at(hours=3)), ("vault", day, 100, None)]
    )
    assert_rows(job.alerts.read(), [("lake", day, at(hours=3))])


def test_history_replays_only_once_and_job_resumes_with_live_feed(spark, folder):
    job = HourlyTraffic(spark, folder)
    late_record = record(arrived_at=at(days=1))
    history_df = make_df(
        spark,
        "access_records",
        [*(record(at(minutes=minute)) for minute in range(4)), late_record],
    )
    replay(job, history_df, batches=2)
    assert_rows(
        spark.read.parquet(f"{folder}/late").select("uri", "etag"),
        [(late_record["uri"], "v1")],
    )
    deliver_batch(job, record(at(minutes=30)))
    assert collect_column(job.result(), "requests") == [5]
    with pytest.raises(FileExistsError):
        replay(job, history_df, batches=2)
