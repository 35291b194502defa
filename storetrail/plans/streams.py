"""Plans that replay historical data through the streaming jobs, resuming from the checkpoint for each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storetrail.functions.numbers import GIB
from storetrail.functions.times import Instant
from storetrail.plans.defaults import SHARE
from storetrail.plans.output import resolve_output_target, resolve_output_folder
from storetrail.sources.archive import read_archive, staged_share
from storetrail.sources.files import Location
from storetrail.sources.tables import read_table
from storetrail.streaming.feed import FeedJob
from storetrail.streaming.hourly_traffic import HourlyTraffic
from storetrail.streaming.log_files import stream_closed_hours
from storetrail.streaming.object_state import ObjectState
from storetrail.streaming.read_budget import ReadBudget
from storetrail.streaming.replay import replay
from storetrail.streaming.retry_recovery import RetryRecovery
from storetrail.streaming.throttle_alerts import ThrottleAlerts
from storetrail.streaming.unique_requests import UniqueRequests

BATCHES = 3


def stream_ingest_logs(
    spark: SparkSession,
    data_dir: str,
    share: str = SHARE,
    run_times: Sequence[Instant] = ("2024-12-31T16:00", "2025-01-01T08:00"),
    out_dir: str | None = None,
) -> DataFrame:
    """Stream a share's files into a table, ingesting the hours closed at each of ``run_times``, then the rest."""
    output_dir, table_name = resolve_output_target(spark, out_dir, "streamed_logs")
    if Location(spark, f"{output_dir}/{table_name}").exists():
        raise FileExistsError(
            f"A stream has written to {output_dir} before, and would take the same files as new."
        )
    with staged_share(read_archive(spark, data_dir, share), share) as raw_root:
        for closed_before in (*run_times, None):
            table = stream_closed_hours(
                spark, raw_root, share, output_dir, table_name, closed_before
            )
    return table.read()


def stream_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly totals per account and category, quarantining records that arrive too late."""
    return _run_replay(
        HourlyTraffic(spark, resolve_output_folder(spark, out_dir, "hourly_traffic")),
        data_dir,
        batches,
    )


def stream_unique_requests(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate the stream so that each request is emitted exactly once."""
    return _run_replay(
        UniqueRequests(spark, resolve_output_folder(spark, out_dir, "unique_requests")),
        data_dir,
        batches,
    )


def stream_throttle_alerts(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each five-minute window with heavy throttling."""
    return _run_replay(
        ThrottleAlerts(spark, resolve_output_folder(spark, out_dir, "throttle_alerts")),
        data_dir,
        batches,
    )


def stream_object_state(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply the writes and deletes in the feed to the object listing."""
    job = ObjectState(spark, resolve_output_folder(spark, out_dir, "object_state"))
    job.add_listing(read_table(spark, data_dir, "stored_objects"))
    return _run_replay(job, data_dir, batches)


def stream_retry_recovery(
    spark: SparkSession,
    data_dir: str,
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Match each server error with its successful retry, if any."""
    return _run_replay(
        RetryRecovery(spark, resolve_output_folder(spark, out_dir, "retry_recovery")),
        data_dir,
        batches,
    )


def stream_read_budget(
    spark: SparkSession,
    data_dir: str,
    budget: int = GIB,
    batches: int = BATCHES,
    out_dir: str | None = None,
) -> DataFrame:
    """Track each account's daily read volume and record when it crosses ``budget``."""
    return _run_replay(
        ReadBudget(spark, resolve_output_folder(spark, out_dir, "read_budget"), budget),
        data_dir,
        batches,
    )


def _run_replay(job: FeedJob, data_dir: str, batches: int) -> DataFrame:
    replay(job, read_table(job.spark, data_dir, "access_records"), batches)
    return job.result()
