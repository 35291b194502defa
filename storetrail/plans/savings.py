"""Plans that report request and storage costs and identify savings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storetrail.functions.times import Instant
from storetrail.plans.defaults import COLD_BEFORE, REPORT_START
from storetrail.plans.output import resolve_output_folder
from storetrail.reports import cost, guidance, scorecard, storage
from storetrail.sources.archive import read_archive
from storetrail.sources.tables import read_requests, read_table


def transaction_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate request costs per account, day and price class."""
    return cost.transaction_cost(
        read_requests(spark, data_dir), read_table(spark, data_dir, "operation_prices")
    )


def caller_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge each share's request costs back to its callers."""
    return cost.caller_cost_ranking(
        read_requests(spark, data_dir), read_table(spark, data_dir, "operation_prices")
    )


def cold_data_savings(
    spark: SparkSession, data_dir: str, modified_before: Instant = COLD_BEFORE
) -> DataFrame:
    """Estimate the savings from moving cold data to the Cool tier."""
    objects_df, prices_df = (
        read_table(spark, data_dir, name) for name in ("stored_objects", "tier_prices")
    )
    usage_df = storage.object_usage(read_requests(spark, data_dir))
    return storage.cold_data_savings(objects_df, usage_df, prices_df, modified_before)


def lifecycle_rule_savings(
    spark: SparkSession,
    data_dir: str,
    listed_on: Instant = REPORT_START,
    after_days: Sequence[int] = storage.RULE_DAYS,
) -> DataFrame:
    """Compare age-based lifecycle rules that move data to the Cool tier, by savings and number of reads slowed."""
    objects_df, prices_df = (
        read_table(spark, data_dir, name) for name in ("stored_objects", "tier_prices")
    )
    return storage.lifecycle_rule_savings(
        objects_df, read_requests(spark, data_dir), prices_df, listed_on, after_days
    )


def written_never_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets whose new objects are never read or deleted."""
    return storage.written_never_read(
        storage.object_usage(read_requests(spark, data_dir))
    )


def small_file_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets with many small files and report the reads on those files."""
    return storage.small_file_datasets(
        read_table(spark, data_dir, "stored_objects"), read_requests(spark, data_dir)
    )


def reads_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data that is read too often or too rarely for its storage tier."""
    return storage.reads_by_tier(
        read_table(spark, data_dir, "stored_objects"), read_requests(spark, data_dir)
    )


def data_age_at_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of data at read time."""
    return storage.data_age_at_read(
        read_requests(spark, data_dir), read_table(spark, data_dir, "stored_objects")
    )


def account_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row of metrics per account, with one output directory per share."""
    report_df = scorecard.account_scorecard(read_archive(spark, data_dir))
    return scorecard.publish_per_share(
        report_df, resolve_output_folder(spark, out_dir, "scorecard")
    )


def optimization_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each account's recommended changes by estimated savings."""
    reference_dfs = (
        read_table(spark, data_dir, name)
        for name in ("stored_objects", "operation_prices", "tier_prices")
    )
    return guidance.optimization_guidance(
        read_requests(spark, data_dir), *reference_dfs
    )
