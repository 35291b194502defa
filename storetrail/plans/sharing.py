"""Plans that process control plane listings and requests to send and accept shares."""

from pyspark.sql import DataFrame, SparkSession

from storetrail.plans.output import resolve_output_target
from storetrail.sharing import accounts, shares
from storetrail.sources.archive import read_archive
from storetrail.sources.tables import read_requests, read_table, save_table

_SEND_INPUTS = ("send_requests", "account_listings", "catalog_listings")
_RECEIVE_INPUTS = ("receive_requests", "account_listings", "catalog_listings")


def plan_sent_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint_suffix: str | None = None,
    application: str | None = None,
) -> DataFrame:
    """Save the source, share and invitation that each log sharing request would create."""
    inputs = (read_table(spark, data_dir, name) for name in _SEND_INPUTS)
    plan_df = shares.sent_shares(*inputs, endpoint_suffix, application)
    return save_table(
        plan_df, *resolve_output_target(spark, out_dir, "sent_shares")
    ).drop("recipient", "asset_name", "asset_paths")


def plan_received_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    endpoint_suffix: str | None = None,
) -> DataFrame:
    """Save the invitations that each request would accept and the target locations for their logs."""
    inputs = (read_table(spark, data_dir, name) for name in _RECEIVE_INPUTS)
    plan_df = save_table(
        shares.received_shares(*inputs, endpoint_suffix),
        *resolve_output_target(spark, out_dir, "received_shares")
    )
    return plan_df.drop(
        "folder",
        "source_name",
        "resource_id",
        "resource_group",
        "location",
        "root_collection",
    )


def share_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which accepted shares have started delivering logs and which logs have no accepted share."""
    inputs = (read_table(spark, data_dir, name) for name in _RECEIVE_INPUTS)
    return shares.share_arrivals(
        shares.received_shares(*inputs), read_archive(spark, data_dir)
    )


def sender_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose logs would be written to the same container."""
    return shares.sender_containers(read_table(spark, data_dir, "catalog_listings"))


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all accounts with their subscription, resource group and location."""
    return accounts.account_directory(read_table(spark, data_dir, "account_listings"))


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that appear in the logs but not in any subscription listing."""
    return accounts.unknown_accounts(
        read_requests(spark, data_dir), read_table(spark, data_dir, "account_listings")
    )


def traffic_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by location, subscription and resource group."""
    return accounts.traffic_by_location(
        read_requests(spark, data_dir), read_table(spark, data_dir, "account_listings")
    )
