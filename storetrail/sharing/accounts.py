"""Look up accounts in subscription listings and attribute logged traffic to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from storetrail.functions.requests import read_bytes
from storetrail.operators.ranking import first_per_group, flag_first
from storetrail.sharing.listings import account_entries

# Lookup order across listings. The first entry with a matching account name takes precedence.
_SEARCH_ORDER = ("list_position", "entry_position", "subscription_id")


def tenant_accounts(account_listings: DataFrame) -> DataFrame:
    """Deduplicate entries by tenant and account name, keeping the first in lookup order."""
    return first_per_group(
        account_entries(account_listings), ["tenant_id", "account"], _SEARCH_ORDER
    )


def account_directory(account_listings: DataFrame) -> DataFrame:
    """Return all listing entries, with ``is_first`` flagging the first match per tenant and account."""
    entries = flag_first(
        account_entries(account_listings),
        ["tenant_id", "account"],
        _SEARCH_ORDER,
        "is_first",
    )
    return entries.select(
        "subscription_id",
        "entry_position",
        "tenant_id",
        "account",
        "resource_id",
        "resource_group",
        "location",
        (col("is_first") & col("account").isNotNull()).alias("is_first"),
    )


def unknown_accounts(requests: DataFrame, account_listings: DataFrame) -> DataFrame:
    """Return request counts and first/last seen times for logged accounts missing from every tenant's listings."""
    logged_accounts = requests.groupBy("share_name", "account").agg(
        count("*").alias("requests"),
        F.min("request_time").alias("first_seen"),
        F.max("request_time").alias("last_seen"),
    )
    listed_accounts = account_entries(account_listings).select("account").distinct()
    return logged_accounts.join(listed_accounts, "account", "left_anti").select(
        *logged_accounts.columns
    )


def traffic_by_location(requests: DataFrame, account_listings: DataFrame) -> DataFrame:
    """Aggregate traffic by location, subscription and resource group.

    Accounts with duplicate listings are attributed to the first one, and unlisted accounts are
    grouped under null keys, so request totals reconcile with the log.
    """
    traffic = requests.groupBy("account").agg(
        count("*").alias("requests"), read_bytes().alias("read_bytes")
    )
    order_by = ("list_position", "subscription_id", "entry_position")
    account_lookup = first_per_group(
        account_entries(account_listings), ["account"], order_by
    )
    return (
        traffic.join(account_lookup, "account", "left")
        .groupBy("location", "subscription_id", "resource_group")
        .agg(
            count("*").alias("accounts"),
            F.sum("requests").alias("requests"),
            F.sum("read_bytes").alias("read_bytes"),
        )
    )
