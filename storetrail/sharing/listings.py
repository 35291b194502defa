"""Flatten the control plane's JSON listings, which have the form ``{"value": [entry, ...]}``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, posexplode, regexp_extract

from storetrail.functions.documents import unwrap_envelope, parse_envelope

# Captures the resource group from a resource id. Intentionally greedy: matches up to the last "/providers".
RESOURCE_GROUP_PATTERN = r".*/resourceGroups/(.*)/providers.*"


def parse_entries(
    listings: DataFrame, json_col: str, schema: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode listings into ``position`` and ``entry`` rows. Null, malformed and error documents yield no rows.

    Entries are parsed individually, so a schema mismatch produces null fields in that entry only.
    """
    parsed = listings.select(
        *keep_cols, parse_envelope(json_col, "value array<string>").alias("listing")
    )
    exploded = parsed.select(
        *keep_cols,
        posexplode(unwrap_envelope(col("listing"))["value"]).alias("position", "entry"),
    )
    return exploded.withColumn("entry", from_json("entry", schema))


def account_entries(account_listings: DataFrame) -> DataFrame:
    """Return every listed account with its subscription, tenant, resource id, resource group and location."""
    keep_cols = ("subscription_id", "tenant_id", "list_position")
    return parse_entries(
        account_listings,
        "accounts_json",
        "name string, id string, location string",
        keep_cols,
    ).select(
        *keep_cols,
        col("position").alias("entry_position"),
        col("entry.name").alias("account"),
        col("entry.id").alias("resource_id"),
        # Anchor the regex so that a non-matching id is not retried at every character offset.
        regexp_extract("entry.id", f"(?m)^{RESOURCE_GROUP_PATTERN}", 1).alias(
            "resource_group"
        ),
        "entry.location",
    )


def parse_invitations(catalog_listings: DataFrame) -> DataFrame:
    """Return the invitations received by each catalog, with their senders."""
    schema = "name string, properties struct<senderTenantName string, location string>"
    return parse_entries(
        catalog_listings, "invitations_json", schema, ["catalog_name"]
    ).select(
        "catalog_name",
        col("position").alias("invitation_position"),
        col("entry.name").alias("invitation_id"),
        col("entry.properties.senderTenantName").alias("sender"),
        col("entry.properties.location").alias("share_location"),
    )


def root_collections(catalog_listings: DataFrame) -> DataFrame:
    """Return the name of each catalog's first listed collection as ``root_collection``."""
    collections = parse_entries(
        catalog_listings, "collections_json", "name string", ["catalog_name"]
    )
    first_entries = collections.filter(col("position") == 0)
    return first_entries.select(
        "catalog_name", col("entry.name").alias("root_collection")
    )
