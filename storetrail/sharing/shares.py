"""Build provisioning plans in bulk for requests to send or accept a share, without calling any service.

A request that cannot be fulfilled gets a status with the failure reason and does not block other requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    inline_outer,
    lit,
    min_by,
    struct,
    when,
)

from storetrail.functions.text import empty_as_null, slug
from storetrail.operators.joins import join_groups
from storetrail.sharing.accounts import tenant_accounts
from storetrail.sharing.listings import parse_invitations, root_collections
from storetrail.sources.layout import ASSET, extract_path_field

# Maps each of the storage service's log containers to its folder name in a share.
LOG_CONTAINERS = {
    "insights-logs-storageread": "read",
    "insights-logs-storagewrite": "write",
    "insights-logs-storagedelete": "delete",
}

# Name prefixes for created resources.
SOURCE_PREFIX = "logs-source-"
SENT_SHARE_PREFIX = "logs-to-recipient-"
RECEIVED_SHARE_PREFIX = "share-logs-from-"

_ANY_SENDER = ""


def sent_shares(
    send_requests: DataFrame,
    account_listings: DataFrame,
    catalog_listings: DataFrame,
    endpoint_suffix: str | None = None,
    application: str | None = None,
) -> DataFrame:
    """Return one row per request to share an account's logs, with the source, share, asset and invitation to create.

    The recipient defaults to ``application``, formatted as ``<tenant id>/<object id>``. Passing
    ``endpoint_suffix`` (the part of the host name after the account name) adds a ``source_endpoint`` column.
    """
    create_source = col("create_source")
    status = _account_status().when(
        create_source & col("root_collection").isNull(), "no_root_collection"
    )
    validated = _with_lookups(
        send_requests, account_listings, catalog_listings
    ).withColumn("status", status.otherwise("ok"))
    paths = (
        struct(lit(container).alias("container"), lit(folder).alias("folder"))
        for container, folder in LOG_CONTAINERS.items()
    )
    return _select_plan_columns(
        validated,
        **{
            name: col(name)
            for name in ("subscription_id", "resource_id", "resource_group", "location")
        },
        sent_share=concat(lit(SENT_SHARE_PREFIX), "account"),
        source_name=when(create_source, concat(lit(SOURCE_PREFIX), "account")),
        root_collection=when(create_source, col("root_collection")),
        invitation_kind=when(_is_missing("share_with"), "Application").otherwise(
            "User"
        ),
        recipient=coalesce(empty_as_null("share_with"), lit(application)),
        asset_name=lit(ASSET),
        asset_paths=array(*paths),
        **_source_endpoint(when(create_source, col("account")), endpoint_suffix),
    )


def received_shares(
    receive_requests: DataFrame,
    account_listings: DataFrame,
    catalog_listings: DataFrame,
    endpoint_suffix: str | None = None,
) -> DataFrame:
    """Return one row per request and accepted invitation, with the source to register and the log destination.

    A request that specifies a sender accepts all of that sender's invitations; otherwise it accepts the
    catalog's first invitation. A failed request yields one row. See ``sent_shares`` for ``endpoint_suffix``.
    """
    status = (
        _account_status()
        .when(col("picks").isNull(), "invitation_not_found")
        .when(col("root_collection").isNull(), "no_root_collection")
    )
    validated = (
        _with_lookups(receive_requests, account_listings, catalog_listings)
        .withColumn("asked_for", coalesce("sender_name", lit(_ANY_SENDER)))
        .transform(
            join_groups,
            _invitations_by_sender(catalog_listings),
            ["catalog_name", "asked_for"],
            "left",
        )
        .withColumn("status", status.otherwise("ok"))
        .select("*", inline_outer(when(col("status") == "ok", col("picks"))))
    )
    passthrough_cols = (
        "invitation_position",
        "invitation_id",
        "share_location",
        "subscription_id",
    )
    return _select_plan_columns(
        validated,
        **{name: col(name) for name in passthrough_cols},
        container_name=slug("sender"),
        received_share=concat(lit(RECEIVED_SHARE_PREFIX), slug("sender")),
        folder=lit(ASSET),
        source_name=col("account"),
        **{
            name: col(name)
            for name in ("resource_id", "resource_group", "location", "root_collection")
        },
        **_source_endpoint(col("account"), endpoint_suffix),
    )


def share_arrivals(received: DataFrame, lines: DataFrame) -> DataFrame:
    """Report the log delivery state of each container mapped to a ``received`` share.

    The ``state`` is 'waiting' if there are no files, 'partial' if a category is missing, and otherwise
    'complete'. A container with logs but no accepted share is 'unexpected'.
    """
    accepted = (
        received.dropna(subset="container_name")
        .groupBy("container_name")
        .agg(count("*").alias("acceptances"))
    )
    arrival_stats = (
        lines.groupBy("file_path")
        .agg(F.max("appended_at").alias("appended_at"))
        .groupBy(extract_path_field("file_path", "share_name").alias("container_name"))
        .agg(
            count_distinct(extract_path_field("file_path", "category")).alias(
                "categories"
            ),
            count("*").alias("files"),
            F.max("appended_at").alias("last_appended_at"),
        )
    )
    state = (
        when(col("files").isNull(), "waiting")
        .when(col("acceptances").isNull(), "unexpected")
        .when(col("categories") < len(LOG_CONTAINERS), "partial")
        .otherwise("complete")
    )
    return (
        accepted.join(arrival_stats, "container_name", "full")
        .select(
            "container_name",
            state.alias("state"),
            "acceptances",
            "files",
            "last_appended_at",
        )
        .fillna(0)
    )


def sender_containers(catalog_listings: DataFrame) -> DataFrame:
    """Aggregate invitations by catalog and container; ``collides`` flags containers with multiple senders."""
    return (
        parse_invitations(catalog_listings)
        .filter(col("sender").isNotNull())
        .groupBy("catalog_name", slug("sender").alias("container_name"))
        .agg(
            count("*").alias("invitations"),
            count_distinct("sender").alias("senders"),
            (count_distinct("sender") > 1).alias("collides"),
            min_by("sender", "invitation_position").alias("first_sender"),
        )
    )


def _with_lookups(
    requests: DataFrame, account_listings: DataFrame, catalog_listings: DataFrame
) -> DataFrame:
    with_account = join_groups(
        requests, tenant_accounts(account_listings), ["tenant_id", "account"], "left"
    )
    return join_groups(
        with_account, root_collections(catalog_listings), ["catalog_name"], "left"
    )


def _invitations_by_sender(catalog_listings: DataFrame) -> DataFrame:
    """Collect invitations by catalog and requested sender. Each list comes from one document, so it fits in a row."""
    lookup_keys = array(
        empty_as_null("sender"), when(col("invitation_position") == 0, _ANY_SENDER)
    )
    invitation = struct(
        "invitation_position", "invitation_id", "share_location", "sender"
    )
    return (
        parse_invitations(catalog_listings)
        .withColumn("asked_for", explode(array_compact(lookup_keys)))
        .groupBy("catalog_name", "asked_for")
        .agg(collect_list(invitation).alias("picks"))
    )


def _source_endpoint(account: Column, suffix: str | None) -> dict[str, Column]:
    return (
        {"source_endpoint": concat(lit("https://"), account, lit(f".{suffix}/"))}
        if suffix
        else {}
    )


def _is_missing(col_name: str) -> Column:
    return empty_as_null(col_name).isNull()


def _account_status() -> Column:
    is_incomplete = (
        _is_missing("tenant_id") | _is_missing("catalog_name") | _is_missing("account")
    )
    return when(is_incomplete, "missing_argument").when(
        col("subscription_id").isNull(), "account_not_found"
    )


def _select_plan_columns(validated: DataFrame, **plan: Column) -> DataFrame:
    is_ok = col("status") == "ok"
    return validated.select(
        "request_id",
        "status",
        *(when(is_ok, value).alias(name) for name, value in plan.items()),
    )
