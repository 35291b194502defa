"""Tests for planning sent and received shares. The addresses and malformed documents are synthetic."""

import json

import pytest

from storetrail.plans.sharing import plan_sent_shares
from storetrail.sharing.accounts import account_directory
from storetrail.sharing.shares import (
    received_shares,
    sender_containers,
    sent_shares,
    share_arrivals,
)
from storetrail.sources.layout import CATEGORIES
from tests.builders import START, make_df, log_path
from tests.comparison import assert_rows


def make_listing(*entries) -> str:
    return json.dumps({"value": entries})


def account(name: str, resource_path: str = "resourceGroups/main/providers/p") -> dict:
    return {
        "name": name,
        "id": f"/subscriptions/s/{resource_path}",
        "location": "north",
    }


def make_invitation(name: str, sender: str | None) -> dict:
    return {
        "name": name,
        "properties": {"senderTenantName": sender, "location": "south"},
    }


@pytest.fixture
def accounts(spark):
    nested_path = "resourceGroups/g/providers/a/providers/b"
    lowercase_path = "resourcegroups/g/providers/p"
    rows = [
        (
            "later",
            "t",
            1,
            make_listing(account("lake"), account("nested", nested_path)),
        ),
        (
            "first",
            "t",
            0,
            make_listing(
                "no object", account("lower", lowercase_path), account("lake")
            ),
        ),
        ("cut", "t", 2, make_listing(account("lost"))[:-1]),
        ("foreign", "other", 0, make_listing(account("vault"))),
    ]
    return make_df(spark, "account_listings", rows)


@pytest.fixture
def catalogs(spark):
    invitations = make_listing(
        make_invitation("i0", "acme-ltd"),
        make_invitation("i1", "Acme Ltd"),
        make_invitation("i1", "Acme Ltd"),
    )
    rows = [
        ("full", make_listing({"name": "root"}), invitations),
        ("rootless", make_listing({}, {"name": "x"}), invitations),
    ]
    return make_df(
        spark,
        "catalog_listings",
        [*rows, ("denied", '{"error":{"code":"Denied"}}', None)],
    )


def test_account_lookup_prefers_first_entry_of_first_subscription(accounts):
    assert_rows(
        account_directory(accounts).select(
            "subscription_id", "account", "resource_group", "is_first"
        ),
        [
            ("first", None, None, False),
            ("first", "lower", "", True),
            ("first", "lake", "main", True),
            ("later", "lake", "main", False),
            ("later", "nested", "g/providers/a", True),
            ("foreign", "vault", "main", True),
        ],
    )


def test_invalid_send_requests_are_reported_alongside_valid_ones(
    spark, accounts, catalogs
):
    requests = [
        (1, "t", "full", "lake", "someone@mail.example", True),
        (2, "t", "unknown", "lake", "", False),
        (3, "t", "", "lake", None, True),
        (4, "t", "full", "vault", None, True),
        (5, "t", "rootless", "lake", None, True),
    ]
    sent_df = sent_shares(make_df(spark, "send_requests", requests), accounts, catalogs)
    assert_rows(
        sent_df.select(
            "request_id",
            "status",
            "sent_share",
            "source_name",
            "root_collection",
            "invitation_kind",
        ),
        [
            (1, "ok", "logs-to-recipient-lake", "logs-source-lake", "root", "User"),
            (2, "ok", "logs-to-recipient-lake", None, None, "Application"),
            (3, "missing_argument", None, None, None, None),
            (4, "account_not_found", None, None, None, None),
            (5, "no_root_collection", None, None, None, None),
        ],
    )


def test_accepts_all_invitations_from_named_sender_or_defaults_to_first(
    spark, accounts, catalogs
):
    requests = [
        ("full", None),
        ("full", "Acme Ltd"),
        ("full", "ACME Ltd"),
        ("denied", ""),
        ("rootless", ""),
    ]
    rows = [
        (request_id, "t", catalog, "lake", sender)
        for request_id, (catalog, sender) in enumerate(requests, 1)
    ]
    received_df = received_shares(
        make_df(spark, "receive_requests", rows), accounts, catalogs
    )
    assert_rows(
        received_df.select(
            "request_id", "status", "invitation_position", "received_share", "folder"
        ),
        [
            (1, "ok", 0, "share-logs-from-acme-ltd", "logs"),
            (2, "ok", 1, "share-logs-from-acme-ltd", "logs"),
            (2, "ok", 2, "share-logs-from-acme-ltd", "logs"),
            (3, "invitation_not_found", None, None, None),
            (4, "invitation_not_found", None, None, None),
            (5, "no_root_collection", None, None, None),
        ],
    )


def test_share_is_complete_once_all_three_categories_arrive(spark):
    received_df = make_df(
        spark, "container_name string", zip(["full", "full", "half", "silent", None])
    )
    files = [
        *(("full", category) for category in CATEGORIES),
        ("half", "read"),
        ("half", "read"),
        ("stray", "read"),
    ]
    lines_df = make_df(
        spark,
        "log_lines",
        [
            (log_path(category=category, share=share), 1, START, "")
            for share, category in files
        ],
    )
    assert_rows(
        share_arrivals(received_df, lines_df),
        [
            ("full", "complete", 2, 3, START),
            ("half", "partial", 1, 1, START),
            ("silent", "waiting", 1, 0, None),
            ("stray", "unexpected", 0, 1, START),
        ],
    )


def test_detects_container_name_collisions_between_senders(catalogs):
    expected = [
        (catalog, "acme-ltd", 3, 2, True, "acme-ltd")
        for catalog in ("full", "rootless")
    ]
    assert_rows(sender_containers(catalogs), expected)


def test_stored_plan_maps_all_three_log_containers(spark, crowded_dir, tmp_path):
    returned_df = plan_sent_shares(spark, crowded_dir, out_dir=str(tmp_path))
    stored_df = spark.read.parquet(str(*tmp_path.iterdir()))
    assert stored_df.count() == returned_df.count()
    (asset,) = (
        stored_df.filter("status = 'ok'")
        .select("asset_name", "asset_paths.folder")
        .distinct()
        .collect()
    )
    assert asset == ("logs", ["read", "write", "delete"])


def test_plan_includes_endpoints_and_invited_application_when_provided(
    spark, accounts, catalogs
):
    requests = [
        (1, "t", "full", "lake", None, True),
        (2, "t", "full", "lake", "a@b", False),
    ]
    sent_df = sent_shares(
        make_df(spark, "send_requests", requests),
        accounts,
        catalogs,
        "store.example",
        "tenant/reader",
    )
    endpoint = "https://lake.store.example/"
    assert_rows(
        sent_df.select("recipient", "source_endpoint"),
        [("tenant/reader", endpoint), ("a@b", None)],
    )
    receive_requests_df = make_df(
        spark,
        "receive_requests",
        [(1, "t", "full", "lake", None), (2, "t", "full", "unknown", None)],
    )
    received_df = received_shares(
        receive_requests_df, accounts, catalogs, "store.example"
    )
    assert_rows(
        received_df.select("request_id", "source_endpoint"), [(1, endpoint), (2, None)]
    )
