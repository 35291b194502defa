"""Tests for detecting access antipatterns, estimating savings and ranking recommendations."""

from datetime import datetime
from decimal import Decimal

from storetrail.functions.numbers import GIB
from storetrail.plans import savings
from storetrail.reports.guidance import RECOMMENDATIONS, optimization_guidance
from tests.builders import at, make_df, record, requests, uri
from tests.comparison import assert_rows, assert_scalable, collect_rows


def make_antipattern_records() -> list[dict]:
    """Build 30 days of logs with one account per antipattern, plus one with only redeliveries and clock skew."""

    def make_records(account, *overrides):
        return [
            record(at(seconds=second), account=account, **fields)
            for second, fields in enumerate(overrides)
        ]

    def make_write(operation, size=None):
        return {
            "category": "write",
            "operation_name": operation,
            "request_body_size": size,
        }

    blob_read = {"operation_name": "GetBlob"}
    return [
        *make_records(
            "ranges",
            *(
                {"download_range": f"bytes={start}-{start + 99}"}
                for start in (0, 100, 200, 300)
            ),
        ),
        *make_records("repeats", *[{"response_body_size": GIB}] * 3),
        *make_records(
            "appends",
            make_write("CreatePathFile"),
            *[make_write("AppendFile", 10), make_write("FlushFile")] * 3,
            {},
        ),
        *make_records(
            "polls", *[{"operation_name": "GetPathStatus", "status_code": 404}] * 6
        ),
        *make_records(
            "blob ranges",
            *(
                {**blob_read, "download_range": f"bytes={start}-{start + 99}"}
                for start in (0, 100)
            ),
        ),
        *make_records("blob repeats", *[{**blob_read, "response_body_size": 0}] * 3),
        *make_records("blob polls", *[{**blob_read, "status_code": 404}] * 6),
        *make_records("checks", {"operation_name": "GetPathStatus"}, {}),
        *make_records("unread", make_write("PutBlob", 2 * GIB)) * 2,
        *make_records(
            "bursts",
            {"status_code": 503},
            {**make_write("AppendFile"), "status_code": 503},
        )
        * 2,
        *make_records(
            "tidy",
            make_write("CreatePathFile"),
            make_write("AppendFile", 10),
            make_write("FlushFile"),
            {},
        )
        * 2,
        *(
            record(at(days=1, hours=hour), account="tidy", uri=uri("/data/sales/used"))
            for hour in range(29 * 24)
        ),
        record(datetime(1970, 1, 1), account="tidy", arrived_at=at(days=1)),
        record(at(days=9000), account="tidy", arrived_at=at(days=1)),
    ]


def test_each_antipattern_yields_expected_recommendation_and_savings(spark):
    stored_objects = [
        ("/data/sales/used", account, 10 * GIB, "Hot", at(days=-90))
        for account in ("cold", "tidy")
    ]
    prices = {
        "ReadFile": 10_000,
        "AppendFile": 20_000,
        "GetPathStatus": 30_000,
        "GetBlob": 70_000,
    }
    guidance_df = optimization_guidance(
        requests(spark, make_antipattern_records()),
        make_df(spark, "stored_objects", stored_objects),
        make_df(
            spark,
            "operation_prices",
            [
                (name, at(), "c", Decimal(price), Decimal(5))
                for name, price in prices.items()
            ],
        ),
        make_df(
            spark, "tier_prices", [("Hot", Decimal("0.5")), ("Cool", Decimal("0.2"))]
        ),
    )
    assert_rows(
        guidance_df.select(
            "account",
            "recommendation",
            "avoidable_requests",
            "affected_bytes",
            "monthly_saving",
        ),
        [
            ("ranges", "coalesce_range_reads", 3, 0, 3.0),
            ("repeats", "cache_repeated_reads", 2, 2 * GIB, 12.0),
            ("appends", "buffer_uploads", 4, 0, 8.0),
            ("polls", "replace_polling", 5, 0, 15.0),
            ("blob ranges", "coalesce_range_reads", 1, 0, 7.0),
            ("blob repeats", "cache_repeated_reads", 2, 0, 14.0),
            ("blob polls", "replace_polling", 5, 0, 35.0),
            ("checks", "skip_status_checks", 1, 0, 3.0),
            ("bursts", "smooth_bursts", 2, 0, 3.0),
            ("unread", "expire_unread_output", 0, 2 * GIB, 1.0),
            ("cold", "move_cold_data", 0, 10 * GIB, 3.0),
        ],
    )


def test_recommendations_are_ranked_by_savings_and_include_evidence(spark, sample_dir):
    guidance_df = savings.optimization_guidance(spark, sample_dir)
    assert_scalable(guidance_df)
    assert not [file for file in guidance_df.inputFiles() if "access_records" in file]
    guidance_pdf = guidance_df.toArrow().to_pandas()
    assert (
        set(guidance_pdf.recommendation) == set(RECOMMENDATIONS)
        and guidance_pdf.evidence.str.match(r"[1-9]\d* ").all()
    )
    for _, account_pdf in guidance_pdf.sort_values("priority").groupby("account"):
        assert list(account_pdf.priority) == list(range(1, len(account_pdf) + 1))
        assert (
            account_pdf.monthly_saving.round(12).is_monotonic_decreasing
            and account_pdf.recommendation.is_unique
        )


def test_scorecard_output_is_partitioned_by_share(spark, sample_dir, tmp_path):
    accounts = collect_rows(
        savings.account_scorecard(spark, sample_dir, str(tmp_path)).select(
            "share_name", "account"
        )
    )
    for share in {share for share, _ in accounts}:
        partition_df = spark.read.parquet(f"{tmp_path}/scorecard/share_name={share}")
        assert_rows(
            partition_df.select("account"),
            [
                (account,)
                for account_share, account in accounts
                if account_share == share
            ],
        )
