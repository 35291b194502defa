"""Tests that sketches and samples stay within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from storetrail.plans import estimates
from storetrail.reports.estimates import sample_requests
from storetrail.sources.tables import read_requests
from tests.comparison import assert_rows, assert_scalable, query_requests, collect_rows


@pytest.fixture(params=["large_sample_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, width: int = 2) -> dict:
    by_key = {row[:width]: row[width:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT account, request_time::DATE AS day,
                    count(*), count(DISTINCT caller_host), count(DISTINCT object_path)
             FROM requests WHERE request_time IS NOT NULL GROUP BY GROUPING SETS ((account, day), (account))"""
    exact = index_by_key(query_requests(sql, data_dir))
    approx = index_by_key(
        collect_rows(estimates.approx_distinct_usage(spark, data_dir))
    )
    assert approx.keys() == exact.keys()
    for key, (request_count, *distinct_counts) in exact.items():
        assert approx[key][0] == request_count
        assert approx[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT account, operation_name, list_sort(list(server_latency_ms))
             FROM requests WHERE server_latency_ms IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(query_requests(sql, data_dir))
    approx = index_by_key(
        collect_rows(estimates.approx_latency_percentiles(spark, data_dir))
    )
    assert approx.keys() == exact.keys()
    for key, (latencies,) in exact.items():
        count, *percentiles, max_latency = approx[key]
        assert (count, max_latency, percentiles) == (
            len(latencies),
            latencies[-1],
            sorted(percentiles),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.002) * count)
            max_rank = math.ceil((quantile + 0.002) * count) + 1
            assert (
                latencies[max(min_rank, 1) - 1]
                <= estimate
                <= latencies[min(max_rank, count) - 1]
            )


def test_hot_objects_include_all_heavy_hitters_and_no_infrequent_objects(
    spark, data_dir
):
    sql = """SELECT account, object_path, count(*), sum(count(*)) OVER (PARTITION BY account)
             FROM requests WHERE object_path IS NOT NULL GROUP BY account, object_path"""
    exact = index_by_key(query_requests(sql, data_dir))
    approx = index_by_key(collect_rows(estimates.approx_hot_objects(spark, data_dir)))
    assert approx.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for key, (estimate, account_requests) in approx.items():
        count, total = exact[key]
        assert account_requests == total and count >= 0.005 * total >= abs(
            estimate - count
        )


def test_samples_every_stratum_uniformly(spark, data_dir):
    sql = """SELECT account, operation_name, correlation_id, min(request_time) AS time, count(*) OVER stratum,
                    row_number() OVER (stratum ORDER BY time NULLS FIRST)
             FROM requests WHERE correlation_id IS NOT NULL GROUP BY account, operation_name, correlation_id
             WINDOW stratum AS (PARTITION BY account, operation_name)"""
    population = index_by_key(query_requests(sql, data_dir), 3)
    sample_df = estimates.sample_requests(spark, data_dir)
    assert_scalable(sample_df)
    expected = {
        (*key[:2], min(size, 50), float(size))
        for key, (_, size, _) in population.items()
    }
    assert_rows(
        sample_df.groupBy("account", "operation_name").agg(
            F.count("*"), F.sum("weight")
        ),
        expected,
    )
    sampled = index_by_key(collect_rows(sample_df), 3)
    assert all(row[:2] == population[key][:2] for key, row in sampled.items())
    in_first_half = [
        rank <= size / 2 for _, size, rank in map(population.get, sampled) if size > 100
    ]
    assert abs(sum(in_first_half) - len(in_first_half) / 2) <= 0.01 * len(
        in_first_half
    ) + 3 * math.sqrt(len(in_first_half))


def test_sample_is_independent_of_row_order(spark, crowded_dir):
    requests_df = read_requests(spark, crowded_dir)
    assert_rows(
        sample_requests(requests_df.repartition(7, "uri"), 5),
        collect_rows(sample_requests(requests_df, 5)),
    )
