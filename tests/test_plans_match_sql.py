"""Check that every deterministic plan returns the same rows as its reference SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from storetrail.plans import all_plans
from storetrail.specs import statement
from tests.comparison import assert_matches_sql, assert_scalable

SAME_NAME_PLANS = """
    account_directory account_scorecard append_file_requests cache_hit_curve caller_cost_ranking
    caller_network_overhead caller_sessions client_software_mix cold_data_savings conditional_request_outcomes
    contiguous_read_runs data_age_at_read data_flow_depth datasets_read_together delivery_health directory_traffic
    error_breakdown file_closing_delays hourly_traffic_profile hourly_traffic_spikes lifecycle_rule_savings
    log_file_catalog missing_log_hours missing_path_polling object_lifetimes operation_transitions outdated_clients
    overlapping_writes peak_concurrency peak_request_rate range_size_histogram raw_schema_report read_amplification
    reads_by_tier repeated_reads retry_chains rolling_working_set sender_containers share_arrivals signed_url_usage
    small_file_datasets throttling_episodes time_ordered_log top_callers top_objects traffic_by_location
    traffic_rollup transaction_cost unknown_accounts upload_cycles week_over_week_change weekly_load_pattern
    workload_groups written_never_read
""".split()

STATEMENTS = {
    **{name: name for name in SAME_NAME_PLANS},
    "count_by_operation": "operation_counts",
    "decode_access_records": "decoded_records",
    "ingest_all_shares": "all_log_rows",
    "ingest_hour_range": "backfilled_log_rows",
    "ingest_share_logs": "share_log_rows",
    "ingest_with_quarantine": "line_verdicts",
    "merge_redelivered_requests": "latest_deliveries",
    "plan_received_shares": "received_shares",
    "plan_sent_shares": "sent_shares",
    "preview_log": "earliest_rows",
    "stream_hourly_traffic": "hourly_traffic",
    "stream_ingest_logs": "share_log_rows",
    "stream_object_state": "object_state",
    "stream_read_budget": "read_budget",
    "stream_retry_recovery": "retry_recovery",
    "stream_throttle_alerts": "throttle_alerts",
    "stream_unique_requests": "unique_requests",
    "time_range_slice": "requests_between",
}

# These plans are validated against error bounds, held-out data or worked examples instead.
NONDETERMINISTIC_PLANS = """
    approx_distinct_usage approx_hot_objects approx_latency_percentiles classify_caller_workload cluster_callers
    expected_latency_model forecast_hourly_requests latency_incidents optimization_guidance sample_requests
""".split()


def test_all_plans_are_covered():
    assert sorted([*STATEMENTS, *NONDETERMINISTIC_PLANS]) == sorted(all_plans())


@pytest.fixture(scope="module")
def comparisons(
    spark, request, sample_dir, crowded_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected cases to a thread pool up front, since running them serially would leave most cores idle."""
    data_dirs = {"sample": sample_dir, "crowded": crowded_dir}

    def compare_with_sql(plan: str, tables: str) -> DataFrame:
        result_df = all_plans()[plan](spark, data_dirs[tables])
        assert (
            assert_matches_sql(
                result_df, statement(STATEMENTS[plan]), data_dirs[tables]
            )
            > 0
        )
        return result_df

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["plan"], case["tables"]): pool.submit(compare_with_sql, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "crowded"])
@pytest.mark.parametrize("plan", STATEMENTS)
def test_plan_matches_sql_and_is_scalable(comparisons, plan, tables):
    assert_scalable(comparisons[plan, tables].result())
