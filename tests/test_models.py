"""Tests that the models outperform naive baselines on held-out data without data leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from storetrail.functions.times import HOUR, timestamp_literal, in_time_window
from storetrail.models.callers import (
    OPERATION_SHARES,
    classify_caller_workload,
    cluster_callers,
)
from storetrail.models.forecast import forecast_hourly_requests
from storetrail.models.latency import expected_latencies, latency_incidents
from storetrail.plans import estimates
from storetrail.plans.defaults import TRAIN_BEFORE
from storetrail.session import overridden
from storetrail.sources.tables import read_requests, read_table
from tests.builders import START, at, make_df, record, requests
from tests.comparison import (
    assert_rows,
    assert_scalable,
    query_requests,
    collect_rows,
    collect_column,
)


def test_clusters_have_low_variance_and_are_independent_of_partitioning(
    spark, large_sample_dir
):
    clustered_df = estimates.cluster_callers(spark, large_sample_dir)
    callers = clustered_df.toArrow().to_pandas()
    shares = callers[list(OPERATION_SHARES)]
    within_cluster_sse = (
        ((shares - shares.groupby(callers.cluster_id).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert within_cluster_sse <= 0.35 * ((shares - shares.mean()) ** 2).sum().sum()
    assert set(callers.cluster_id) == set(range(6))

    sql = """SELECT caller_host, count(*) AS n, count(*) FILTER (operation_name = 'AppendFile') / n
             FROM requests WHERE caller_host IS NOT NULL GROUP BY caller_host HAVING n >= 10"""
    assert_rows(
        clustered_df.select("caller_host", "requests", "append_share"),
        query_requests(sql, large_sample_dir),
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert_rows(
            cluster_callers(read_requests(spark, large_sample_dir).repartition(5)),
            collect_rows(clustered_df),
        )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    records = [record(caller_ip_address=f"10.0.0.{host}") for host in range(3)] * 10
    assert collect_column(cluster_callers(requests(spark, records)), "cluster_id") == [
        0,
        0,
        0,
    ]


def test_workload_classifier_beats_baseline_without_label_leakage(
    spark, large_sample_dir
):
    classified_df = estimates.classify_caller_workload(spark, large_sample_dir)
    callers = classified_df.toArrow().to_pandas()
    train, test = (callers[callers.data_split == split] for split in ("train", "test"))
    majority_label = Counter(train.label).most_common(1)[0][0]
    assert len(test) >= 100 and set(callers.predicted) <= set(train.label)
    assert (test.predicted == test.label).mean() >= (
        test.label == majority_label
    ).mean() + 0.2

    masked_workload = when(
        col("labelled_on") < TRAIN_BEFORE, col("workload")
    ).otherwise("backup")
    labels_df = read_table(spark, large_sample_dir, "caller_labels").withColumn(
        "workload", masked_workload
    )
    reclassified_df = classify_caller_workload(
        read_requests(spark, large_sample_dir), labels_df, TRAIN_BEFORE
    )
    assert_rows(
        reclassified_df.select("caller_host", "predicted"),
        zip(callers.caller_host, callers.predicted),
    )


@pytest.mark.parametrize("label", ["etl", None])
def test_workload_classifier_handles_single_class_or_no_labels(spark, label):
    labels_df = make_df(spark, "caller_labels", [("10.0.0.1", label, START.date())])
    records = [
        record(),
        record(caller_ip_address="10.0.0.2"),
        record(caller_ip_address=None),
    ]
    classified_df = classify_caller_workload(
        requests(spark, records), labels_df, TRAIN_BEFORE
    )
    assert collect_column(classified_df, "predicted") == [label] * 2


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_sample_dir):
    forecast_df = estimates.forecast_hourly_requests(spark, large_sample_dir)
    assert_scalable(forecast_df)
    hourly = forecast_df.toArrow().to_pandas()
    assert (
        set(hourly.groupby("account").size()) == {72}
        and hourly.forecast.between(0, 1e9).all()
    )
    assert (hourly.forecast - hourly.actual).abs().sum() <= 0.95 * (
        hourly.baseline - hourly.actual
    ).abs().sum()
    assert 0.6 <= hourly.forecast.sum() / hourly.actual.sum() <= 2

    train_df = read_requests(spark, large_sample_dir).where(
        col("request_time") < timestamp_literal(at(hours=264))
    )
    train_only_forecast_df = forecast_hourly_requests(train_df, START, 264, 72)
    assert_rows(
        train_only_forecast_df.drop("actual"), collect_rows(forecast_df.drop("actual"))
    )


def test_forecast_is_flat_for_constant_traffic_and_excludes_new_accounts(spark):
    records = [record(at(hours=hour)) for hour in range(49)] * 2 + [
        record(at(hours=49), account="new"),
        record(None),
    ]
    expected = [
        ("lake", at(hours=48), 2, 2.0, 2.0),
        ("lake", at(hours=49), 0, 2.0, 2.0),
    ]
    assert_rows(
        forecast_hourly_requests(requests(spark, records), START, 48, 2), expected
    )


def test_latency_model_beats_per_operation_median_baseline(spark, large_sample_dir):
    sql = f"""SELECT operation_name, median(server_latency_ms) FROM requests
              WHERE ok AND operation_name IS NOT NULL AND server_latency_ms >= 0 AND request_time < '{TRAIN_BEFORE}'
              GROUP BY ROLLUP (operation_name)"""
    medians = dict(query_requests(sql, large_sample_dir))
    scored = (
        estimates.expected_latency_model(spark, large_sample_dir).toArrow().to_pandas()
    )
    baseline = scored.operation_name.map(medians).fillna(medians[None])

    def mean_absolute_log_error(predictions):
        return (np.log1p(predictions) - np.log1p(scored.server_latency_ms)).abs().mean()

    assert len(scored) >= 1000 and scored.expected_ms.between(0, 1e9).all()
    assert mean_absolute_log_error(scored.expected_ms) <= 0.8 * mean_absolute_log_error(
        baseline
    )


def test_latency_model_trains_only_before_cutoff_and_generalizes_to_unseen_operations(
    spark,
):
    train_records = [
        record(response_body_size=size * 2**20, server_latency_ms=10 + 3 * size)
        for size in (0, 1, 4, 16)
    ]
    test_fields = {"response_body_size": 10 * 2**20, "server_latency_ms": 9999}
    records = [
        *train_records,
        record(at(days=2), **test_fields),
        record(at(days=2), operation_name="Unseen", **test_fields),
    ]
    assert collect_column(
        expected_latencies(requests(spark, records), at(days=1)), "expected_ms"
    ) == pytest.approx([40, 40])


def test_incidents_flag_slow_hours_but_not_large_transfers_or_single_outliers(spark):
    def make_records(hour, size_mib, factors):
        size_bytes = size_mib * 2**20
        baseline_ms = 20 + 5 * size_mib
        return [
            record(
                at(hours=hour),
                response_body_size=size_bytes,
                server_latency_ms=int(baseline_ms * f),
            )
            for f in factors
        ]

    normal_factors = (0.7, 1, 1.4) * 10
    records = make_records(0, 1, normal_factors) + make_records(1, 16, normal_factors)
    records += (
        make_records(24, 1, normal_factors)
        + make_records(25, 64, normal_factors)
        + make_records(26, 1, [2])
        + make_records(27, 1, [2 * f for f in normal_factors])
    )
    hourly_df = latency_incidents(requests(spark, records), at(days=1)).select(
        "hour_start", "is_incident"
    )
    assert_rows(hourly_df, [(at(hours=hour), hour == 27) for hour in range(24, 28)])


def test_incidents_are_rare_in_sample_data(spark, large_sample_dir):
    hourly = estimates.latency_incidents(spark, large_sample_dir).toArrow().to_pandas()
    assert (
        hourly.slowdown.median() == pytest.approx(1, abs=0.1)
        and hourly.is_incident.mean() < 0.02
    )


def test_detects_injected_latency_spike(spark, large_sample_dir):
    sample_df = read_requests(spark, large_sample_dir)
    is_top_account = (
        col("account")
        == sample_df.groupBy("account").count().orderBy(desc("count")).first().account
    )
    in_spike = is_top_account & in_time_window(
        "request_time", at(days=11, hours=10), 3 * HOUR
    )
    spiked_df = sample_df.withColumn(
        "server_latency_ms", col("server_latency_ms") * when(in_spike, 5).otherwise(1)
    )
    incidents_df = latency_incidents(spiked_df, TRAIN_BEFORE).where(
        is_top_account & col("is_incident")
    )
    assert {at(days=11, hours=hour) for hour in (10, 11, 12)} <= set(
        collect_column(incidents_df, "hour_start")
    )
