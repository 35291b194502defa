"""Tests for routing records to buckets by key in single-stage and multi-stage shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from storetrail.llm.packets import PACKET_SCHEMA, Buckets, apply_per_bucket, unpack
from tests.comparison import assert_rows


def test_packing_round_trips_int64_boundary_values():
    records = np.array([[-(2**63), -1, 0, 2**63 - 1], [1, 2, 3, 4]])
    assert (
        unpack(Buckets(1).pack(np.zeros(4, np.uint64), records)["records"].to_pylist())
        == records
    ).all()


def test_packing_respects_fan_out_limit():
    keys = np.arange(10_000, dtype=np.uint64)
    assert (
        len(Buckets(2000, fan_out=10, per_task=2).pack(keys, keys.view(np.int64)[None]))
        == 10
    )


def test_routing_is_deterministic_on_task_retry_regardless_of_input_order():
    keys = np.arange(10_000, dtype=np.uint64)
    buckets = Buckets(1000, fan_out=10)
    initial_routes, retry_routes = (
        buckets.pack(input_keys, input_keys.view(np.int64)[None])["route"]
        for input_keys in (keys, keys[::-1])
    )
    assert initial_routes == retry_routes


@pytest.mark.parametrize(("fan_out", "per_task"), [(64, 1), (8, 4), (3, 2)])
def test_routes_each_record_to_its_bucket(spark, fan_out, per_task):
    buckets = Buckets(23, fan_out, per_task)

    def pack_batches(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield buckets.pack(ids.view(np.uint64), ids[None])

    def collect_sorted_ids(records):
        return pa.record_batch({"ids": [np.sort(records[0])]})

    packets_df = spark.range(0, 1000, numPartitions=3).mapInArrow(
        pack_batches, PACKET_SCHEMA
    )
    expected = [(list(range(bucket, 1000, 23)),) for bucket in range(23)]
    assert_rows(
        apply_per_bucket(packets_df, buckets, collect_sorted_ids, "ids array<bigint>"),
        expected,
    )
