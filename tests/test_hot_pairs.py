"""Tests that skewed joins produce every pair for a hot key and distribute the pairs across tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType
from unittest import mock

from pyspark.sql.functions import spark_partition_id

from storetrail.operators import intervals
from storetrail.operators.joins import join_in_tiles
from storetrail.reports import datasets
from storetrail.reports.writes import overlapping_writes
from tests.builders import record, requests, uri
from tests.comparison import collect_column

HOT_KEY_SIZE = 1500


@contextmanager
def pairs_shared_by_tasks(module: ModuleType) -> Iterator[None]:
    """Assert that the join ``module`` builds in this block yields all pairs, with under half in any one task."""
    with mock.patch.object(
        module, "join_in_tiles", side_effect=join_in_tiles
    ) as join_spy:
        yield
    pairs_df = join_in_tiles(*join_spy.call_args.args)
    partition_sizes = collect_column(
        pairs_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(partition_sizes) == HOT_KEY_SIZE**2
        and max(partition_sizes) < HOT_KEY_SIZE**2 / 2
    )


def test_data_flows_distributes_hot_caller_across_tasks(spark):
    operations = ("ReadFile", "PutBlob")
    records = [
        record(operation_name=name, uri=uri(f"/{name}/{n}/f"))
        for name in operations
        for n in range(HOT_KEY_SIZE)
    ]
    with pairs_shared_by_tasks(datasets):
        assert datasets.data_flows(requests(spark, records)).count() == HOT_KEY_SIZE**2


def test_overlapping_writes_distributes_hot_object_across_tasks(spark):
    writes = [
        record(category="write", caller_ip_address=f"host{n}")
        for n in range(HOT_KEY_SIZE)
    ]
    with pairs_shared_by_tasks(intervals):
        assert (
            overlapping_writes(requests(spark, writes)).filter("clashes = 1").count()
            == HOT_KEY_SIZE * (HOT_KEY_SIZE - 1) // 2
        )
