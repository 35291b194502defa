"""Hourly traffic totals, updated incrementally as records arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from storetrail.functions.numbers import sum_or_zero
from storetrail.functions.requests import failed, has_time, in_category
from storetrail.functions.times import HOUR, hour_start, utc_date
from storetrail.sources.partitioned import PartitionedTable
from storetrail.streaming.feed import FeedJob, arrived_within

_KEYS = ("account", "category", "hour_start", "date")
_METRIC_COLUMNS = ("requests", "failed", "read_bytes", "late_requests")
_SCHEMA = """
    account string, category string, hour_start timestamp,
    requests bigint, failed bigint, read_bytes bigint, late_requests bigint, date date"""


class HourlyTraffic(FeedJob):
    """Aggregate requests, failures and bytes read per account, category and hour.

    A record delayed by more than ``late_after`` counts only towards ``late_requests`` and is copied to the
    ``late`` side table. Records can arrive days late, so no hour is ever final. Totals are therefore stored in the
    result table rather than in streaming state, and each batch is merged into the affected date partitions.
    """

    fields = (
        "account",
        "category",
        "arrived_at",
        "request_time",
        "status_code",
        "properties.response_body_size",
    )

    def __init__(self, spark: SparkSession, folder: str, late_after: int = 2 * HOUR):
        super().__init__(spark, folder)
        self.late_after = late_after
        self.totals = PartitionedTable(
            spark, f"{folder}/totals", _SCHEMA, ["date"], ["account", "hour_start"]
        )

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        on_time = arrived_within(self.late_after)
        requests_df = feed_df.filter(has_time()).select(
            "account",
            "category",
            "request_time",
            "status_code",
            "response_body_size",
            on_time.alias("on_time"),
        )
        return {"totals": requests_df.writeStream.foreachBatch(self.add_batch)}

    def side_tables(self) -> dict[str, Column]:
        return {"late": ~arrived_within(self.late_after)}

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one batch into the totals, skipping it if already committed."""
        if self.totals.recover().get("batch", -1) >= batch_id:
            return
        on_time = col("on_time")
        batch_totals_df = (
            batch_df.withColumns(
                {
                    "hour_start": hour_start("request_time"),
                    "date": utc_date("request_time"),
                }
            )
            .groupBy(*_KEYS)
            .agg(
                count_if(on_time).alias("requests"),
                count_if(on_time & failed()).alias("failed"),
                sum_or_zero(
                    when(on_time & in_category("read"), col("response_body_size"))
                ).alias("read_bytes"),
                count_if(~on_time).alias("late_requests"),
            )
        )
        self.totals.upsert(batch_totals_df, _sum_metrics, batch=batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().drop("date")


def _sum_metrics(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEYS).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
