"""Daily read volume tracking with budget alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from storetrail.functions.numbers import GIB
from storetrail.functions.requests import has_time, in_category
from storetrail.functions.times import utc_date
from storetrail.operators.running import RunningAggregate, compute_running_aggregates
from storetrail.sources.partitioned import PartitionedTable
from storetrail.streaming.feed import BatchLog, FeedJob, with_batch_cache
from storetrail.workspace import cached

_KEYS = ["account", "request_date"]
_VOLUMES_SCHEMA = (
    "account string, request_date date, read_bytes bigint, crossed_at timestamp"
)
_ALERTS_SCHEMA = "account string, request_date date, crossed_at timestamp"

# Sorts before any real arrival time, so the total from previous batches seeds the running sum.
_MIN_TIME_SENTINEL = -(2**62)


class ReadBudget(FeedJob):
    """Track bytes read per account and date, alerting once with the arrival time at which the total reaches ``budget``."""

    fields = (
        "account",
        "category",
        "arrived_at",
        "request_time",
        "properties.response_body_size",
    )

    def __init__(self, spark: SparkSession, folder: str, budget: int = GIB):
        super().__init__(spark, folder)
        self.budget = budget
        self.volumes = PartitionedTable(
            spark, f"{folder}/volumes", _VOLUMES_SCHEMA, ["request_date"], ["account"]
        )
        self.alerts = BatchLog(spark, f"{folder}/alerts", _ALERTS_SCHEMA)

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        reads_df = feed_df.filter(
            in_category("read") & has_time() & (col("response_body_size") > 0)
        ).select(
            "account",
            utc_date("request_time").alias("request_date"),
            unix_micros("arrived_at").alias("arrival"),
            col("response_body_size").alias("read_bytes"),
        )
        return {
            "volumes": reads_df.writeStream.foreachBatch(
                with_batch_cache(self.add_batch)
            )
        }

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch unless already committed. Alerts are written first because only that write is idempotent."""
        if self.volumes.recover().get("batch", -1) >= batch_id:
            return
        previous_df = self.volumes.read_partitions(self.volumes.partitions_of(batch_df))
        arrivals_df = batch_df.unionByName(
            previous_df.withColumn("arrival", lit(_MIN_TIME_SENTINEL)),
            allowMissingColumns=True,
        )
        aggregates = {"volume": RunningAggregate(F.sum, col("read_bytes"))}
        previous_crossed_at = F.min("crossed_at")
        new_crossed_at = timestamp_micros(
            F.min(when(col("volume") >= self.budget, col("arrival")))
        )
        updated_df = (
            compute_running_aggregates(
                arrivals_df,
                _KEYS,
                "arrival",
                aggregates,
                [previous_crossed_at.alias("crossed_at")],
            )
            .groupBy(*_KEYS)
            .agg(
                F.max("volume").alias("read_bytes"),
                coalesce(previous_crossed_at, new_crossed_at).alias("crossed_at"),
                (previous_crossed_at.isNull() & new_crossed_at.isNotNull()).alias(
                    "crosses_now"
                ),
            )
        )
        with cached(updated_df):
            self.alerts.append(
                updated_df.filter("crosses_now")
                .select(*_KEYS, "crossed_at")
                .hint("rebalance"),
                batch_id,
            )
            self.volumes.replace(updated_df, batch=batch_id)

    def result(self) -> DataFrame:
        return self.volumes.read()
