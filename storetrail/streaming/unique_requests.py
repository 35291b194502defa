"""Deduplicate the feed so that each request is written exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter

from storetrail.streaming.feed import BatchLog, FeedJob

_DEDUP_KEYS = ("account", "correlation_id")
_DELIVERY_COLUMNS = (
    "arrived_at",
    "request_time",
    "operation_name",
    "status_code",
    "uri",
)
_SCHEMA = """
    account string, correlation_id string, arrived_at timestamp, request_time timestamp,
    operation_name string, status_code bigint, uri string"""


class UniqueRequests(FeedJob):
    """Append each request's earliest delivery to ``requests``, and records without a correlation ID to ``unidentified``.

    Duplicates can arrive arbitrarily late, so keys never expire and state is stored on disk.
    State holds only each request's key and its first and last batch timestamps. Payloads bypass the
    state store and are matched to new keys when their batch is written.
    """

    fields = (*_DEDUP_KEYS, *_DELIVERY_COLUMNS)
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the row count would add a lookup for every key written.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.requests = BatchLog(spark, f"{folder}/requests", _SCHEMA)

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        identified_df = feed_df.filter(col("correlation_id").isNotNull())
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across retries.
        key_times_df = identified_df.select(
            *_DEDUP_KEYS, current_timestamp().alias("batch_time")
        )
        # Unlike dropDuplicates, an aggregation combines heavily duplicated keys before the shuffle.
        keys_df = key_times_df.groupBy(*_DEDUP_KEYS).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        deliveries_df = identified_df.select(
            *_DEDUP_KEYS, struct(*_DELIVERY_COLUMNS).alias("delivery")
        )
        combined_df = deliveries_df.unionByName(keys_df, allowMissingColumns=True)
        return {
            "requests": combined_df.writeStream.outputMode("update").foreachBatch(
                self.add_batch
            )
        }

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the earliest delivery of each key first seen in this batch."""
        requests_df = batch_df.groupBy(*_DEDUP_KEYS).agg(
            F.min("delivery").alias("first"), bool_or("is_new").alias("is_new")
        )
        self.requests.append(
            requests_df.filter("is_new").select(*_DEDUP_KEYS, "first.*"), batch_id
        )

    def side_tables(self) -> dict[str, Column]:
        return {"unidentified": col("correlation_id").isNull()}

    def result(self) -> DataFrame:
        return self.requests.read()
