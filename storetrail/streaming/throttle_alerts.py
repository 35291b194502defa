"""Alerts for sliding windows in which an account is heavily throttled."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from storetrail.functions.requests import throttled
from storetrail.functions.times import MINUTE, SECOND, utc_date
from storetrail.sources.partitioned import PartitionedTable
from storetrail.streaming.feed import FeedJob, arrived_within

_SCHEMA = "account string, window_start timestamp, window_end timestamp, requests bigint, throttled bigint, date date"


class ThrottleAlerts(FeedJob):
    """Alert on each five-minute window (one-minute slide) that meets the request count and throttle rate thresholds.

    An alert is written as soon as its window qualifies, then updated or retracted as more records
    arrive. Windows are evicted from state once no record arriving within ``max_delay`` can affect them.
    """

    fields = ("account", "arrived_at", "request_time", "status_code")
    settings = {
        "spark.sql.streaming.multipleWatermarkPolicy": "min",
        # No-data batches emit nothing in update mode; state eviction can wait for the next batch with data.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: int = 15 * MINUTE,
        min_requests: int = 10,
        min_percent: int = 20,
    ):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.min_requests = min_requests
        self.min_percent = min_percent
        self.alerts = PartitionedTable(
            spark, f"{folder}/alerts", _SCHEMA, ["date"], ["account", "window_start"]
        )

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        window_counts_df = (
            self._timely(feed_df)
            .groupBy("account", window("request_time", "5 minutes", "1 minute"))
            .agg(count("*").alias("requests"), count_if(throttled()).alias("throttled"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .withColumn("date", utc_date("window_start"))
            .drop("window")
        )
        # Counts only increase, so a window excluded by this filter has no earlier alert to retract.
        candidates_df = window_counts_df.filter(
            (col("requests") >= self.min_requests) & (col("throttled") > 0)
        )
        return {
            "alerts": candidates_df.writeStream.outputMode("update").foreachBatch(
                self.record
            )
        }

    def record(self, spans: DataFrame, batch_id: int) -> None:
        """Upsert or retract alerts based on the latest window counts in ``spans``."""
        self.alerts.upsert(spans, self._alarming)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("date")

    def _timely(self, feed_df: DataFrame) -> DataFrame:
        """Return on-time records with a watermark that never drops any of them.

        A single future-dated request would advance a plain event-time watermark too far. A second
        branch, which emits no rows, caps the global watermark based on arrival time.
        """
        watermark_delay = f"{self.max_delay // SECOND + 1} seconds"
        on_time_df = feed_df.filter(arrived_within(self.max_delay)).select(
            "request_time", "account", "status_code"
        )
        arrival_times_df = feed_df.select(
            col("arrived_at").alias("request_time")
        ).withWatermark("request_time", watermark_delay)
        return on_time_df.withWatermark("request_time", watermark_delay).unionByName(
            arrival_times_df.filter(col("request_time").isNull()),
            allowMissingColumns=True,
        )

    def _alarming(self, spans: DataFrame) -> DataFrame:
        latest_df = spans.groupBy("account", "window_start", "window_end", "date").agg(
            F.max("requests").alias("requests"), F.max("throttled").alias("throttled")
        )
        return latest_df.filter(
            col("throttled") * 100 >= col("requests") * self.min_percent
        )
