"""Track whether and when each server error was followed by a successful retry."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from storetrail.functions.requests import has_call_id, has_caller
from storetrail.functions.times import MINUTE
from storetrail.operators.joins import join_groups
from storetrail.operators.lookback import with_lookback_columns
from storetrail.sources.files import escape_glob
from storetrail.sources.tables import empty_dataframe
from storetrail.streaming.feed import (
    BatchLog,
    FeedJob,
    arrived_within,
    with_batch_cache,
)

_CALL_KEYS = ["account", "caller_host", "client_request_id"]
_CALL_SCHEMA = "account string, caller_host string, client_request_id string"
_ATTEMPTS_SCHEMA = f"{_CALL_SCHEMA}, request_micros bigint, is_failure boolean"
_OUTCOMES_SCHEMA = f"{_CALL_SCHEMA}, failed_at timestamp, recovered_at timestamp"


class RetryRecovery(FeedJob):
    """Match each failure with the next success of the same client call within ``retry_timeout``.

    A stream-stream join would pair every failure of a call with every success in a single task. Instead,
    recent attempts are persisted in a state table between batches and matched with an as-of lookup. A failure is
    written to ``outcomes`` once no record arriving within ``max_delay`` can change its outcome.
    """

    fields = (
        "account",
        "arrived_at",
        "request_time",
        "caller_ip_address",
        "status_code",
        "properties.client_request_id",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: int = 15 * MINUTE,
        retry_timeout: int = 5 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        self.patience = retry_timeout
        self.outcomes = BatchLog(spark, f"{folder}/outcomes", _OUTCOMES_SCHEMA)

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        status = col("status_code")
        is_server_error_or_success = (status >= 500) | status.between(200, 399)
        attempts_df = feed_df.filter(
            is_server_error_or_success
            & has_caller()
            & has_call_id()
            & arrived_within(self.max_delay)
        ).select(
            *_CALL_KEYS,
            "request_micros",
            (status >= 500).alias("is_failure"),
            "arrived_at",
        )
        return {
            "outcomes": attempts_df.writeStream.foreachBatch(
                with_batch_cache(self.add_batch)
            )
        }

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Finalize the outcomes of expired failures and persist newer attempts for the next batch."""
        (max_arrival_micros,) = batch_df.agg(F.max(unix_micros("arrived_at"))).first()
        is_expired = (
            lit(False)
            if max_arrival_micros is None
            else col("request_micros")
            < max_arrival_micros - self.max_delay - self.patience
        )
        attempts_df = self._recent(batch_id - 1 if batch_id else None).unionByName(
            batch_df.drop("arrived_at")
        )
        attempts_df.filter(~is_expired).distinct().write.parquet(
            self._recent_folder(batch_id), mode="overwrite"
        )
        self.outcomes.append(
            self._match(attempts_df.filter(is_expired | ~col("is_failure"))), batch_id
        )

    def result(self) -> DataFrame:
        """Return finalized outcomes plus provisional outcomes for recent failures."""
        return self.outcomes.read().unionByName(
            self._match(self._recent(self.outcomes.last_batch()))
        )

    def _match(self, attempts_df: DataFrame) -> DataFrame:
        """Match each failure to its next success. Timestamps are negated so a lookback window can find later rows."""
        is_failure = col("is_failure")
        request_micros = col("request_micros")
        success_micros = col("success")
        failed_call_attempts_df = join_groups(
            attempts_df,
            attempts_df.filter(is_failure).select(*_CALL_KEYS).distinct(),
            _CALL_KEYS,
            "left_semi",
        )
        status_by_time_df = failed_call_attempts_df.groupBy(
            *_CALL_KEYS, request_micros, (-request_micros).alias("backwards")
        ).agg(
            bool_or(is_failure).alias("fails"), bool_or(~is_failure).alias("succeeds")
        )

        def find_next_success(window: WindowSpec) -> dict[str, Column]:
            later_attempts_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                "success": F.min(when(col("succeeds"), request_micros)).over(
                    later_attempts_window
                )
            }

        failures_df = with_lookback_columns(
            status_by_time_df,
            _CALL_KEYS,
            ["backwards"],
            self.patience,
            find_next_success,
        ).filter("fails")
        return failures_df.select(
            *_CALL_KEYS,
            timestamp_micros(request_micros).alias("failed_at"),
            timestamp_micros(
                when(success_micros - request_micros <= self.patience, success_micros)
            ).alias("recovered_at"),
        )

    def _recent(self, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return empty_dataframe(self.spark, _ATTEMPTS_SCHEMA)
        return self.spark.read.schema(_ATTEMPTS_SCHEMA).parquet(
            escape_glob(self._recent_folder(batch_id))
        )

    def _recent_folder(self, batch_id: int) -> str:
        # Alternate between two folders so a retried batch can still read the previous batch's state.
        return f"{self.folder}/recent-{batch_id % 2}"
