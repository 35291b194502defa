"""An object listing maintained from the write and delete events in the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from storetrail.functions.requests import (
    COMMITS,
    CREATES,
    DELETES,
    has_object,
    has_time,
    is_operation,
    succeeded,
)
from storetrail.session import shuffle_partitions
from storetrail.sources.partitioned import PartitionedTable
from storetrail.streaming.feed import BatchLog, FeedJob

COMPACTION_INTERVAL = 256

_CHANGES_SCHEMA = "account string, object_path string, is_present boolean, changed_at timestamp, etag string"
_BASE_SCHEMA = f"{_CHANGES_SCHEMA}, bucket int"


class ObjectState(FeedJob):
    """Track the latest change per object. Deletes leave tombstones, so a late write cannot restore an object.

    The latest timestamp takes precedence, with ties broken in favour of deletes and then the greatest etag.
    This is a max aggregation, so arrival order and batch retries do not affect the result.

    Each batch writes only its own latest changes, which are merged with the base table on read.
    Every ``fold_every`` batches, the changes are compacted into the base table and their folders are reused.
    """

    fields = (
        "account",
        "request_time",
        "operation_name",
        "status_code",
        "uri",
        "properties.etag",
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, folder)
        self.objects = PartitionedTable(
            spark,
            f"{folder}/objects",
            _BASE_SCHEMA,
            ["bucket"],
            ["account", "object_path"],
        )
        self.recent = BatchLog(spark, f"{folder}/changes", _CHANGES_SCHEMA)
        self.buckets = self.objects.recover().get(
            "buckets", buckets or shuffle_partitions(spark)
        )
        self.fold_every = fold_every

    def add_listing(self, listing_df: DataFrame) -> None:
        """Upsert a storage listing, treating each object as a write at its ``last_modified`` time."""
        self._fold(
            _to_change_records(
                listing_df, lit(True), col("last_modified"), lit(None).cast("string")
            )
        )

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        mutations_df = feed_df.filter(
            is_operation(*CREATES, *COMMITS, *DELETES)
            & succeeded()
            & has_time()
            & has_object()
        )
        is_write = ~is_operation(*DELETES)
        changes_df = _to_change_records(
            mutations_df, is_write, col("request_time"), when(is_write, col("etag"))
        )
        return {"objects": changes_df.writeStream.foreachBatch(self.add_batch)}

    def add_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Compacted changes left in the log are harmless, as the base table already reflects them."""
        batches_since_compaction = batch_id - self.objects.recover().get(
            "folded_before", 0
        )
        if batches_since_compaction >= self.fold_every:
            self._fold(_latest_per_object(self.recent.read()))
            self.objects.bookmark(folded_before=batch_id)
            batches_since_compaction = 0
        self.recent.append(_latest_per_object(changes_df), batches_since_compaction)

    def result(self) -> DataFrame:
        return _latest_per_object(
            self.objects.read().drop("bucket").unionByName(self.recent.read())
        )

    def _fold(self, changes_df: DataFrame) -> None:
        """Upsert changes into the base table. Bucketing by directory avoids rewriting the buckets of inactive directories."""
        name_length = length(substring_index("object_path", "/", -1))
        directory = left("object_path", length("object_path") - name_length)
        bucketed_df = changes_df.withColumn(
            "bucket", pmod(xxhash64("account", directory), self.buckets).cast("int")
        )
        self.objects.upsert(
            bucketed_df,
            lambda df: _latest_per_object(df, "bucket"),
            buckets=self.buckets,
        )


def _to_change_records(
    df: DataFrame, is_present: Column, changed_at: Column, etag: Column
) -> DataFrame:
    change_columns = {"is_present": is_present, "changed_at": changed_at, "etag": etag}
    return df.select(
        "account",
        "object_path",
        *(column.alias(name) for name, column in change_columns.items()),
    )


def _latest_per_object(changes_df: DataFrame, *extra_keys: str) -> DataFrame:
    latest = F.max(struct("changed_at", (~col("is_present")).alias("deletes"), "etag"))
    return changes_df.groupBy("account", "object_path", *extra_keys).agg(
        (~latest["deletes"]).alias("is_present"),
        latest["changed_at"].alias("changed_at"),
        latest["etag"].alias("etag"),
    )
