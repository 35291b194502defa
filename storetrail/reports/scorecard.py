"""Per-account summary metrics computed directly from raw log lines, as an overview for the account owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from storetrail.functions.numbers import KIB, max_by_weight, sum_or_zero
from storetrail.functions.ranges import offset, range_size
from storetrail.functions.times import hour_start
from storetrail.ingest.parse import parse_log_rows
from storetrail.sources.files import escape_glob
from storetrail.sources.layout import extract_path_field

SMALL_READ_BYTES = 64 * KIB


def account_scorecard(lines: DataFrame) -> DataFrame:
    """Compute per-account volume, read/failure/throttling/small-read rates, appends per flush and busiest hour."""
    keys = ("share_name", "account")
    range_bytes = range_size(offset("rangeStart"), offset("rangeEnd"))
    count_conditions = {
        "reads": col("category") == "read",
        "failed": col("statusCode") >= 400,
        "throttled": col("statusCode") == 503,
        "ranges": range_bytes.isNotNull(),
        "small_ranges": range_bytes < SMALL_READ_BYTES,
        "appends": col("operationName") == "AppendFile",
        "flushes": col("operationName") == "FlushFile",
    }
    ratios = {
        "read_share": ("reads", "calls"),
        "failed_share": ("failed", "calls"),
        "throttled_share": ("throttled", "calls"),
        "small_read_share": ("small_ranges", "ranges"),
        "appends_per_flush": ("appends", "flushes"),
    }
    hourly = (
        parse_log_rows(lines, keep=("file_path", "category"))
        .groupBy(
            *(extract_path_field("file_path", key).alias(key) for key in keys),
            hour_start("timestamp").alias("hour_start"),
        )
        .agg(
            count("*").alias("calls"),
            F.sum("responseBodySize").alias("bytes"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    return hourly.groupBy(*keys).agg(
        F.sum("calls").alias("requests"),
        sum_or_zero("bytes").alias("read_bytes"),
        *(
            try_divide(F.sum(numerator), F.sum(denominator)).alias(name)
            for name, (numerator, denominator) in ratios.items()
        ),
        max_by_weight("hour_start", "calls").alias("busiest_hour"),
    )


def publish_per_share(report: DataFrame, output_dir: str) -> DataFrame:
    """Write a report partitioned by share, so each customer can be given their own partition, and read it back."""
    report.hint("rebalance", "share_name").write.partitionBy("share_name").save(
        output_dir, "parquet", mode="overwrite", partitionOverwriteMode="static"
    )
    return (
        report.sparkSession.read.schema(report.schema)
        .parquet(escape_glob(output_dir))
        .select(*report.columns)
    )
