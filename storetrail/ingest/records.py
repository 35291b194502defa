"""Parse raw lines into access records, the table read by the traffic reports and streaming jobs.

Unlike the log table, access records retain the account, category and upload size, so a newly
received share can be analysed in the same way as historical data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from storetrail.functions.times import parse_instant, utc_date
from storetrail.ingest.parse import decode_lines, typed_field
from storetrail.operators.filters import where_computed
from storetrail.sources.layout import extract_path_field
from storetrail.sources.tables import read_table

# Maps each field of an access record's properties struct to its raw source field.
_PROPERTIES = {
    "client_request_id": "clientRequestId",
    "conditions_used": "conditionsUsed",
    "download_range": "downloadRange",
    "etag": "etag",
    "request_body_size": "requestBodySize",
    "response_body_size": "responseBodySize",
    "server_latency_ms": "serverLatencyMs",
    "user_agent_header": "userAgentHeader",
}


def access_records(lines_df: DataFrame) -> DataFrame:
    """Return one typed record per line that is a JSON object, without cleaning or deduplicating."""
    return where_computed(decode_lines(lines_df), col("record").isNotNull()).select(
        typed_field("correlationId").alias("correlation_id"),
        extract_path_field("file_path", "share_name").alias("share_name"),
        extract_path_field("file_path", "account").alias("account"),
        "category",
        col("appended_at").alias("arrived_at"),
        parse_instant(typed_field("time")).alias("request_time"),
        typed_field("callerIpAddress").alias("caller_ip_address"),
        typed_field("durationMs").alias("duration_ms"),
        typed_field("operationName").alias("operation_name"),
        typed_field("operationVersion").alias("operation_version"),
        struct(
            *(
                typed_field(raw_name).alias(name)
                for name, raw_name in _PROPERTIES.items()
            )
        ).alias("properties"),
        typed_field("protocol").alias("protocol"),
        typed_field("statusCode").alias("status_code"),
        typed_field("statusText").alias("status_text"),
        typed_field("uri").alias("uri"),
    )


def save_access_records(lines_df: DataFrame, data_dir: str) -> DataFrame:
    """Write the parsed lines to ``access_records`` in ``data_dir`` and return the table. It must not already exist.

    Files are clustered by date, account and time, so queries filtering on a time range or account skip most of them.
    """
    records_df = access_records(lines_df).withColumn("_date", utc_date("request_time"))
    clustered_df = records_df.hint(
        "rebalance", "_date", "account"
    ).sortWithinPartitions("_date", "account", "request_time")
    clustered_df.drop("_date").write.parquet(f"{data_dir}/access_records.parquet")
    return read_table(lines_df.sparkSession, data_dir, "access_records")
