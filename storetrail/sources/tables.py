"""Input table schemas and I/O helpers, and the flattened request view used by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from storetrail.functions.ranges import offset, range_size, range_text
from storetrail.functions.requests import caller_host, object_path
from storetrail.sources.files import Location, escape_glob

SCHEMAS = {
    "log_lines": "file_path string, line_no bigint, appended_at timestamp, line_text string",
    "access_records": """
        correlation_id string, share_name string, account string, category string,
        arrived_at timestamp, request_time timestamp, caller_ip_address string, duration_ms bigint,
        operation_name string, operation_version string,
        properties struct<
            client_request_id string, conditions_used string, download_range string, etag string,
            request_body_size bigint, response_body_size bigint, server_latency_ms bigint,
            user_agent_header string>,
        protocol string, status_code bigint, status_text string, uri string""",
    "stored_objects": """
        object_path string, account string, size_bytes bigint, access_tier string, last_modified timestamp""",
    "account_listings": "subscription_id string, tenant_id string, list_position int, accounts_json string",
    "catalog_listings": "catalog_name string, collections_json string, invitations_json string",
    "send_requests": """
        request_id bigint, tenant_id string, catalog_name string, account string,
        share_with string, create_source boolean""",
    "receive_requests": """
        request_id bigint, tenant_id string, catalog_name string, account string, sender_name string""",
    "caller_labels": "caller_host string, workload string, labelled_on date",
    "operation_prices": """
        operation_name string, valid_from timestamp, price_class string,
        price_per_10k decimal(12,6), price_per_gib decimal(12,6)""",
    "tier_prices": "access_tier string, price_per_gib_month decimal(12,6)",
}

# Derived columns added by ``as_requests``.
DERIVED_FIELDS = (
    "caller_host",
    "object_path",
    "request_micros",
    "range_start",
    "range_end",
    "range_bytes",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the access records in ``data_dir`` as flattened requests."""
    return as_requests(read_table(spark, data_dir, "access_records"))


def as_requests(records_df: DataFrame) -> DataFrame:
    """Flatten the ``properties`` struct of access records and add the derived columns."""
    return with_derived_fields(
        records_df.select("*", "properties.*").drop("properties")
    )


def with_derived_fields(flattened_df: DataFrame) -> DataFrame:
    """Add the caller host, object path, epoch microseconds and byte range. Spark prunes any unused columns."""
    start, end = map(offset, range_text("download_range"))
    derived_df = flattened_df.withColumns(
        {
            "caller_host": caller_host("caller_ip_address"),
            "object_path": object_path("uri"),
            "request_micros": unix_micros("request_time"),
            "range_start": start,
            "range_end": end,
        }
    )
    return derived_df.withColumn(
        "range_bytes", range_size(col("range_start"), col("range_end"))
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. Unlike creating one from an empty list, this starts no Python workers."""
    return spark.read.load([], "parquet", schema)


def read_if_present(
    spark: SparkSession, folder: str, schema: StructType | str, **options: bool
) -> DataFrame:
    """Read the Parquet files in ``folder``, or return an empty DataFrame if it does not exist."""
    if not Location(spark, folder).exists():
        return empty_dataframe(spark, schema)
    return spark.read.load(escape_glob(folder), "parquet", schema, **options)


def save_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the external catalog table ``name``, stored at ``<root>/<name>``, and return it."""
    df.write.saveAsTable(
        name, format="parquet", mode="overwrite", path=f"{root}/{name}"
    )
    return df.sparkSession.table(name)
