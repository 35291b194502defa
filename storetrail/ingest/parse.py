"""Parse raw log lines into log rows.

These transformations accept any DataFrame with ``category`` and ``line_text``, whether read from files,
a stream or the archive. All three categories are processed in a single scan and parsed once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofmonth, month, when, year

from storetrail.functions.documents import unwrap_envelope, parse_envelope, parse_bigint
from storetrail.functions.ranges import range_text
from storetrail.functions.text import has_content
from storetrail.functions.times import hour_of_day, parse_instant, utc_date
from storetrail.sources.log_table import LOG_COLUMNS, RECORD_COLUMNS

# The service emits numeric fields as either JSON numbers or strings, so they are read as strings and cast later.
RAW_SCHEMA = """
    time string, callerIpAddress string, correlationId string, durationMs string,
    operationName string, operationVersion string,
    properties struct<
        clientRequestId string, conditionsUsed string, downloadRange string, etag string,
        requestBodySize string, responseBodySize string, serverLatencyMs string, userAgentHeader string>,
    protocol string, statusCode string, statusText string, uri string"""

NUMBERS = (
    "durationMs",
    "requestBodySize",
    "responseBodySize",
    "serverLatencyMs",
    "statusCode",
)
PROPERTIES = (
    "clientRequestId",
    "conditionsUsed",
    "downloadRange",
    "etag",
    "requestBodySize",
    "responseBodySize",
    "serverLatencyMs",
    "userAgentHeader",
)

# Fields that apply only to certain categories; in other categories they are set to null even if present.
FIELD_CATEGORIES = {
    "conditionsUsed": ("read", "write"),
    "downloadRange": ("read",),
    "responseBodySize": ("read",),
}


def parse_log_rows(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each non-blank line into a row with the ``keep`` columns followed by the log columns.

    Parsing is permissive, so malformed lines are kept and never raise: a line that is not a JSON object
    produces a row of nulls, and a missing or unparseable field is null.
    """
    return with_derived_columns(flatten_records(decode_lines(lines_df), keep)).select(
        *keep, *LOG_COLUMNS
    )


def decode_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add a ``record`` struct of raw fields, null if the line is not a complete JSON object."""
    parsed_df = lines_df.filter(has_content("line_text")).withColumn(
        "record", parse_envelope("line_text", RAW_SCHEMA)
    )
    return parsed_df.withColumn("record", unwrap_envelope(col("record")))


def flatten_records(records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten decoded read, write and delete records to the same 17 typed columns."""
    return records_df.select(
        *keep,
        *(
            mask_by_category(name, typed_field(name)).alias(name)
            for name in RECORD_COLUMNS
        )
    )


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add the timestamp, the bounds of the byte range, and the UTC year, month, day and hour."""
    start, end = range_text("downloadRange")
    date = utc_date("timestamp")
    parsed_df = df.withColumns(
        {"timestamp": parse_instant(col("time")), "rangeStart": start, "rangeEnd": end}
    )
    return parsed_df.withColumns(
        {
            "year": year(date),
            "month": month(date),
            "day": dayofmonth(date),
            "hour": hour_of_day("timestamp"),
        }
    )


def raw_field(name: str) -> Column:
    """Return a field of a decoded record as its raw string."""
    return col(".".join(["record", *_path(name)]))


def typed_field(name: str) -> Column:
    """Return a typed field of a decoded record. Numeric fields are null unless they hold an integer or digit string."""
    return (
        parse_bigint(raw_field(name), "line_text", _path(name))
        if name in NUMBERS
        else raw_field(name)
    )


def mask_by_category(name: str, value: Column) -> Column:
    """Return ``value`` if the field ``name`` applies to the row's category, otherwise null."""
    return (
        when(col("category").isin(*FIELD_CATEGORIES[name]), value)
        if name in FIELD_CATEGORIES
        else value
    )


def _path(name: str) -> list[str]:
    return ["properties", name] if name in PROPERTIES else [name]
