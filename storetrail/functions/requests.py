"""Column expressions for request fields. Predicates and aggregates expect the ``as_requests`` schema."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count_if,
    least,
    length,
    lit,
    ltrim,
    regexp_replace,
    substr,
    substring_index,
    try_add,
    try_multiply,
    when,
)

from storetrail.functions.numbers import sum_or_zero
from storetrail.functions.text import ascii_lower, empty_as_null, extract_first_group
from storetrail.functions.times import MILLISECOND, elapsed_micros

# Operations grouped by effect. The store has both a file API and a blob API, so most come in pairs.
DOWNLOADS = ("ReadFile", "GetBlob")
CREATES = ("CreatePathFile", "PutBlob")
UPLOADS = ("AppendFile", "PutBlob")
COMMITS = ("FlushFile", "PutBlob")
DELETES = ("DeleteFile", "DeleteBlob")
STATUS_CHECKS = ("GetPathStatus", "GetBlobProperties")

_SCHEME_AND_HOST = r"^[^/]*//[^/?]*"
_MAX_DURATION = 2**62


def caller_host(address: Column | str) -> Column:
    """Strip the port from an IPv4 or bracketed IPv6 address."""
    return regexp_replace(address, r":\d+\z", "")


def object_path(uri: Column | str) -> Column:
    """Return the URI path without URL-decoding it, or null if there is no path."""
    return extract_first_group(uri, _SCHEME_AND_HOST + r"(/[^?]*)")


def dataset(path: Column | str) -> Column:
    """Return the container and top-level directory of an object path, or null for objects outside any directory."""
    return extract_first_group(path, r"^(/[^/]+/[^/]+)/")


def query_parameter(uri: Column | str, name: str) -> Column:
    """Return the first value of query parameter ``name`` without URL-decoding it, or null if absent."""
    return extract_first_group(uri, rf"^[^?]*\?(?:.*?&)??{re.escape(name)}=([^&]*)")


def client_software(user_agent: Column | str) -> tuple[Column, Column]:
    """Extract the lowercased product and the version from a user agent's first token. Each is null if absent."""
    token = substring_index(ltrim(user_agent), " ", 1)
    product = substring_index(token, "/", 1)
    return empty_as_null(ascii_lower(product)), empty_as_null(
        substr(token, length(product) + 2)
    )


def has_time() -> Column:
    """Check whether the request has a valid timestamp."""
    return col("request_time").isNotNull()


def has_caller() -> Column:
    """Check whether the request has a caller IP address."""
    return col("caller_ip_address").isNotNull()


def has_object() -> Column:
    """Check whether the URI has an object path. A null check on ``object_path`` would extract the path again."""
    return col("uri").rlike(_SCHEME_AND_HOST + "/")


def has_call_id() -> Column:
    """Check whether the client set a request id to correlate retries. Empty and all-zero ids are placeholders."""
    return col("client_request_id").rlike("[^0-]")


def is_operation(*names: str) -> Column:
    """Check whether the operation exactly matches one of ``names``."""
    return col("operation_name").isin(*names)


def in_category(*names: str) -> Column:
    """Check whether the record's category (read, write or delete) is one of ``names``."""
    return col("category").isin(*names)


def succeeded() -> Column:
    """Check whether the status code is 2xx."""
    return col("status_code").between(200, 299)


def failed() -> Column:
    """Check whether the status code is 4xx or 5xx."""
    return col("status_code") >= 400


def throttled() -> Column:
    """Check whether the request was throttled because the account was too busy (HTTP 503)."""
    return col("status_code") == 503


def unencrypted() -> Column:
    """Check whether the request used plain HTTP."""
    return col("protocol").rlike(r"(?i)^http\z")


def is_download() -> Column:
    """Check whether the request is a successful download with an object path."""
    return is_operation(*DOWNLOADS) & succeeded() & has_object()


def delivery_lag() -> Column:
    """Return the lag in microseconds between the request and the delivery of its log record."""
    return elapsed_micros("request_time", "arrived_at")


def request_interval() -> list[Column]:
    """Return the request's ``start`` and ``end`` in microseconds, with ``end`` capped at ``_MAX_DURATION``."""
    end = try_add("request_micros", try_multiply("duration_ms", lit(MILLISECOND)))
    return [
        col("request_micros").alias("start"),
        least(end, lit(_MAX_DURATION)).alias("end"),
    ]


def read_bytes() -> Column:
    """Sum the response body bytes of read requests."""
    return sum_or_zero(when(in_category("read"), col("response_body_size")))


def written_bytes() -> Column:
    """Sum the request body bytes of write requests."""
    return sum_or_zero(when(in_category("write"), col("request_body_size")))


def category_counts() -> list[Column]:
    """Count requests by category as the aggregate columns ``reads``, ``writes`` and ``deletes``."""
    return [
        count_if(in_category(name)).alias(f"{name}s")
        for name in ("read", "write", "delete")
    ]
