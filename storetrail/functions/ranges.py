"""Byte ranges of read requests."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from storetrail.functions.text import empty_as_null

# A closed HTTP byte range; both bounds are inclusive.
RANGE_PATTERN = r"bytes=(\d+)-(\d+)"

# Clients send very large end offsets to mean "the rest of the object". No object is this large.
OFFSET_LIMIT = 10**15


def range_text(header: Column | str) -> tuple[Column, Column]:
    """Extract the first closed range's start and end as strings: '' if there is no match, null for null input."""
    return regexp_extract(header, RANGE_PATTERN, 1), regexp_extract(
        header, RANGE_PATTERN, 2
    )


def offset(digits: Column | str) -> Column:
    """Cast a range bound to bigint, or null if empty or on overflow. Failed casts are slow, so '' is nulled first."""
    return empty_as_null(digits).try_cast("bigint")


def range_size(start: Column, end: Column) -> Column:
    """Return the range size in bytes, or null if the bounds are missing, too large or reversed."""
    return when((start <= end) & (end < OFFSET_LIMIT), end - start + 1)
