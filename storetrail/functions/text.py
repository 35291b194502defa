"""String helpers that leave non-ASCII characters unchanged."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nullif, regexp_extract_all, rlike, translate


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def slug(text: Column | str) -> Column:
    """Lowercase A-Z and replace each space with a hyphen, without trimming or collapsing whitespace."""
    return translate(text, ascii_uppercase + " ", ascii_lowercase + "-")


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return the first capture group from the first match of ``pattern``, or null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def has_content(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return rlike(text, lit(r"\S"))
