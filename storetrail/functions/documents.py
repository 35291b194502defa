"""Strict JSON parsing.

Spark's parsers stop after the first value and return partial results on error, so a truncated line or
two concatenated lines can look like a valid record. To detect this, the text is wrapped in an array inside
an envelope object and followed by a sentinel. If the sentinel is the second array element, the text was
exactly one complete value. The array and sentinel use a random key, so input cannot close the array and
forge the sentinel.
"""

import secrets
from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    lower,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def _wrap_in_envelope(text: Column | str) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )


def parse_envelope(text: Column | str, schema: str) -> Column:
    """Parse ``text`` with the DDL ``schema``. Select this once, then apply ``unwrap_envelope`` to the column."""
    return from_json(
        _wrap_in_envelope(text),
        f"{_SENTINEL_KEY} array<struct<{schema}, {_SENTINEL_KEY} boolean>>, mismatch string",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_envelope(envelope: Column) -> Column:
    """Return the parsed object, or null if the text was not exactly one complete JSON object.

    Spark flags both field type mismatches and syntax errors as corrupt records. Only those records are
    parsed a second time to distinguish the two cases.
    """
    well_formed = (
        envelope["mismatch"].isNull()
        | json_object_keys(envelope["mismatch"]).isNotNull()
    )
    return when(
        get(envelope[_SENTINEL_KEY], 1)[_SENTINEL_KEY] & well_formed,
        envelope[_SENTINEL_KEY][0].dropFields(_SENTINEL_KEY),
    )


def parse_untyped_envelope(text: Column | str) -> Column:
    """Parse ``text`` without a schema. Select this once, then apply ``unwrap_untyped_envelope`` to the column."""
    return try_parse_json(_wrap_in_envelope(text))


def unwrap_untyped_envelope(envelope: Column) -> Column:
    """Return the object's fields as a map of variants, or null if the text was not one complete JSON object."""
    return when(
        try_variant_get(envelope, f"$.{_SENTINEL_KEY}[1].{_SENTINEL_KEY}", "boolean"),
        variant_to_map(envelope, f"$.{_SENTINEL_KEY}[0]"),
    )


def variant_to_map(value: Column, path: str = "$") -> Column:
    """Convert a variant object to a map, returning null for non-object values."""
    return try_variant_get(value, path, "map<string, variant>")


def variant_sql_type(value: Column) -> Column:
    """Return the top-level SQL type of a variant, such as ``OBJECT`` or ``DECIMAL(3,1)``."""
    return substring_index(schema_of_variant(value), "<", 1)


def json_type(sql_type: Column) -> Column:
    """Map a ``variant_sql_type`` result to its JSON type."""
    return (
        when(sql_type.isNull() | (sql_type == "VOID"), "null")
        .when(sql_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(sql_type))
        .otherwise("number")
    )


def parse_bigint(text: Column, document: Column | str, path: Sequence[str]) -> Column:
    """Parse a field as a bigint if it is a whole number or a string of digits; otherwise return null.

    ``text`` is the field at ``path`` in ``document``, read as a string. This drops its quotes, which
    matter only for values such as -1 and 2.0, so the document is reparsed only in those cases.
    """
    number = text.try_cast("decimal(38,18)")
    double_schema = reduce(
        lambda inner, name: f"struct<{name}: {inner}>", reversed(path), "double"
    )
    is_unquoted = reduce(getitem, path, from_json(document, double_schema)).isNotNull()
    return when(text.rlike(r"^\d+\z"), text.try_cast("bigint")).when(
        (number % 1 == 0) & is_unquoted, number.try_cast("bigint")
    )
