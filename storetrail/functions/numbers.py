"""Arithmetic and aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

KIB = 2**10
MIB = 2**20
GIB = 2**30


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without the precision loss of a double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def hash_columns(*names: str) -> Column:
    """Return a 64-bit hash of the named columns. Null flags are included because ``xxhash64`` skips nulls."""
    return xxhash64(*names, *(isnull(name) for name in names))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def max_by_weight(value: Column | str, weight_col: str) -> Column:
    """Return the non-null value with the highest weight in a group, breaking ties by smallest value."""
    value = col(value) if isinstance(value, str) else value
    sort_key = struct((-col(weight_col)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
