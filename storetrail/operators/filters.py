"""Filters on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def where_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``rows.where(condition)`` but without predicate pushdown, for parsed or extracted columns.

    Spark pushes a plain filter below the projection, so it parses once per column reference and again for
    the rows that pass. Filtering with a generator avoids this because the optimiser leaves it in place.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
