"""Helpers for comparing Spark results with expected rows or DuckDB results, and for inspecting query plans."""

import io
import math
import re
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from storetrail.specs import with_dependencies

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_requests(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the ``requests`` view and return its rows."""
    return (
        connect_duckdb(data_dir)
        .execute(with_dependencies(f"-- uses: requests\n{sql}"))
        .fetchall()
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps converted to naive UTC."""
    columns = (
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    )
    return sort_rows(zip(*columns))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted as in ``collect_rows``."""
    return [value for (value,) in collect_rows(df.select(column))]


def sort_rows(rows) -> list[tuple]:
    """Sort rows that may contain nulls. Floats are compared last because they are subject to rounding error."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_rows(df)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the DuckDB query's columns, types and rows. Return the row count."""
    connection = connect_duckdb(data_dir)
    relation = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types))
    expected = relation.fetchall()
    assert_rows(df, expected)
    return len(expected)


def query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, unpartitioned window or row-at-a-time Python UDF."""
    unscalable_pattern = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
    assert not re.findall(unscalable_pattern, query_plan(df))


def _normalize_value(value):
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
