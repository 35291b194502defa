"""Reference queries, in DuckDB SQL, that define each job's expected output.

Each query is stored in a ``sql`` folder next to its job's code. They favour readability over
scalability, and the tests compare the Spark jobs against them. A ``-- uses:`` line lists the other
queries that a query depends on.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def statement(name: str) -> str:
    """Load the named SQL statement, ready to run against views of the input tables."""
    sql_path = next(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if sql_path is None:
        raise KeyError(f"There is no SQL statement named {name!r}.")
    return with_dependencies(sql_path.read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as CTEs."""
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{statement(name)})" for name in uses_match.group(1).split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
