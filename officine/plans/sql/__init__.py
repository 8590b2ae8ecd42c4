"""Reference queries for the plans with exact results, written in plain DuckDB SQL over the same tables.

The queries favour obvious correctness over speed. No job runs them; the tests compare plan output against them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the CTEs in `shared_terms.sql` to a query."""
    ctes = (files(__name__) / "shared_terms.sql").read_text("utf-8")
    return f"{ctes}\nSELECT * FROM (\n{sql})"


def read_plan_sql(plan: Callable) -> str | None:
    """Return the query in `<plan name>.sql` with the shared CTEs prepended, or `None` if there is no such file."""
    sql_file = files(__name__) / f"{plan.__name__}.sql"
    return (
        prepend_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )
