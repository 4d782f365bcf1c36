"""Reference SQL definitions of the dataset queries, in DuckDB's dialect.

Each query with an exact SQL equivalent has a `sql/<function name>.sql` file next to its module.
The SQL specifies the expected result and is not optimized; the tests compare the Spark jobs against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("terms.sql")


def get_sql_definition(query: Callable) -> str | None:
    """Return self-contained SQL over the dataset's tables, or None if the query has no exact SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as `feed` and `daily_prices`, to a SQL statement."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
