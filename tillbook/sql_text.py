"""Loaders for the DuckDB reference SQL used to cross-check query results."""

import sys
from collections.abc import Callable
from pathlib import Path
from string import Template

SHARED_SUBQUERIES = Path(__file__).parent / "operators" / "sql"


def expand_subqueries(statement: str) -> str:
    """Replace each `$name` in a statement with the subquery in `operators/sql/<name>.sql`."""
    template = Template(statement)
    subqueries = {
        name: (SHARED_SUBQUERIES / f"{name}.sql").read_text("utf-8")
        for name in template.get_identifiers()
    }
    return template.substitute(
        {name: f"(\n{expand_subqueries(sql)})" for name, sql in subqueries.items()}
    )


def load_query_sql(query: Callable) -> str | None:
    """Load `sql/<name>.sql` next to a query function's module, or return None if the query has no SQL equivalent."""
    path = (
        Path(sys.modules[query.__module__].__file__).parent
        / "sql"
        / f"{query.__name__}.sql"
    )
    return expand_subqueries(path.read_text("utf-8")) if path.exists() else None
