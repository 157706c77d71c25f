"""Reference SQL for validating query results on a second engine.

Each spec is in the ``sql`` directory next to its query, is written for DuckDB over views named
after the datasets, and favours clarity over scalability. ``{{step source}}`` expands to
the shared subquery ``operators/sql/step.sql`` applied to the relation ``source``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SHARED_STEP_PATTERN = re.compile(r"\{\{(\w+) (\w+)\}\}")


def load_sql_spec(query: Callable) -> str | None:
    """Load a query function's reference SQL, or return None if it has no exact expected result."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    spec_file = files(package) / "sql" / f"{query.__name__}.sql"
    return _expand_shared_steps(spec_file.read_text()) if spec_file.is_file() else None


def _expand_shared_steps(sql: str) -> str:
    def render_subquery(match: re.Match) -> str:
        step_sql = (files("txrisk.operators") / "sql" / f"{match[1]}.sql").read_text()
        return f"(\n{_expand_shared_steps(step_sql.replace('$source', match[2]))})"

    return _SHARED_STEP_PATTERN.sub(render_subquery, sql)
