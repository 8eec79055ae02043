"""Reference SQL for validating query results on small datasets with DuckDB.

Each query's SQL is stored next to its module as `<query>.sql`. A `-- uses: a, b` line includes the
shared fragments `fragments/a.sql` and `fragments/b.sql` as CTEs with those names.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_fragments(statement: str) -> dict[str, str]:
    """Recursively load the fragments a statement uses, in dependency order."""
    fragments = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            text = (
                files(__package__)
                .joinpath("fragments", f"{name}.sql")
                .read_text("utf-8")
            )
            fragments |= _resolve_fragments(text) | {name: text}
    return fragments


def equivalent_sql(query: Callable) -> str | None:
    """Return a query's full reference SQL, or None if it has none (non-deterministic results)."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.is_file():
        return None
    statement = sql_path.read_text("utf-8")
    ctes = [
        f"{name} AS MATERIALIZED (\n{text})"
        for name, text in _resolve_fragments(statement).items()
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
