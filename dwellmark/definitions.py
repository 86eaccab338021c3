"""Reference SQL implementations of the jobs.

Each job that can be expressed in SQL has an accompanying ``.sql`` file in the DuckDB dialect. The queries are
deliberately naive, using global windows and all-pairs joins, and serve as test oracles for the distributed algorithms.
A first-line header such as ``-- uses: sales, lookup_addresses`` declares dependencies on other statements.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_statements())


def get_sql_definition(name: str) -> str:
    """Return the named statement as a self-contained query over the input tables."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as common table expressions (CTEs)."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def _resolve_dependencies(statement: str) -> list[str]:
    header = _USES_PATTERN.match(statement)
    names = header.group(1).split(", ") if header else []
    return [
        dependency
        for name in names
        for dependency in (*_resolve_dependencies(_load_statements()[name]), name)
    ]
