"""Reference SQL definitions for validating query results against another engine.

Each ``name.sql`` file next to a query's code contains one DuckDB ``SELECT`` over the raw feeds. A
line such as ``-- uses: final_orders, dm_users`` declares the other definitions it depends on.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    dependencies: list[str] = []
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the definitions that ``statement`` depends on as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def get_definition_sql(name: str) -> str:
    """Return the SQL for definition ``name``, ready to run against views of the raw feeds."""
    return prepend_dependency_ctes(_load_statements()[name])
