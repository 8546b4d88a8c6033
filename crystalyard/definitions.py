"""Reference definitions of the job outputs, written as plain DuckDB SQL over the input tables.

Each ``sql/<name>.sql`` file next to the jobs defines ``<name>`` as directly as possible, without regard
for scalability. The tests compare job outputs against these queries. A ``-- uses: a, b`` line declares
the other definitions that a file references as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    file.stem: file for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_definitions() -> list[str]:
    """Return the names of all definitions, including shared intermediate queries that no job returns."""
    return list(_SQL_FILES)


def load_definition(name: str) -> str:
    """Load the named definition as a single SQL statement with its dependencies inlined."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend the transitive dependencies of ``sql`` as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    if not ctes:
        return sql
    cte_list = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {cte_list}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in re.findall("^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            if name not in ctes:
                query = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(query, ctes)
                ctes[name] = query
