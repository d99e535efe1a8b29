"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements are stored in each package's ``sql`` folder. They are written for clarity rather than
scale, and the tests compare the Spark jobs against them. A statement declares its dependencies in a
``-- uses: first, second`` line and reads them as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def exists(name: str) -> bool:
    """Return whether a statement with the given name exists."""
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Return the named statement with its dependencies included, ready to run."""
    return prepend_ctes(_load_statements()[name])


def prepend_ctes(sql: str) -> str:
    """Prepend all transitive dependencies of ``sql`` as common table expressions."""
    dependencies: dict[str, list[str]] = {}
    pending = _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _parse_dependencies(_load_statements()[name])
            pending += dependencies[name]
    if not dependencies:
        return sql
    ordered = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(f"{name} AS (\n{_load_statements()[name]})" for name in ordered)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _parse_dependencies(sql: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
    return [name for line in lines for name in line.split(", ")]
