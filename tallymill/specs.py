"""Load the SQL specifications stored alongside the queries.

A specification defines a query's expected result in plain DuckDB SQL and is not designed to scale. It reads
the input tables as views with the same names. A first-line directive such as `-- uses: sale_records` includes
other `.sql` files from the package as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's direct and transitive dependencies in topological order."""
    first_line = _load_sql_files()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def has_specification(name: str) -> bool:
    """Return whether the package contains `<name>.sql`."""
    return name in _load_sql_files()


def load_specification(name: str) -> str:
    """Load `<name>.sql` as a self-contained statement, with its dependencies included as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_load_sql_files()[dep]})"
        for dep in _resolve_dependencies(name)
    ]
    body = _load_sql_files()[name]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body
