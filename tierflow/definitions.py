"""Reference SQL definitions of the jobs, run in DuckDB against views named after the source tables.

The definitions live in each package's ``sql`` folder. They are deliberately simple, and the tests compare the Spark
jobs against them. A first line of the form ``-- uses: a, b`` declares dependencies on other definitions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_definitions() -> list[str]:
    """Return the names of all definitions, including shared intermediate queries."""
    return list(_load_sql_files())


def get_definition(name: str) -> str:
    """Return the query for ``name`` with its dependencies inlined."""
    return inline_dependencies(_load_sql_files()[name])


def inline_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str) -> list[str]:
    header = query.partition("\n")[0]
    direct_deps = (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
        )
    )
