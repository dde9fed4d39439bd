"""Single-node DuckDB reference SQL that defines the expected result of each query.

The statements share no logic with the Spark plans; the tests compare the two. A statement declares
the shared CTEs it depends on with a ``-- uses: name, name`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_COMMENT_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


def list_queries_with_sql() -> list[str]:
    """List the names of the queries that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def expected_sql(query_name: str) -> str:
    """Build a query's self-contained SQL, which reads stored tables as views of the same name."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in ctes:
                    ctes[name] = resolve_dependencies(
                        (_SQL_DIR / "shared" / f"{name}.sql").read_text()
                    )
        return _COMMENT_PATTERN.sub("", sql).strip()

    statement = resolve_dependencies((_SQL_DIR / f"{query_name}.sql").read_text())
    if not ctes:
        return statement
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)"
