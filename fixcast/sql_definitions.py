"""Reference implementations of the queries in DuckDB SQL.

The jobs never run these. Each ``sql/<name>.sql`` file next to a query defines its expected result
as directly as possible, and the tests compare the two. A file declares its dependencies in a
``-- needs:`` directive and can set an alias with ``-- as:``. A ``{name}`` placeholder inlines a whole
definition, so that its table references resolve in the scope of the enclosing statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def definition_names() -> list[str]:
    return sorted(_SQL_FILES)


def sql_definition(name: str) -> str:
    """Return a self-contained SQL statement that computes ``name`` from the tracker's tables."""
    return with_definitions([name], f"SELECT * FROM {name}")


def with_definitions(names: list[str], statement: str) -> str:
    """Prefix ``statement`` with CTEs for ``names`` and their transitive dependencies."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for dependency in _parse_directive("needs", sql):
            add_cte(dependency)
        (alias,) = _parse_directive("as", sql) or [name]
        ctes.setdefault(
            alias, re.sub(r"\{(\w+)\}", lambda match: sql_definition(match[1]), sql)
        )

    for name in names:
        add_cte(name)
    cte_clauses = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\n{statement}"


def _parse_directive(directive: str, sql: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []
