"""Reference SQL definitions of the job results, written in DuckDB's dialect and not optimized for scale.

Each ``.sql`` file is stored next to its job. It references input tables by name and declares dependencies on other
definitions in a ``-- uses: first, second`` line. The tests validate every job against its definition.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {file.stem: file for file in sorted(Path(__file__).parent.glob("*/*.sql"))}


def _parse_dependencies(sql: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]


def list_definition_names() -> list[str]:
    """Return the names of all definitions, including intermediate results."""
    return list(_SQL_FILES)


def inline_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    sql_by_name = {}
    pending = _parse_dependencies(sql)
    while pending:
        name = pending.pop()
        sql_by_name[name] = _SQL_FILES[name].read_text(encoding="utf-8")
        pending += [
            dep
            for dep in _parse_dependencies(sql_by_name[name])
            if dep not in sql_by_name
        ]
    order = TopologicalSorter(
        {name: _parse_dependencies(query) for name, query in sql_by_name.items()}
    ).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql_by_name[name]})" for name in order
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_definition_sql(name: str) -> str:
    """Return a single SQL statement that computes the named result from the input tables."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))
