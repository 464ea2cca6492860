"""Reference SQL definitions of the queries, in the DuckDB dialect.

``<package>/sql/<name>.sql`` defines the expected result of the query with that name, written for
clarity rather than scalability. The tests validate the Spark jobs against these statements.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_SOURCE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return all SQL definitions by name. Each may reference input tables and other definitions."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def build_standalone_sql(
    statement: str, overrides: Mapping[str, str] | None = None
) -> str:
    """Prepend a statement's dependencies as CTEs so that it requires only the input tables.

    ``overrides`` adds or replaces definitions, for example to filter an input table.
    """
    definitions = {**statements(), **(overrides or {})}
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _SOURCE_NAME.findall(sql):
            if name in definitions and name not in dependencies:
                collect_dependencies(definitions[name])
                dependencies[name] = definitions[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def get_query_sql(name: str) -> str:
    """Return the standalone reference SQL for the named query."""
    return build_standalone_sql(statements()[name])
