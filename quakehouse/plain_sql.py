"""Reference DuckDB SQL that defines each query's expected result, for testing the Spark jobs.

Each statement is a file in the ``sql`` folder next to its query. Two comment directives compose
files: ``-- uses: a, b`` lists files that the statement reads as tables, and ``-- applies: a, b``
lists transformations applied to its output in order, each reading the previous step as ``source``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _text(cte_name)
        for dependency in _parse_labelled_list("uses", sql):
            add_cte(dependency)
        for step in _parse_labelled_list("applies", sql):
            sql = f"WITH source AS (\n{sql})\nSELECT * FROM (\n{_text(step)})"
        ctes.setdefault(cte_name, f"{cte_name} AS MATERIALIZED (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _parse_labelled_list(label: str, sql: str) -> list[str]:
    match = re.search(rf"^-- {label}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []
