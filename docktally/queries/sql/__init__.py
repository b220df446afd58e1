"""DuckDB SQL reference implementations of the queries that have deterministic results.

These statements favor simplicity, using global windows and full joins, and share no code with the
Spark jobs; the tests compare the two. A file can reference another by name as a table, and the macro
``@step(a, b)`` expands to ``step.sql`` with its arguments substituted for ``$1`` and ``$2``.
``@result[table := other]`` expands to the named result with the file ``table`` overridden by ``other``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_MACRO_PATTERN = re.compile(r"@(\w+)\(([^()@]*)\)")
_WHAT_IF_PATTERN = re.compile(r"@(\w+)\[(\w+) := (\w+)\]")
_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _files() -> dict[str, str]:
    sql_paths = (
        path
        for path in resources.files(__name__).iterdir()
        if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_paths
    }


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        arguments = match[2].split(",")
        body = re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1]) - 1].strip(),
            _files()[match[1]],
        )
        return f"(\n{_expand_macros(body)})"

    return _MACRO_PATTERN.sub(expand_match, sql)


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return name in _files()


def statement(name: str, **overrides: str) -> str:
    """Build a self-contained SQL statement that computes the named result from the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = _expand_macros(_files()[overrides.get(table, table)])
        for dependency in _TABLE_PATTERN.findall(sql):
            if dependency in _files() and dependency not in ctes:
                add_cte(dependency)
        sql = _WHAT_IF_PATTERN.sub(
            lambda match: f"({statement(match[1], **{match[2]: match[3]})})", sql
        )
        ctes[table] = f"{table} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
