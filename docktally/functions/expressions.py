"""Helpers for building DataFrames from Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Escape the dollar sign because Spark substitutes ${name} in SQL text, even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def double_literal(value: float) -> str:
    """Return a DOUBLE literal. A bare ``5.95`` would be parsed as a DECIMAL, which rounds differently."""
    return f"{float(value)!r}D"


def constant(value: object) -> str:
    """Return the SQL literal for None, a boolean, a number, a string, or a sequence of these."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, Sequence):
        return array_expr(map(constant, value))
    return double_literal(value) if isinstance(value, float) else str(value)


def array_expr(elements: Iterable[str]) -> str:
    """Build an array expression from the given element expressions."""
    return f"array({', '.join(elements)})"


def struct_expr(**fields: str) -> str:
    """Build a struct expression from the given field names and expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def element_at_index(values: Sequence, index: str) -> str:
    """Look up a constant by zero-based index. Evaluates to null if the index is null or out of range."""
    return f"get({constant(values)}, {index})"


def index_of(array: str, value: str) -> str:
    """Return an expression for the zero-based index of a value's first occurrence, or -1 if absent."""
    return f"(int(array_position({array}, {value})) - 1)"


def is_in(value: str, values: Iterable) -> str:
    """Build a predicate that checks whether a value is one of the given constants."""
    literals = ", ".join(map(constant, values))
    return f"({value} IN ({literals}))" if literals else "false"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str) -> str:
    """Build a CASE expression from (condition, value) pairs. The first matching condition applies."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def fraction_where(condition: str) -> str:
    """Build an aggregate for the fraction of rows that match the condition, or null if there are no rows."""
    return f"try_divide(count_if({condition}), count(*))"


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def select_columns(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the computed columns."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def aggregate_by(
    rows: DataFrame, by: Sequence[str] = (), /, **aggregations: str
) -> DataFrame:
    """Group by the ``by`` columns and aggregate. Returns exactly one row if ``by`` is empty."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in aggregations.items())
    )


def explode_structs(
    rows: DataFrame, structs: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per struct expression."""
    return rows.selectExpr(f"inline({array_expr(structs)})", *keep)
