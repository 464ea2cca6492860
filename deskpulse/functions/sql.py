"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | bool | date | datetime | None

_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for ``groupBy`` and ``agg``, which unlike ``selectExpr`` do not parse SQL."""
    return [expr(expression) for expression in expressions]


def aliased(expressions: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry of a name-to-expression mapping."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. Strings are escaped, so user input is safe to pass."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def is_one_of(value: str, allowed: Iterable[Scalar]) -> str:
    """Build an ``IN`` predicate; null for a null value, and false if ``allowed`` is empty."""
    in_list = ", ".join(map(literal, allowed))
    return f"({value} IN ({in_list}))" if in_list else "false"


def first_match(text: str, pattern: str, group: int = 0) -> str:
    """Extract a capture group from the first regex match; null if none. ``text`` is evaluated only once."""
    return f"get(regexp_extract_all({text}, {literal(pattern)}, {group:d}), 0)"


def map_codes(value: str, mapping: Mapping[Scalar, Scalar]) -> str:
    """Build a ``CASE`` expression from a small lookup dictionary; null for unmapped codes."""
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(result)}"
        for code, result in mapping.items()
    )
    return f"CASE {value} {branches} END"


def bucketize(value: str, upper_bounds: Mapping[str, float], otherwise: str) -> str:
    """Return the first label whose upper bound exceeds the value, else ``otherwise``; null for a null value."""
    branches = " ".join(
        f"WHEN {value} < {literal(bound)} THEN {literal(label)}"
        for label, bound in upper_bounds.items()
    )
    return f"CASE {branches} WHEN {value} IS NOT NULL THEN {literal(otherwise)} END"
