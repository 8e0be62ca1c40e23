"""Helpers for building Spark SQL expressions with safely escaped identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date) -> str:
    """Format a value as a SQL literal; floats become DOUBLE and datetimes TIMESTAMP_NTZ."""
    if isinstance(value, str):
        # Escape `${name}` so that Spark does not substitute a config value or environment variable.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def array_of(expressions: Iterable[str], element_type: str | None = None) -> str:
    """Build an array expression. Pass `element_type` to keep it typed even when empty."""
    array = f"array({', '.join(expressions)})"
    return f"cast({array} AS array<{element_type}>)" if element_type else array


def inline_rows(rows: Iterable[dict[str, str]]) -> str:
    """Build a generator that expands each input row into one row per name-to-expression mapping."""
    structs = (
        "struct("
        + ", ".join(f"{value} AS {quote(name)}" for name, value in row.items())
        + ")"
        for row in rows
    )
    return f"inline({array_of(structs)})"


def unpivot_metrics(columns: Iterable[str]) -> str:
    """Build a generator that unpivots numeric columns into `metric` (column name) and `value`."""
    return inline_rows(
        {"metric": literal(name), "value": f"double({quote(name)})"} for name in columns
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def sum_of(terms: Iterable[str]) -> str:
    """Sum terms from left to right; 0 if there are none."""
    return "(" + (" + ".join(terms) or "0") + ")"


def partition_by(columns: Iterable[str]) -> str:
    """Build a window's `PARTITION BY` clause; empty if there are no columns."""
    names = ", ".join(map(quote, columns))
    return f"PARTITION BY {names}" if names else ""


def exprs(*expressions: str) -> list[Column]:
    """Convert expressions to Columns for DataFrame methods that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]
