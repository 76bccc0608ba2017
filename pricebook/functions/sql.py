"""Helpers for building SQL literals and simple predicates."""

from collections.abc import Iterable
from datetime import date, datetime

Value = str | int | float | bool | date | datetime


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal. Datetimes are wall-clock times, regardless of the session time zone."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(
                f"expected the ERP's wall-clock time without a zone, got {value}"
            )
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, (bool, int, float)):
        return repr(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def comma_separated(expressions: Iterable[str]) -> str:
    """Join the expressions with commas."""
    return ", ".join(expressions)


def equals(column: str, value: Value) -> str:
    """Build a predicate that checks whether the column equals ``value``."""
    return f"{column} = {literal(value)}"


def is_in(column: str, values: Iterable[Value]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = comma_separated(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def contains_any(column: str, substrings: Iterable[str]) -> str:
    """Build a predicate that checks whether the column contains any of the substrings."""
    return (
        "("
        + (
            " OR ".join(
                f"contains({column}, {literal(substring)})" for substring in substrings
            )
            or "false"
        )
        + ")"
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that checks whether all the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def concat_key(columns: Iterable[str]) -> str:
    """Concatenate the key columns into a pipe-delimited string."""
    return (
        f"concat_ws('|', {comma_separated(f'string({column})' for column in columns)})"
    )
