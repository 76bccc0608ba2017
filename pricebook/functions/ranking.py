"""Sort criteria for ranking rows, usable as a window ordering or as an aggregate's sort key."""

from collections.abc import Sequence
from typing import NamedTuple

from pricebook.functions.sql import comma_separated


class SortCriterion(NamedTuple):
    """A column and its sort direction. Nulls always sort last."""

    column: str
    descending: bool


def highest(column: str) -> SortCriterion:
    """Rank by an integer column in descending order."""
    return SortCriterion(column, True)


def lowest(column: str) -> SortCriterion:
    """Rank by a column in ascending order."""
    return SortCriterion(column, False)


def order_by(criteria: Sequence[SortCriterion]) -> str:
    """Build an ``ORDER BY`` clause that puts the top-ranked row first."""
    terms = (
        f"{column} {'DESC' if descending else 'ASC'} NULLS LAST"
        for column, descending in criteria
    )
    return f"ORDER BY {comma_separated(terms)}"


def sort_key(criteria: Sequence[SortCriterion]) -> str:
    """Build a struct that is smallest for the top-ranked row. Bitwise NOT reverses the order without overflow."""
    fields = (
        f"{column} IS NULL, {'~' if descending else ''}{column}"
        for column, descending in criteria
    )
    return f"struct({comma_separated(fields)})"


def unpack_sort_key(key: str, criteria: Sequence[SortCriterion]) -> dict[str, str]:
    """Map each sort column to an expression that extracts its value from the ``sort_key`` struct in column ``key``."""
    return {
        column: f"~{key}.col{2 * position}" if descending else f"{key}.{column}"
        for position, (column, descending) in enumerate(criteria, 1)
    }
