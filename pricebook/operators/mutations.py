"""Inserts, updates and deletes, each as a function from a table to its next state.

Keys compare as in a unique index: a key with a null in it matches nothing.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import all_not_null, comma_separated, literal
from pricebook.operators.groups import count_row_occurrences
from pricebook.operators.joins import (
    skew_aware_join,
    prepare_join_keys,
    never_broadcast,
)
from pricebook.rules import DEFAULT_RULES, Rules


class DuplicateKeyError(ValueError):
    """Rows to be merged repeat a key, so it is undefined which of them should be stored."""


def audit_values(moment: datetime, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """The audit columns of a row written at this moment, as SQL expressions."""
    return {"updated_by": literal(rules.operator), "updated_date": literal(moment)}


def stamp(rows: DataFrame, moment: datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Record on every row who wrote it and when."""
    audit = audit_values(moment, rules)
    return rows.drop(*audit).selectExpr(
        "*", *[f"{value} AS {name}" for name, value in audit.items()]
    )


def require_unique_keys(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise ``RepeatedKeyError`` with an example if two rows have the same key. This runs a job."""
    repeated = count_row_occurrences(
        rows.filter(all_not_null(key)).selectExpr(*key), "_copies"
    ).filter("_copies > 1")
    number, example = repeated.selectExpr(
        "count(*)", f"min(struct({comma_separated(key)}))"
    ).first()
    if number:
        raise DuplicateKeyError(
            f"the rows to merge repeat {number} of their keys, such as {example.asDict()}"
        )


def highest_id(table: DataFrame, serial: str) -> int | None:
    """The highest ``serial`` id in a table, if it has any. This runs a job."""
    return table.selectExpr(f"max({serial})").first()[0]


def is_existing_row(serial: str, highest: int | None) -> Column:
    """A merged row took the place of a stored one. Rows with a new key get an id above the ``highest`` stored one."""
    return F.lit(False) if highest is None else F.col(serial) <= highest


def delete_by_keys(
    table: DataFrame, keys: DataFrame, key: Sequence[str], *, unique: bool = False
) -> DataFrame:
    """The table without the rows whose key occurs in ``keys``."""
    return skew_aware_join(
        table, prepare_join_keys(keys, key, unique), key, "left_anti"
    )


def upsert(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the changes, each wholly replacing the stored rows with its key. Repeated keys are refused."""
    require_unique_keys(changes, key)
    return delete_by_keys(table, changes, key, unique=True).unionByName(changes)


def insert_if_absent(
    table: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add one row for each key that the table, which has each key once, lacks. Stored rows stay as they are."""
    return table.unionByName(
        delete_by_keys(
            rows.dropDuplicates(list(key)), never_broadcast(table), key, unique=True
        )
    )


def update_matching(
    table: DataFrame,
    matches: DataFrame,
    key: Sequence[str],
    values: Mapping[str, str],
    condition: str = "true",
) -> DataFrame:
    """Set columns on the rows whose key occurs in ``matches``, which must hold each key once.

    ``values`` maps columns to SQL expressions. They and ``condition`` may use the columns of both sides.
    """
    joined = skew_aware_join(
        table, matches.selectExpr("*", "true AS _matched"), key, "left"
    )
    updated = {
        name: f"IF(_matched AND ({condition}), {value}, {name}) AS {name}"
        for name, value in values.items()
    }
    return joined.selectExpr(*[updated.get(name, name) for name in table.columns])
