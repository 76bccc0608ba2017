"""Seed the store with non-ERP data: key lists, product actions and research groups."""

from pyspark.sql import DataFrame

from pricebook.functions.sql import literal
from pricebook.operators.mutations import insert_if_absent
from pricebook.operators.validation import (
    validate_product_codes,
    validate_ship_to_numbers,
)
from pricebook.plans.run import Run, job
from pricebook.rules import ACTIVE_SHIP_TO, PRODUCT_LINE, SKU
from pricebook.sources.key_lists import read_key_list
from pricebook.sources.schemas import PRODUCT_KEY, STORE_TABLES
from pricebook.sources.tables import empty_table

_PRODUCT_TYPES = {"sku": SKU, "line": PRODUCT_LINE}
KEY_LISTS = (*_PRODUCT_TYPES, "ship_to")


@job
def create_tables(run: Run) -> None:
    """Initialize every table that no job has written yet as empty, ignoring any snapshot data."""
    missing = [name for name in STORE_TABLES if not run.store.has_written(name)]
    run.store.write(
        **{name: empty_table(run.store.spark, STORE_TABLES[name]) for name in missing}
    )


@job
def seed_master_data(run: Run, kind: str, path: str) -> None:
    """Insert SKUs, product lines or ship-tos from a text file if they are not already in the store.

    ``kind`` is one of ``KEY_LISTS``. Existing rows are not modified, and invalid keys are quarantined.
    """
    if kind not in KEY_LISTS:
        raise ValueError(f"unknown kind of list {kind!r}; expected one of {KEY_LISTS}")
    keys = read_key_list(run.store.spark, path)
    if kind in _PRODUCT_TYPES:
        table_name, key_columns, validated = (
            "product",
            PRODUCT_KEY,
            validate_product_codes(keys),
        )
        columns = [
            "product",
            f"{literal(_PRODUCT_TYPES[kind])} AS product_type",
            f"{literal(run.rules.business_unit)} AS business_unit",
            "false AS discontinued",
        ]
    else:
        table_name, key_columns, validated = (
            "ship_to",
            ["st"],
            validate_ship_to_numbers(keys),
        )
        columns = ["st", f"{literal(ACTIVE_SHIP_TO)} AS status"]
    valid_rows = run.stamp(validated.filter("problem IS NULL").selectExpr(*columns))
    run.together(
        lambda: run.store.write(
            **{
                table_name: insert_if_absent(
                    run.store.table(table_name), valid_rows, key_columns
                )
            }
        ),
        lambda: run.store.set_aside(
            f"{kind}_list",
            validated.filter("problem IS NOT NULL").select("key", "problem"),
        ),
    )


@job
def record_actions(run: Run, actions: DataFrame) -> None:
    """Append product actions reported by an external system."""
    run.store.append("product_action", actions)


@job
def replace_research_groups(run: Run, links: DataFrame) -> None:
    """Overwrite the links between research groups and ship-tos with those from the source system."""
    run.store.write(research_group_link=links)
