"""Decode and validate raw ERP rows and key lists, reporting the first failed check for each row."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricebook.functions.erp_values import is_valid_time, is_day
from pricebook.functions.sql import literal
from pricebook.operators.normalize import (
    normalize_erp_amounts,
    normalize_erp_codes,
    normalize_erp_dates,
    null_sentinels,
)
from pricebook.rules import MAX_LINE_LENGTH, MAX_SKU_LENGTH

_DATE_COLUMNS = ("effective_date", "expiration_date", "e1_updated_date")

# Check the raw values: filtering on decoded values would decode every row a second time.
_ALL_DATES_VALID = " AND ".join(
    map(is_day, ("raw_effective", "raw_expiry", "raw_update_day"))
)


@dataclass(frozen=True)
class TableChecks:
    """The decoded columns of an ERP table and its validation checks, in evaluation order."""

    table: str
    columns: tuple[str, ...]
    problems: Mapping[str, str]


QUOTE_LINE_CHECKS = TableChecks(
    "quote_line",
    (
        "quote_type",
        "quote_number",
        "sku",
        "ppl",
        "country",
        "min_order_quantity",
        "discount",
        "fixed_price",
        *_DATE_COLUMNS,
    ),
    {
        "no_quote": "quote_type IS NULL OR quote_type = '' OR quote_number IS NULL",
        "no_item": "sku IS NULL AND ppl IS NULL",
        "long_code": f"length(sku) > {MAX_SKU_LENGTH} OR length(ppl) > {MAX_LINE_LENGTH}",
        "bad_quantity": "min_order_quantity IS NULL",
        "no_amount": "raw_discount IS NULL OR raw_fixed_price IS NULL",
        "bad_date": f"({_ALL_DATES_VALID} AND {is_valid_time('raw_update_clock')}) IS NOT TRUE",
    },
)

BASE_PRICE_CHECKS = TableChecks(
    "base_price",
    ("sku", "price_group", "list_price", *_DATE_COLUMNS),
    {
        "no_item": "sku IS NULL",
        "long_code": f"length(sku) > {MAX_SKU_LENGTH}",
        "no_amount": "raw_price IS NULL",
        "bad_date": f"({_ALL_DATES_VALID}) IS NOT TRUE",
        "reversed": "expiration_date < effective_date",
    },
)


def validate(raw_df: DataFrame, checks: TableChecks) -> DataFrame:
    """Return each row's decoded columns, its first ``problem`` (null if valid) and its ``raw`` values as a struct."""
    normalized_df = normalize_erp_codes(raw_df, checks.table, keep=["struct(*) AS raw"])
    decoded_df = null_sentinels(
        normalize_erp_amounts(normalize_erp_dates(normalized_df))
    )
    when_clauses = " ".join(
        f"WHEN {predicate} THEN {literal(name)}"
        for name, predicate in checks.problems.items()
    )
    return decoded_df.selectExpr(
        *checks.columns, f"CASE {when_clauses} END AS problem", "raw"
    )


def validate_product_codes(keys: DataFrame) -> DataFrame:
    """Validate each ``key`` as a ``product`` code. ``problem`` is null for valid keys."""
    return keys.selectExpr(
        "key",
        "key AS product",
        f"IF(length(key) > {MAX_SKU_LENGTH}, 'long_code', NULL) AS problem",
    )


def validate_ship_to_numbers(keys: DataFrame) -> DataFrame:
    """Parse each ``key`` as an ``st`` number. ``problem`` is null for valid keys."""
    parsed_df = keys.selectExpr(
        "key", "IF(key RLIKE '^[+-]?[0-9]+$', try_cast(key AS BIGINT), NULL) AS st"
    )
    return parsed_df.selectExpr(
        "*", "IF(st IS NULL, 'not_an_integer', NULL) AS problem"
    )
