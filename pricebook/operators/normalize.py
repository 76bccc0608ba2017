"""Normalize raw ERP tables: rename columns, trim codes, and decode dates and amounts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType

from pricebook.functions.erp_values import (
    DISCOUNT_SCALE,
    LAST_SECOND_OF_DAY,
    PRICE_SCALE,
    decode_amount,
    decode_time,
    decode_timestamp,
    decode_quantity,
)
from pricebook.sources.schemas import ERP_COLUMNS

_ITEM_CODES = ("sku", "ppl")


def normalize_erp_codes(
    raw_df: DataFrame, table_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename an ERP table's columns, trim its strings and convert blank SKUs and product lines to null.

    ``keep`` lists additional expressions over the raw columns to include in the output.
    """
    select_exprs = []
    for column, data_type, alias in ERP_COLUMNS[table_name]:
        expr = f"trim({column})" if isinstance(data_type, StringType) else column
        select_exprs.append(
            f"IF({expr} != '', {expr}, NULL) AS {alias}"
            if alias in _ITEM_CODES
            else f"{expr} AS {alias}"
        )
    return raw_df.selectExpr(*select_exprs, *keep)


def with_erp_names(df: DataFrame, table_name: str) -> DataFrame:
    """Rename the undecoded ``raw_*`` columns back to their ERP names."""
    erp_names = {
        alias: column
        for column, _, alias in ERP_COLUMNS[table_name]
        if alias.startswith("raw_")
    }
    return df.withColumnsRenamed(erp_names)


def normalize_erp_dates(df: DataFrame) -> DataFrame:
    """Add a timestamp column for each raw date. Validity periods start at midnight and end at 23:59:59."""
    update_second = (
        decode_time("raw_update_clock") if "raw_update_clock" in df.columns else "0"
    )
    return _add_decoded_columns(
        df,
        {
            "raw_effective": f"{decode_timestamp('raw_effective')} AS effective_date",
            "raw_expiry": f"{decode_timestamp('raw_expiry', LAST_SECOND_OF_DAY)} AS expiration_date",
            "raw_update_day": f"{decode_timestamp('raw_update_day', update_second)} AS e1_updated_date",
        },
    )


def normalize_erp_amounts(df: DataFrame) -> DataFrame:
    """Add a column with the exact decoded value of each raw price, discount and quantity."""
    return _add_decoded_columns(
        df,
        {
            "raw_price": f"{decode_amount('raw_price', PRICE_SCALE)} AS list_price",
            "raw_quantity": f"{decode_quantity('raw_quantity')} AS min_order_quantity",
            "raw_discount": f"{decode_amount('raw_discount', DISCOUNT_SCALE)} AS discount",
            "raw_fixed_price": f"{decode_amount('raw_fixed_price', PRICE_SCALE)} AS fixed_price",
        },
    )


def null_sentinels(
    df: DataFrame, columns: Sequence[str] = ("discount", "fixed_price")
) -> DataFrame:
    """Replace missing-value sentinels with null: zero, and NaN in floating-point columns."""
    select_exprs = []
    for field in df.schema:
        name = field.name
        is_sentinel = f"{name} = 0"
        if isinstance(field.dataType, (FloatType, DoubleType)):
            is_sentinel += f" OR isnan({name})"
        select_exprs.append(
            f"IF({is_sentinel}, NULL, {name}) AS {name}" if name in columns else name
        )
    return df.selectExpr(*select_exprs)


def _add_decoded_columns(df: DataFrame, decode_exprs: Mapping[str, str]) -> DataFrame:
    existing_columns = df.columns
    return df.selectExpr(
        "*",
        *[
            expr
            for raw_column, expr in decode_exprs.items()
            if raw_column in existing_columns
        ],
    )
