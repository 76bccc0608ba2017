"""Retention rules for the store's working tables: discontinued SKUs, expired prices and old actions."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.pricing import is_expired
from pricebook.functions.sql import literal
from pricebook.operators.catalog import flagged_skus, select_products
from pricebook.operators.joins import flag_matching_keys, restrict_to_keys, union_all
from pricebook.operators.mutations import delete_by_keys, insert_if_absent
from pricebook.rules import DEFAULT_RULES, SKU, Rules
from pricebook.sources.schemas import FEEDS, PRICE_TABLES, PRODUCT_KEY

_DELETED_COUNT_COLUMNS = {
    "product": "product_rows",
    "list_price": "list_price_rows",
    "quote_price": "quote_rows",
    "dummy_quote_price": "dummy_quote_rows",
}


def archive_flagged_products(
    products: DataFrame, archive: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Move SKUs flagged as discontinued to the archive; return the remaining products and the archive.

    A product line with the same code as a discontinued SKU is also deleted, but is not archived.
    """
    discontinued = select_products(products, ["*"], product_type=SKU, discontinued=True)
    remaining = delete_by_keys(products, discontinued, ["product"], unique=True)
    return remaining, insert_if_absent(archive, discontinued, PRODUCT_KEY)


def purge_discontinued(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Drop the prices of discontinued SKUs."""
    return delete_by_keys(prices, flagged_skus(products), ["sku"], unique=True)


def purge_expired(prices: DataFrame, moment: datetime) -> DataFrame:
    """Drop the prices that expired before ``moment``. Rows with a null expiry are kept."""
    return prices.filter(f"NOT {is_expired(moment)}")


def find_obsolete_prices(
    prices: DataFrame, products: DataFrame, moment: datetime
) -> DataFrame:
    """Return the prices that have expired or belong to a discontinued SKU, marking the latter as ``flagged``."""
    return flag_matching_keys(
        prices, flagged_skus(products), ["sku"], "flagged"
    ).filter(f"flagged OR {is_expired(moment)}")


def is_old_action(moment: datetime, rules: Rules = DEFAULT_RULES) -> str:
    """Return a SQL predicate for actions older than the retention period. It is false for null dates."""
    cutoff = f"{literal(moment)} - make_ym_interval(0, {literal(rules.action_retention_months)})"
    return f"(updated_date IS NOT NULL AND updated_date < {cutoff})"


def union_price_tables(price_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the price tables with their ``table_name`` and ``row_id``, filling missing columns with null."""
    labelled_dfs = [
        df.selectExpr(f"{literal(name)} AS table_name", "*").withColumnRenamed(
            PRICE_TABLES[name], "row_id"
        )
        for name, df in price_tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def find_pending_deletions(
    price_tables: Mapping[str, DataFrame], products: DataFrame, moment: datetime
) -> DataFrame:
    """Return the prices that a cleanup at ``moment`` would delete, each with its ``reason``."""
    obsolete_prices = find_obsolete_prices(
        union_price_tables(price_tables), products, moment
    )
    return obsolete_prices.selectExpr(
        "*", "IF(flagged, 'discontinued', 'expired') AS reason"
    ).to(FEEDS["price_deletion"])


def summarize_archiving_impact(
    products: DataFrame, archive: DataFrame, price_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Report whether each discontinued SKU is newly archived and how many of its rows are deleted from each table."""
    sources = {"product": products.selectExpr("product AS sku"), **price_tables}
    sku_rows = union_all(
        table.selectExpr("sku", f"{literal(name)} AS source")
        for name, table in sources.items()
    )
    counts = (
        restrict_to_keys(sku_rows, flagged_skus(products), ["sku"], unique=True)
        .groupBy(F.expr("sku AS product"))
        .agg(
            *[
                F.expr(f"count_if(source = {literal(name)}) AS {column}")
                for name, column in _DELETED_COUNT_COLUMNS.items()
            ]
        )
    )
    discontinued = select_products(products, ["*"], product_type=SKU, discontinued=True)
    return (
        flag_matching_keys(discontinued, archive, PRODUCT_KEY, "was_archived")
        .join(counts, "product")
        .selectExpr(
            "product",
            "business_unit",
            "NOT was_archived AS newly_archived",
            *_DELETED_COUNT_COLUMNS.values(),
        )
    )
