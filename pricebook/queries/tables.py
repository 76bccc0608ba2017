"""Queries that apply each generic table operator to a full input table."""

from pyspark.sql import DataFrame, SparkSession

from pricebook.functions.ranking import highest
from pricebook.functions.sql import equals
from pricebook.operators import (
    catalog,
    groups,
    joins,
    list_prices,
    mutations,
    normalize,
    retention,
)
from pricebook.queries.delivery import QueryContext
from pricebook.rules import ACTIVE_SHIP_TO
from pricebook.runtime import new_scratch_path
from pricebook.sources import csv_feed
from pricebook.sources.schemas import LIST_PRICE_KEY


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ERP prices with their declared schema."""
    return QueryContext(spark, data_dir).file("base_price")


def write_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all live and archived products in the feed CSV dialect and read them back."""
    products = QueryContext(spark, data_dir).file("product")
    output_dir = new_scratch_path(spark)
    csv_feed.write_csv_feed(products, output_dir)
    return csv_feed.read_csv_feed(spark, output_dir, products.schema)


def normalize_erp_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch rows with readable column names and padding trimmed."""
    return normalize.normalize_erp_codes(
        QueryContext(spark, data_dir).file("item_branch"), "item_branch"
    )


def normalize_erp_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote line's raw date and time fields with their decoded timestamps."""
    date_columns = ["raw_effective", "raw_expiry", "raw_update_day", "raw_update_clock"]
    return normalize.normalize_erp_dates(
        _select_quote_lines(spark, data_dir, date_columns)
    )


def normalize_erp_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote line's raw quantity, discount and fixed price with their exact decoded values."""
    amount_columns = ["raw_quantity", "raw_discount", "raw_fixed_price"]
    return normalize.normalize_erp_amounts(
        _select_quote_lines(spark, data_dir, amount_columns)
    )


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote line's amounts with sentinel zeros replaced by null."""
    return normalize.null_sentinels(normalize_erp_amounts(spark, data_dir))


def filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the branch rows to tracked SKUs."""
    ctx = QueryContext(spark, data_dir)
    return joins.restrict_to_keys(
        ctx.erp.branches, catalog.tracked_skus(ctx.table("product")), ["sku"]
    )


def drop_non_unique_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw quote lines that have no exact duplicate."""
    return groups.drop_repeated_rows(QueryContext(spark, data_dir).file("quote_line"))


def keep_group_extreme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices with the latest effective date per SKU and price group, including ties."""
    prices = QueryContext(spark, data_dir).erp.prices
    return groups.filter_to_group_extreme(
        prices, ["sku", "price_group"], highest("raw_effective")
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list prices that a sync's upsert would produce, without writing them."""
    ctx = QueryContext(spark, data_dir)
    tracked_skus = catalog.tracked_skus(ctx.table("product"))
    prices = list_prices.get_current_list_prices(
        ctx.erp.prices, tracked_skus, ctx.today, ctx.rules
    )
    deduplicated_prices = list_prices.deduplicate_prices(
        prices.filter("raw_price IS NOT NULL")
    )
    changes = mutations.stamp(deduplicated_prices, ctx.time, ctx.rules)
    return mutations.upsert(
        ctx.table("list_price").drop("list_price_id"), changes, LIST_PRICE_KEY
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ship-to table with any missing active ERP accounts inserted."""
    ctx = QueryContext(spark, data_dir)
    active_accounts = ctx.erp.addresses.filter(
        f"st IS NOT NULL AND {equals('status', ACTIVE_SHIP_TO)}"
    ).drop("parent")
    stamped_accounts = mutations.stamp(active_accounts, ctx.time, ctx.rules)
    return mutations.insert_if_absent(ctx.table("ship_to"), stamped_accounts, ["st"])


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored quotes, excluding those for flagged SKUs."""
    ctx = QueryContext(spark, data_dir)
    flagged_skus = catalog.flagged_skus(ctx.table("product"))
    return mutations.delete_by_keys(ctx.table("quote_price"), flagged_skus, ["sku"])


def purge_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored quotes, excluding expired ones."""
    ctx = QueryContext(spark, data_dir)
    return retention.purge_expired(ctx.table("quote_price"), ctx.time)


def _select_quote_lines(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    return QueryContext(spark, data_dir).erp.lines.selectExpr(
        "quote_type", "quote_number", *columns
    )
