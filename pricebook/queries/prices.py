"""Reports on list prices and stored quotes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators.catalog import sellable_skus, sku_line_map
from pricebook.queries.delivery import QueryContext
from pricebook.reports import customer_prices, estimates, portfolio, price_history


def list_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a non-overlapping price history for each SKU, including gaps."""
    ctx = QueryContext(spark, data_dir)
    return price_history.build_price_timeline(ctx.erp.prices, ctx.rules)


def list_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list price change with its size and the days since the previous price."""
    ctx = QueryContext(spark, data_dir)
    return price_history.find_price_changes(ctx.erp.prices, ctx.rules)


def line_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index per product line, relative to the start of the run's month a year earlier."""
    ctx = QueryContext(spark, data_dir)
    base_date = date(ctx.today.year - 1, ctx.today.month, 1)
    sku_lines = sku_line_map(ctx.erp.branches, ctx.rules)
    return price_history.compute_line_price_index(
        ctx.erp.prices, sku_lines, base_date, rules=ctx.rules
    )


def price_at_action_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every product action, backed up or not, to the list price as of its date."""
    ctx = QueryContext(spark, data_dir)
    return price_history.join_prices_as_of_action(
        ctx.file("product_action"), ctx.erp.prices, ctx.rules
    )


def quotes_above_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negotiated fixed prices that exceed the current list price."""
    ctx = QueryContext(spark, data_dir)
    return customer_prices.find_quotes_above_list_price(
        ctx.file("quote_price"), ctx.table("list_price"), ctx.time
    )


def best_customer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net price per ship-to and quoted SKU for order quantities of 1, 10 and 100."""
    ctx = QueryContext(spark, data_dir)
    tables = map(ctx.table, ("quote_price", "dummy_quote_price", "list_price"))
    return customer_prices.find_best_prices(*tables, ctx.time)


def quantity_break_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert minimum quantities to ranges, flagging breaks where a larger order gets worse terms."""
    return customer_prices.build_quantity_breaks(
        QueryContext(spark, data_dir).file("quote_price")
    )


def competing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored terms with overlapping validity periods for the same ship-to, SKU and quantity."""
    return portfolio.competing_quotes(
        QueryContext(spark, data_dir).table("quote_price")
    )


def expiring_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that expire within 30 days and count their SKUs that have no follow-up quote."""
    ctx = QueryContext(spark, data_dir)
    return portfolio.expiring_quotes(ctx.table("quote_price"), ctx.time)


def daily_quotes_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the effective terms and their distinct ship-tos for each day of the run's year."""
    ctx = QueryContext(spark, data_dir)
    year = ctx.today.year
    return portfolio.count_daily_effective_quotes(
        ctx.table("quote_price"), date(year, 1, 1), date(year, 12, 31)
    )


def ship_to_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the catalog each active ship-to's quotes cover, and how much of that is no longer sold."""
    ctx = QueryContext(spark, data_dir)
    tables = map(ctx.table, ("ship_to", "quote_price", "product"))
    return portfolio.compute_ship_to_coverage(
        *tables, sellable_skus(ctx.erp.branches, ctx.rules), ctx.time
    )


def discount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored discounts by business unit and quote type, with all subtotals."""
    ctx = QueryContext(spark, data_dir)
    return portfolio.discount_rollup(ctx.table("quote_price"), ctx.table("product"))


def approx_quote_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ship-tos and (ship-to, SKU) pairs with quotes in each product line."""
    ctx = QueryContext(spark, data_dir)
    return estimates.estimate_quote_coverage(
        ctx.table("quote_price"), sku_line_map(ctx.erp.branches, ctx.rules)
    )


def approx_discount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of negotiated discounts by quote type and year."""
    ctx = QueryContext(spark, data_dir)
    return estimates.estimate_discount_quantiles(ctx.erp.lines, ctx.rules)


def frequent_quoted_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that appear on at least 1 in 500 SKU-level quote lines."""
    return estimates.find_frequent_skus(QueryContext(spark, data_dir).erp.lines)
