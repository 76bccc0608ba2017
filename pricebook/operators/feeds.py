"""Build the incremental export feeds. ``since`` is the start time of the previous export and is inclusive."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame

from pricebook.functions.sql import literal
from pricebook.operators.joins import (
    skew_aware_join,
    flag_matching_keys,
    never_broadcast,
)
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.sources.schemas import FEEDS


def product_feed(
    products: DataFrame,
    list_prices: DataFrame,
    since: datetime,
    moment: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the distinct products and prices to export to downstream consumers.

    Includes changed products with all their prices (or a null price if discontinued), changed prices of
    products that are not discontinued and, on night runs, every price that takes effect tomorrow.
    """
    tomorrow = datetime.combine(moment.date() + timedelta(days=1), time())
    starts_tomorrow = (
        f"{literal(rules.is_night(moment))} AND effective_date >= {literal(tomorrow)}"
        f" AND effective_date < {literal(tomorrow + timedelta(days=1))}"
    )
    prices = list_prices.selectExpr(
        "sku AS product",
        "list_price",
        f"e1_updated_date >= {literal(since)} AS price_changed",
        f"{starts_tomorrow} AS starts_tomorrow",
    )
    priced = skew_aware_join(prices, never_broadcast(products), ["product"]).filter(
        f"starts_tomorrow OR (NOT discontinued AND (price_changed OR updated_date >= {literal(since)}))"
    )
    priced_codes = never_broadcast(prices.select("product").distinct())
    changed = flag_matching_keys(
        filter_updated_since(products, since), priced_codes, ["product"], "has_price"
    )
    unpriced = changed.filter("discontinued OR NOT has_price")
    return (
        priced.unionByName(unpriced, allowMissingColumns=True)
        .to(FEEDS["product"])
        .distinct()
    )


def action_feed(actions: DataFrame, since: datetime) -> DataFrame:
    """Return the product actions recorded since the last export, including duplicates."""
    return filter_updated_since(actions, since).to(FEEDS["product_action"])


def quote_feed(quotes: DataFrame, since: datetime) -> DataFrame:
    """Return the customer quotes updated since the last export, regardless of status or expiry."""
    return filter_updated_since(quotes, since).to(FEEDS["product_quote"])


def dummy_quote_feed(dummy_quotes: DataFrame, since: datetime) -> DataFrame:
    """Return the default quotes updated since the last export. They apply to all customers, so have no ship-to."""
    return filter_updated_since(dummy_quotes, since).to(FEEDS["product_dummy_quote"])


def research_group_feed(
    mappings: DataFrame, ship_tos: DataFrame, since: datetime
) -> DataFrame:
    """Return the mappings whose research group or ship-to changed. The mapping's own timestamp is ignored."""
    joined = skew_aware_join(
        mappings, ship_tos.selectExpr("st", "updated_date AS ship_to_updated"), ["st"]
    )
    changed = joined.filter(
        f"updated_date >= {literal(since)} OR ship_to_updated >= {literal(since)}"
    )
    return changed.to(FEEDS["research_group_st_mapping"])


def filter_updated_since(df: DataFrame, since: datetime) -> DataFrame:
    """Return the store rows last updated at or after ``since``."""
    return df.filter(f"updated_date >= {literal(since)}")
