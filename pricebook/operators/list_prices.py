"""Select the ERP list prices to load into the store."""

from datetime import date

from pyspark.sql import DataFrame

from pricebook.functions.erp_values import encode_julian_date
from pricebook.functions.ranking import highest, lowest
from pricebook.functions.sql import equals
from pricebook.operators.groups import top_row_per_group
from pricebook.operators.joins import restrict_to_keys
from pricebook.operators.normalize import normalize_erp_amounts, normalize_erp_dates
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.sources.schemas import LIST_PRICE_KEY, LIST_PRICES

# Tie-breakers for prices with the same effective date.
PRICE_RANKING = (highest("raw_update_day"), lowest("raw_price"))


def is_current_list_price(today: date, rules: Rules = DEFAULT_RULES) -> str:
    """Build a SQL predicate for unexpired list prices last updated on or before ``today``."""
    julian_date = encode_julian_date(today)
    return f"{equals('price_group', rules.list_price_group)} AND raw_update_day <= {julian_date} AND raw_expiry >= {julian_date}"


def get_current_list_prices(
    prices: DataFrame, skus: DataFrame, today: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the decoded, unexpired list prices for ``skus`` that were last updated on or before ``today``.

    Future-dated prices are included so that they can be published before they take effect.
    """
    current_prices = prices.filter(is_current_list_price(today, rules))
    return normalize_erp_amounts(
        normalize_erp_dates(
            restrict_to_keys(current_prices, skus, ["sku"], unique=True)
        )
    )


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep the most recently updated decoded price per SKU and period, breaking ties by lowest price."""
    candidates = prices.selectExpr(*LIST_PRICES.names, "raw_update_day", "raw_price")
    return top_row_per_group(candidates, LIST_PRICE_KEY, PRICE_RANKING).selectExpr(
        *LIST_PRICES.names
    )
