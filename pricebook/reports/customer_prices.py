"""Net customer prices derived from the stored quotes, default quotes and list prices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.pricing import IS_ACTIVE_QUOTE, apply_discount, is_effective_at
from pricebook.functions.sql import comma_separated, literal
from pricebook.operators.joins import skew_aware_join
from pricebook.operators.sequences import with_lag_and_lead
from pricebook.sources.schemas import QUOTE_HEADER_KEY


def get_list_prices_as_of(list_prices: DataFrame, moment: datetime) -> DataFrame:
    """Return each SKU's ``list_price`` as of ``moment``, preferring the latest effective date, then the highest ID."""
    prices_by_sku = list_prices.filter(is_effective_at(moment)).groupBy("sku")
    return prices_by_sku.agg(
        F.expr(
            "max_by(list_price, struct(effective_date, list_price_id)) AS list_price"
        )
    )


def find_quotes_above_list_price(
    quotes: DataFrame, list_prices: DataFrame, moment: datetime
) -> DataFrame:
    """Find active quotes effective at ``moment`` whose fixed price exceeds the list price, with the excess amount."""
    fixed_prices = quotes.filter(
        f"{IS_ACTIVE_QUOTE} AND {is_effective_at(moment)}"
    ).selectExpr("quote_price_id", "st", "sku", "fixed_price")
    above_list = skew_aware_join(
        fixed_prices, get_list_prices_as_of(list_prices, moment), ["sku"]
    ).filter("fixed_price > list_price")
    return above_list.selectExpr(
        "*", "CAST(fixed_price - list_price AS DECIMAL(38, 4)) AS excess"
    )


def find_best_prices(
    quotes: DataFrame,
    dummy_quotes: DataFrame,
    list_prices: DataFrame,
    moment: datetime,
    quantities: Sequence[int] = (1, 10, 100),
) -> DataFrame:
    """Return the lowest price and its source for each ship-to, quoted SKU and order quantity.

    The ship-to's own quotes take precedence, followed by the default quotes, then the list price.
    """
    current_prices = get_list_prices_as_of(list_prices, moment)
    net_price_expr = f"coalesce(CAST(fixed_price AS DECIMAL(38, 4)), {apply_discount('list_price', 'discount')})"
    min_price_exprs = comma_separated(
        f"min(struct(net_price, quote_price_id)) FILTER (WHERE net_price >= 0 AND min_order_quantity <= {quantity})"
        for quantity in map(literal, quantities)
    )

    def get_lowest_prices(
        df: DataFrame, key_columns: Sequence[str], output_column: str
    ) -> DataFrame:
        priced_quotes = skew_aware_join(df, current_prices, ["sku"], "left").selectExpr(
            "*",
            f"IF({IS_ACTIVE_QUOTE} AND {is_effective_at(moment)}, {net_price_expr}, NULL) AS net_price",
        )
        return priced_quotes.groupBy(*key_columns).agg(
            F.expr(f"array({min_price_exprs}) AS {output_column}")
        )

    customer_prices = get_lowest_prices(quotes, ["sku", "st", "list_price"], "own")
    candidate_prices = skew_aware_join(
        customer_prices,
        get_lowest_prices(dummy_quotes, ["sku"], "common"),
        ["sku"],
        "left",
    )
    prices_by_quantity = candidate_prices.selectExpr(
        "*",
        f"posexplode(array({comma_separated(map(literal, quantities))})) AS (size, quantity)",
    )
    return prices_by_quantity.selectExpr(
        "st",
        "sku",
        "quantity",
        "list_price",
        "coalesce(own[size].net_price, common[size].net_price, list_price) AS net_price",
        """CASE
            WHEN own[size] IS NOT NULL THEN 'quote'
            WHEN common[size] IS NOT NULL THEN 'default'
            WHEN list_price IS NOT NULL THEN 'list'
            ELSE 'none'
        END AS price_source""",
        "coalesce(own[size], common[size]).quote_price_id AS quote_price_id",
    )


def build_quantity_breaks(quotes: DataFrame) -> DataFrame:
    """Return the quantity range of each break, flagging those with worse terms than the previous break.

    ``quotes`` combines both quote tables, distinguished by ``is_dummy``. Terms with a single break are excluded.
    """
    partition_columns = ["sku", "st", *QUOTE_HEADER_KEY, "is_dummy"]
    term_columns = ["min_order_quantity", "discount", "fixed_price"]
    breaks = with_lag_and_lead(
        quotes.selectExpr("quote_price_id", *partition_columns, *term_columns),
        partition_columns,
        "min_order_quantity",
        term_columns,
    )
    return breaks.filter("before IS NOT NULL OR after IS NOT NULL").selectExpr(
        "quote_price_id",
        "int(position) AS rung",
        "min_order_quantity AS from_quantity",
        "after.min_order_quantity - 1 AS to_quantity",
        "(discount < before.discount OR fixed_price > before.fixed_price) IS TRUE AS inverted",
    )
