"""Streaming sync of list prices from ERP price records."""

from datetime import date

from pyspark.sql import DataFrame

from pricebook.functions.sql import all_not_null
from pricebook.operators.catalog import tracked_skus
from pricebook.operators.list_prices import get_current_list_prices, deduplicate_prices
from pricebook.operators.normalize import normalize_erp_codes
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.sources.schemas import LIST_PRICE_KEY
from pricebook.streaming.running import Stream, append_rows, maintain_aggregate


def stream_list_price_sync(
    raw_prices: DataFrame,
    products: DataFrame,
    today: date,
    stream_dir: str,
    trigger_interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> Stream:
    """Maintain one price per tracked SKU and period, matching a batch sync run on ``today``.

    A late-arriving row never overwrites one that was entered after it. Rows without a price or a
    valid period are appended to a table under ``<stream_dir>/rejected``.
    """
    prices = get_current_list_prices(
        normalize_erp_codes(raw_prices, "base_price"),
        tracked_skus(products),
        today,
        rules,
    )
    is_valid = all_not_null(["list_price", "effective_date", "expiration_date"])
    target = maintain_aggregate(
        deduplicate_prices(prices.filter(is_valid)),
        LIST_PRICE_KEY,
        stream_dir,
        trigger_interval,
    )
    rejected = append_rows(
        prices.filter(f"NOT {is_valid}"), f"{stream_dir}/rejected", trigger_interval
    )
    return Stream([*target.queries, *rejected.queries], target.read)
