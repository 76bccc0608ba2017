"""List price history derived from the ERP's overlapping price periods.

Rows are reduced to one per SKU and day before any window function runs. This bounds each window
partition by the number of calendar days, regardless of how many price rows a SKU has.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.erp_values import (
    PRICE_SCALE,
    decode_amount,
    decode_julian_date,
)
from pricebook.functions.ranking import highest
from pricebook.functions.sql import equals, literal
from pricebook.operators.groups import top_row_per_group
from pricebook.operators.joins import skew_aware_join
from pricebook.operators.list_prices import PRICE_RANKING
from pricebook.rules import DEFAULT_RULES, Rules

_SKU_DAY_WINDOW = "OVER (PARTITION BY sku ORDER BY day)"

_PRECEDENCE = (highest("starts"), *PRICE_RANKING)
_PRECEDENCE_COLUMNS = [criterion.column for criterion in _PRECEDENCE]
_BLOCK_KEY = ["sku", "level", "block"]
# The ERP's calendar has fewer than 2 ** 19 days.
_LEVELS = "explode(sequence(0, 18)) AS level"


def compute_price_change_points(
    prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ``day`` on which a SKU's price may change, with the ``raw_price`` effective from then, or null.

    A day's price comes from the most recently started period that covers it. If any periods start on that day,
    one of them applies. Days on which periods only end use a segment tree lookup: periods are split into aligned
    blocks of 1, 2, 4, ... days, the top-ranked period is kept per block, and each day is joined to its enclosing
    block at every level. The cost therefore scales with the number of periods, regardless of overlap.
    """
    periods = (
        _get_list_price_periods(prices, rules)
        .filter("starts < stops")
        .withColumns({column: F.unix_date(column) for column in ("starts", "stops")})
    )
    boundaries = periods.selectExpr(
        "sku", "stack(2, starts, true, stops, false) AS (day, is_start)"
    )
    end_only_days = (
        boundaries.groupBy("sku", "day")
        .agg(F.expr("bool_or(is_start) AS is_start"))
        .filter("NOT is_start")
    )
    block_lookups = end_only_days.selectExpr("sku", "day", _LEVELS).selectExpr(
        "*", "shiftright(day, level) AS block"
    )
    top_per_block = top_row_per_group(
        _split_into_aligned_blocks(periods), _BLOCK_KEY, _PRECEDENCE
    )
    fallbacks = block_lookups.join(top_per_block, _BLOCK_KEY, "left").filter(
        "level = 0 OR starts IS NOT NULL"
    )
    candidates = periods.selectExpr("sku", "starts AS day", *_PRECEDENCE_COLUMNS).union(
        fallbacks.select("sku", "day", *_PRECEDENCE_COLUMNS)
    )
    change_points = top_row_per_group(candidates, ["sku", "day"], _PRECEDENCE)
    return change_points.selectExpr(
        "sku", "date_from_unix_date(day) AS day", "raw_price"
    )


def build_price_timeline(prices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge each SKU's consecutive days with the same price into date ranges. Gaps become ranges with a null price."""
    change_points = compute_price_change_points(prices, rules).selectExpr(
        "*", f"lag(raw_price) {_SKU_DAY_WINDOW} AS previous"
    )
    date_ranges = change_points.filter("NOT raw_price <=> previous").selectExpr(
        "sku",
        "day AS valid_from",
        f"date_sub(lead(day) {_SKU_DAY_WINDOW}, 1) AS valid_to",
        f"{decode_amount('raw_price', PRICE_SCALE)} AS list_price",
    )
    return date_ranges.filter("valid_to IS NOT NULL")


def find_price_changes(prices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return list prices that differ from the SKU's previous price, ignoring expiration dates."""
    deduplicated = top_row_per_group(
        _get_list_price_periods(prices, rules).drop("stops"),
        ["sku", "starts"],
        PRICE_RANKING,
    )
    with_previous = deduplicated.withColumnRenamed("starts", "day").selectExpr(
        "*",
        f"lag(raw_price) {_SKU_DAY_WINDOW} AS previous",
        f"lag(day) {_SKU_DAY_WINDOW} AS previous_day",
    )
    return with_previous.filter("raw_price != previous").selectExpr(
        "sku",
        "day AS effective_date",
        f"{decode_amount('previous', PRICE_SCALE)} AS old_price",
        f"{decode_amount('raw_price', PRICE_SCALE)} AS new_price",
        "datediff(day, previous_day) AS days_since_previous",
        "IF(previous > 0, raw_price / previous, NULL) AS price_ratio",
    )


def join_prices_as_of_action(
    actions: DataFrame, prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """As-of join each action to the list price effective on its date, or null if there is none.

    The distinct action dates are unioned with the price change points and forward-filled. Actions are then
    equi-joined on SKU and day, which avoids comparing each action with the SKU's full history.
    """
    dated_actions = actions.selectExpr(
        "sku", "action", "updated_date", "CAST(updated_date AS DATE) AS day"
    )
    lookup_keys = (
        dated_actions.filter("day IS NOT NULL").select("sku", "day").distinct()
    )
    change_points = compute_price_change_points(prices, rules).selectExpr(
        "sku", "day", "struct(raw_price) AS step"
    )
    forward_filled = change_points.unionByName(
        lookup_keys, allowMissingColumns=True
    ).selectExpr(
        "*",
        "last(step, true) OVER (PARTITION BY sku ORDER BY day, step IS NULL ROWS UNBOUNDED PRECEDING) AS latest",
    )
    as_of_prices = forward_filled.filter("step IS NULL").selectExpr(
        "sku", "day", f"{decode_amount('latest.raw_price', PRICE_SCALE)} AS list_price"
    )
    return skew_aware_join(dated_actions, as_of_prices, ["sku", "day"], "left").drop(
        "day"
    )


def compute_line_price_index(
    prices: DataFrame,
    members: DataFrame,
    base_day: date,
    months: int = 12,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each product line's monthly price index after ``base_day``, on which the index is 100.

    The index is the geometric mean of price ratios over the line's SKUs with a positive price on both dates.
    """
    sample_days = f"transform(sequence(0, {months}), month -> add_months({literal(base_day)}, month))"
    covered_days = f"filter({sample_days}, first -> day <= first AND first < until)"
    monthly_prices = (
        compute_price_change_points(prices, rules)
        .selectExpr("*", f"lead(day) {_SKU_DAY_WINDOW} AS until")
        .filter("raw_price > 0")
        .selectExpr("sku", "raw_price", f"explode({covered_days}) AS month_start")
    )
    base_price = f"max(IF(month_start = {literal(base_day)}, raw_price, NULL)) OVER (PARTITION BY sku)"
    ratios = monthly_prices.selectExpr(
        "sku", "month_start", f"raw_price / {base_price} AS ratio"
    )
    valid_ratios = ratios.filter(
        f"ratio IS NOT NULL AND month_start > {literal(base_day)}"
    )
    return (
        valid_ratios.join(members, "sku")
        .groupBy("ppl", "month_start")
        .agg(
            F.expr("count(*) AS sku_count"),
            F.expr("100 * exp(avg(ln(ratio))) AS price_index"),
        )
    )


def _get_list_price_periods(prices: DataFrame, rules: Rules) -> DataFrame:
    """Return list price periods as date ranges from ``starts`` (inclusive) to ``stops`` (exclusive)."""
    periods = prices.filter(equals("price_group", rules.list_price_group)).selectExpr(
        "sku",
        f"{decode_julian_date('raw_effective')} AS starts",
        f"date_add({decode_julian_date('raw_expiry')}, 1) AS stops",
        "raw_update_day",
        "raw_price",
    )
    return periods.filter(
        "sku IS NOT NULL AND starts IS NOT NULL AND raw_price IS NOT NULL"
    )


def _split_into_aligned_blocks(periods: DataFrame) -> DataFrame:
    """Split each period into the fewest blocks of 2 ** ``level`` days, each starting at a multiple of its size."""
    block_ranges = periods.selectExpr("*", _LEVELS).selectExpr(
        "*",
        "-shiftright(-starts, level) AS first_block",
        "shiftright(stops, level) - 1 AS last_block",
    )
    # Skip a block if its sibling is also inside the period, because a higher level covers both.
    unpaired_blocks = "IF(first_block & 1 = 1, first_block, NULL), IF(last_block & 1 = 0, last_block, NULL)"
    blocks = block_ranges.filter("first_block <= last_block").selectExpr(
        "*", f"stack(2, {unpaired_blocks}) AS block"
    )
    return blocks.filter("block IS NOT NULL").select(*_BLOCK_KEY, *_PRECEDENCE_COLUMNS)
