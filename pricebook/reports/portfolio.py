"""Portfolio reports on stored customer quotes: overlaps, expirations, coverage and discounts."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.pricing import IS_ACTIVE_QUOTE, is_effective_at
from pricebook.functions.sql import literal
from pricebook.operators.catalog import select_products, tracked_skus
from pricebook.operators.joins import (
    skew_aware_join,
    flag_matching_keys,
    restrict_to_keys,
)
from pricebook.operators.sequences import cumulative_period_counts
from pricebook.operators.ship_tos import select_ship_tos
from pricebook.rules import ACTIVE_SHIP_TO, SKU
from pricebook.sources.schemas import QUOTE_HEADER_KEY

_HAS_VALID_PERIOD = "effective_date <= expiration_date"


def competing_quotes(quotes: DataFrame) -> DataFrame:
    """Return active rows whose periods overlap for the same ship-to, SKU and quantity, with their overlap counts."""
    offer_key = ["sku", "st", "min_order_quantity"]
    periods = quotes.filter(f"{IS_ACTIVE_QUOTE} AND {_HAS_VALID_PERIOD}")
    boundaries = periods.selectExpr(
        "quote_price_id",
        *offer_key,
        "stack(2, false, effective_date, true, expiration_date) AS (is_end, moment)",
    )
    return (
        skew_aware_join(
            boundaries,
            cumulative_period_counts(periods, offer_key).filter("periods > 1"),
            [*offer_key, "moment"],
        )
        .groupBy("quote_price_id", "st", "sku", "min_order_quantity")
        .agg(F.expr("sum(IF(is_end, started, -ended)) - 1 AS rival_count"))
        .filter("rival_count > 0")
    )


def expiring_quotes(quotes: DataFrame, moment: datetime, days: int = 30) -> DataFrame:
    """Count terms expiring within ``days`` days and SKUs left without coverage, per quote and ship-to."""
    cutoff = literal(datetime.combine(moment.date() + timedelta(days=days + 1), time()))
    item_key = ["sku", "st"]
    active = quotes.filter(
        f"{IS_ACTIVE_QUOTE} AND {_HAS_VALID_PERIOD} AND expiration_date >= {literal(moment)}"
    )
    expiring = active.filter(
        f"{is_effective_at(moment)} AND expiration_date < {cutoff}"
    ).selectExpr(
        *QUOTE_HEADER_KEY,
        *item_key,
        "expiration_date",
        "expiration_date + INTERVAL 1 SECOND AS moment",
    )
    period_counts = cumulative_period_counts(
        restrict_to_keys(active, expiring, item_key), item_key, moments=expiring
    )
    per_sku = (
        skew_aware_join(expiring, period_counts, [*item_key, "moment"])
        .groupBy(*QUOTE_HEADER_KEY, *item_key)
        .agg(
            F.expr("min(expiration_date) AS first_expiry"),
            F.expr("count(*) AS expiring_rows"),
            F.expr("bool_or(started = ended) AS uncovered"),
        )
    )
    return per_sku.groupBy("quote_type", "quote_number", "st").agg(
        F.expr("min(first_expiry) AS first_expiry"),
        F.expr("sum(expiring_rows) AS expiring_rows"),
        F.expr("count(*) AS expiring_skus"),
        F.expr("count_if(uncovered) AS uncovered_skus"),
    )


def count_daily_effective_quotes(
    quotes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count active rows effective at noon and their distinct ship-tos, per day and quote type.

    To avoid exploding periods into daily rows, each row emits +1 on its first day and -1 on the day after
    its last. A ship-to is counted while its own running total is positive.
    """
    start = literal(first_day)
    stop = literal(last_day + timedelta(days=1))
    first_effective_day = (
        "CAST(effective_date + INTERVAL '11:59:59.999999' HOUR TO SECOND AS DATE)"
    )
    first_expired_day = "CAST(expiration_date + INTERVAL 12 HOURS AS DATE)"
    active = quotes.filter(IS_ACTIVE_QUOTE)
    periods = active.filter(_HAS_VALID_PERIOD).selectExpr(
        "quote_type",
        "st",
        f"greatest({first_effective_day}, {start}) AS enters",
        f"least({first_expired_day}, {stop}) AS leaves",
    )
    ship_to_deltas = (
        periods.filter("enters < leaves")
        .selectExpr(
            "quote_type",
            "st",
            "stack(2, enters, 1, leaves, -1) AS (calendar_day, change)",
        )
        .groupBy("quote_type", "st", "calendar_day")
        .agg(F.expr("sum(change) AS change"))
        .selectExpr(
            "*",
            "sum(change) OVER (PARTITION BY st, quote_type ORDER BY calendar_day) AS held",
        )
        .selectExpr(
            "quote_type",
            "calendar_day",
            "change",
            "int(held > 0) - int(held - change > 0) AS joined",
        )
    )
    date_spine = (
        active.select("quote_type")
        .distinct()
        .selectExpr(
            "quote_type",
            f"explode(sequence({start}, {literal(last_day)})) AS calendar_day",
            "0L AS change",
            "0 AS joined",
        )
    )
    quote_type_window = "OVER (PARTITION BY quote_type ORDER BY calendar_day)"
    return (
        ship_to_deltas.filter(f"calendar_day < {stop}")
        .unionByName(date_spine)
        .groupBy("calendar_day", "quote_type")
        .agg(F.expr("sum(change) AS change"), F.expr("sum(joined) AS joined"))
        .selectExpr(
            "calendar_day",
            "quote_type",
            f"sum(change) {quote_type_window} AS row_count",
            f"sum(joined) {quote_type_window} AS ship_to_count",
        )
    )


def compute_ship_to_coverage(
    ship_tos: DataFrame,
    quotes: DataFrame,
    products: DataFrame,
    sellable: DataFrame,
    moment: datetime,
) -> DataFrame:
    """Compute the effective quote count and coverage of the tracked catalogue for each active ship-to."""
    effective_quotes = quotes.filter(f"{IS_ACTIVE_QUOTE} AND {is_effective_at(moment)}")
    tracked = tracked_skus(products)
    quoted_skus = flag_matching_keys(
        effective_quotes.select("sku", "st").distinct(), tracked, ["sku"], "tracked"
    )
    sku_counts = (
        flag_matching_keys(quoted_skus, sellable, ["sku"], "sold")
        .groupBy("st")
        .agg(
            F.expr("count(*) AS quoted_skus"),
            F.expr("count_if(tracked) AS tracked_skus"),
            F.expr("count_if(NOT sold) AS unsellable_skus"),
        )
    )
    quote_counts = effective_quotes.groupBy("st").agg(
        F.expr("count(DISTINCT quote_number, quote_type) AS quote_count")
    )
    count_columns = ("quote_count", "quoted_skus", "tracked_skus", "unsellable_skus")
    counts = (
        select_ship_tos(ship_tos, ACTIVE_SHIP_TO)
        .join(quote_counts.join(sku_counts, "st"), "st", "left")
        .selectExpr(
            "st", *[f"coalesce({column}, 0) AS {column}" for column in count_columns]
        )
    )
    return counts.withColumn(
        "coverage",
        F.try_divide("tracked_skus", tracked.selectExpr("count(*)").scalar()),
    )


def discount_rollup(quotes: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate discounts by business unit and quote type (``total_level`` 0), each alone (1, 2) and overall (3)."""
    business_units = select_products(
        products, ["product AS sku", "business_unit"], product_type=SKU
    )
    per_ship_to = (
        skew_aware_join(quotes, business_units, ["sku"], "left")
        .groupBy(
            F.expr("coalesce(business_unit, '(none)') AS business_unit"),
            "quote_type",
            "st",
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(ppl) AS line_rows"),
            F.expr("count(discount) AS discounts"),
            F.expr("sum(discount) AS discount_sum"),
            F.expr("max(discount) AS max_discount"),
        )
    )
    totals = per_ship_to.cube("business_unit", "quote_type").agg(
        F.expr("int(grouping_id()) AS total_level"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(line_rows) AS line_rows"),
        F.expr("count(DISTINCT st) AS ship_to_count"),
        F.expr(
            "try_divide(double(sum(discount_sum)), sum(discounts)) AS mean_discount"
        ),
        F.expr("max(max_discount) AS max_discount"),
    )
    return totals.selectExpr(
        "total_level",
        "coalesce(business_unit, '(all)') AS business_unit",
        "coalesce(quote_type, '(all)') AS quote_type",
        "* EXCEPT (total_level, business_unit, quote_type)",
    )
