"""Fast summary statistics on quote volume and distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.erp_values import (
    DISCOUNT_SCALE,
    decode_amount,
    decode_julian_date,
)
from pricebook.functions.sketches import approx_distinct_count
from pricebook.functions.sql import comma_separated, is_in
from pricebook.operators.groups import count_row_occurrences
from pricebook.operators.joins import fan_out_join
from pricebook.rules import DEFAULT_RULES, Rules

PERCENTILES = (50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / _ACCURACY.
_ACCURACY = 1000


def estimate_quote_coverage(quotes: DataFrame, sku_lines: DataFrame) -> DataFrame:
    """Count stored quotes per product line and estimate their distinct ship-tos and (ship-to, SKU) pairs.

    Quotes are pre-aggregated by pair so the join does not replicate every row of a hot SKU for each of its lines.
    """
    quotes_by_line = fan_out_join(
        count_row_occurrences(quotes.select("sku", "st")), sku_lines, ["sku"]
    ).groupBy("ppl")
    return quotes_by_line.agg(
        F.expr("sum(copies) AS row_count"),
        F.expr(f"{approx_distinct_count('st')} AS approx_ship_tos"),
        F.expr("count(*) AS approx_pairs"),
    )


def estimate_discount_quantiles(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate percentiles of positive discounts by quote type and effective year."""
    discounts = lines.filter(
        f"{is_in('quote_type', rules.quote_types)} AND raw_discount > 0"
    ).selectExpr(
        "quote_type",
        f"year({decode_julian_date('raw_effective')}) AS effective_year",
        "raw_discount",
    )
    probabilities = comma_separated(
        f"{percentile / 100}D" for percentile in PERCENTILES
    )
    return (
        discounts.filter("effective_year IS NOT NULL")
        .groupBy("quote_type", "effective_year")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(
                f"percentile_approx(raw_discount, array({probabilities}), {_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "* EXCEPT (found)",
            *[
                f"{decode_amount(f'found[{index}]', DISCOUNT_SCALE)} AS p{percentile}"
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def find_frequent_skus(lines: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Find SKUs that appear on at least ``1 / support_denominator`` of the lines with a non-null SKU.

    Map-side partial aggregation keeps the shuffle small enough to use exact counts.
    """
    counts = (
        lines.filter("sku IS NOT NULL")
        .groupBy("sku")
        .agg(F.expr("count(*) AS approx_lines"))
    )
    total = counts.selectExpr("sum(approx_lines)").scalar()
    return counts.withColumn("total_lines", total).filter(
        f"approx_lines * {support_denominator} >= total_lines"
    )
