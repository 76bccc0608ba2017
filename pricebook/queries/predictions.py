"""Queries that train and apply the ML models on one input dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricebook.models import discontinuation, discounts, recommendations, segments
from pricebook.operators.catalog import sku_line_map
from pricebook.queries.delivery import QueryContext
from pricebook.sources.tables import read_table


def predict_quote_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted discounts for the current quarter, training on earlier quotes."""
    ctx = QueryContext(spark, data_dir)
    quarter_start = datetime(ctx.today.year, (ctx.today.month - 1) // 3 * 3 + 1, 1)
    sku_lines = sku_line_map(ctx.erp.branches, ctx.rules)
    return discounts.predict_discounts(
        ctx.table("quote_price"), sku_lines, quarter_start
    )


def predict_discontinuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each SKU by how closely its history resembles that of discontinued SKUs."""
    ctx = QueryContext(spark, data_dir)
    actions = ctx.file("product_action")
    return discontinuation.predict_discontinuation(
        ctx.erp, actions, ctx.today, rules=ctx.rules
    )


def segment_ship_tos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the quoted ship-tos into five segments by the volume and characteristics of their terms."""
    ctx = QueryContext(spark, data_dir)
    return segments.segment_ship_tos(ctx.table("quote_price"), rules=ctx.rules)


def recommend_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five product lines to quote to each active ship-to."""
    ctx = QueryContext(spark, data_dir)
    sku_lines = sku_line_map(ctx.erp.branches, ctx.rules)
    quoted_product_lines = recommendations.get_quoted_product_lines(
        ctx.table("quote_price"), sku_lines
    )
    return recommendations.recommend_product_lines(
        quoted_product_lines, sku_lines, ctx.table("ship_to")
    )


def recommend_lines_from_sales_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five product lines for each active ship-to, based on the sales log of negotiated terms."""
    ctx = QueryContext(spark, data_dir)
    sku_lines = sku_line_map(ctx.erp.branches, ctx.rules)
    negotiations = read_table(spark, data_dir, "negotiation").filter("st IS NOT NULL")
    quoted_product_lines = recommendations.get_quoted_product_lines(
        negotiations, sku_lines
    )
    return recommendations.recommend_product_lines(
        quoted_product_lines, sku_lines, ctx.table("ship_to")
    )
