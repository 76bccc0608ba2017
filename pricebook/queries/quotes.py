"""Queries for end-to-end quote resolution and its individual stages."""

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators import quote_resolution as resolution
from pricebook.operators import quote_selection as selection
from pricebook.operators.normalize import with_erp_names
from pricebook.operators.ship_tos import filter_active_addresses
from pricebook.queries.delivery import QueryContext
from pricebook.reports.term_history import build_term_history
from pricebook.sources.tables import scratch_table

_TERM_COLUMNS = [
    "quote_type",
    "quote_number",
    "sku",
    "ppl",
    "raw_quantity",
    *resolution.RAW_TERM_COLUMNS,
]


def resolve_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the terms for each active quote, ship-to, SKU and minimum quantity."""
    return resolution.resolve_quotes(QueryContext(spark, data_dir).open_quotes())


def select_open_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpired quote lines, which are the input to a full sync."""
    ctx = QueryContext(spark, data_dir)
    return selection.filter_open_quote_lines(
        ctx.erp.narrowed(ctx.rules).lines, ctx.today, ctx.rules
    )


def changed_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote lines changed since the watermark, which are the input to an incremental sync."""
    ctx = QueryContext(spark, data_dir)
    lines = ctx.erp.narrowed(ctx.rules).lines
    return selection.filter_changed_quote_lines(lines, ctx.mark, ctx.today, ctx.rules)


def resolve_quote_ship_tos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active ship-tos that each quote applies to, directly or through their parent account."""
    ctx = QueryContext(spark, data_dir)
    addresses = filter_active_addresses(ctx.erp.addresses, ctx.table("ship_to"))
    routes = resolution.resolve_quote_ship_tos(
        selection.get_assignment_routes(ctx.erp.assignments, ctx.rules),
        selection.get_address_routes(addresses),
    )
    return routes.selectExpr("quote_type", "quote_number", "account", "st")


def expand_line_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand raw product line terms to one row per covered SKU, for active quotes that apply to a ship-to."""
    quotes = QueryContext(spark, data_dir).open_quotes()
    terms = resolution.expand_line_quotes(
        resolution.get_line_level_terms(quotes), quotes.members
    )
    return terms.selectExpr(*_TERM_COLUMNS, "line_tracked", "sku_tracked")


def quote_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand open quote lines to every ship-to and SKU that they cover, before ranking."""
    return with_erp_names(
        resolution.build_quote_candidates(QueryContext(spark, data_dir).open_quotes()),
        "quote_line",
    )


def pick_winning_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw terms ranked first by the five criteria per quote, SKU, quantity and tier, including ties."""
    return resolution.pick_winning_quotes(
        QueryContext(spark, data_dir).open_quotes()
    ).selectExpr("tier", *_TERM_COLUMNS)


def apply_quote_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw terms that take precedence for each quote, SKU and quantity, with their source tier."""
    tier_winners = resolution.select_tier_winners(
        QueryContext(spark, data_dir).open_quotes()
    )
    return resolution.apply_quote_precedence(tier_winners).selectExpr(
        "tier", *_TERM_COLUMNS
    )


def quote_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each winning version of a quoted term, materialized as a scratch table."""
    ctx = QueryContext(spark, data_dir)
    return scratch_table(build_term_history(ctx.erp, ctx.rules))
