"""Queries that export each feed as CSV from the saved watermark and read it back."""

from pyspark.sql import DataFrame, SparkSession

from pricebook.plans import export
from pricebook.queries.delivery import QueryContext


def product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export changed products and list prices. Night runs also include prices that take effect the next day."""
    return _export_daily_feed(spark, data_dir, "product")


def action_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product actions since the watermark."""
    return _export_daily_feed(spark, data_dir, "product_action")


def quote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer terms written since the watermark."""
    return _export_daily_feed(spark, data_dir, "product_quote")


def dummy_quote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the default terms written since the watermark."""
    return _export_daily_feed(spark, data_dir, "product_dummy_quote")


def research_group_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the links between research groups and ship-tos where either side changed since the watermark."""
    return _export_daily_feed(spark, data_dir, "research_group_st_mapping")


def announce_discontinued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag newly discontinued SKUs, update their audit columns and export the product feed's discontinued rows."""
    run = QueryContext(spark, data_dir).next_run()
    export.announce_discontinued(run)
    return run.store.feed("discontinued_product")


def price_deletion_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prices that the next cleanup will delete, with the reason for each."""
    run = QueryContext(spark, data_dir).first_run()
    export.export_price_deletions(run)
    return run.store.feed("price_deletion")


def _export_daily_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = QueryContext(spark, data_dir).next_run()
    export.export_feed(run, name)
    return run.store.feed(name)
