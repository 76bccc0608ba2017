"""Queries that run individual sync steps and the related repair jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricebook.plans import ledgers, quote_sync, sync
from pricebook.plans.run import Run
from pricebook.queries.delivery import QueryContext
from pricebook.sources.schemas import PRICE_TABLES


def sync_product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag discontinued SKUs, restore reactivated ones, and return the live and archived products."""
    run = QueryContext(spark, data_dir).first_run()
    sync.sync_product_status(run)
    return run.store.paired_table("product")


def sync_ship_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ship-to statuses from the ERP and return the ship-to table."""
    return _run_and_read_table(
        sync.sync_ship_to_status, QueryContext(spark, data_dir).first_run(), "ship_to"
    )


def sync_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current and future prices for tracked SKUs and return the list price table."""
    return _run_and_read_table(
        sync.sync_list_prices, QueryContext(spark, data_dir).first_run(), "list_price"
    )


def sync_quotes_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all open quotes and return the quote table."""
    return _run_and_read_table(
        quote_sync.sync_quotes_full,
        QueryContext(spark, data_dir).first_run(),
        "quote_price",
    )


def sync_quotes_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lines changed since the watermark and return the quote table."""
    return _run_and_read_table(
        quote_sync.sync_quotes_incremental,
        QueryContext(spark, data_dir).next_run(),
        "quote_price",
    )


def sync_dummy_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full default price list and return the dummy quote table."""
    return _run_and_read_table(
        quote_sync.sync_dummy_quotes,
        QueryContext(spark, data_dir).first_run(),
        "dummy_quote_price",
    )


def catch_up_daily_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote table as if a sync had run daily from the watermark to the run time."""
    return _run_and_read_table(
        quote_sync.catch_up_daily_syncs,
        QueryContext(spark, data_dir).next_run(),
        "quote_price",
    )


def resync_changed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully resolve and replace every quote with a changed line, and return the quote table."""
    return _run_and_read_table(
        quote_sync.resync_changed_quotes,
        QueryContext(spark, data_dir).next_run(),
        "quote_price",
    )


def backfill_new_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill quotes for ship-tos and products added or changed since the watermark; return the inserted rows."""
    return quote_sync.backfill_new_scope(QueryContext(spark, data_dir).next_run()).drop(
        "quote_price_id"
    )


def refresh_quote_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored quote statuses from the quote headers and return the updated rows."""
    return quote_sync.refresh_quote_status(QueryContext(spark, data_dir).first_run())


def sync_quote_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes granted to or revoked from ship-tos by assignment changes alone."""
    return quote_sync.sync_quote_assignments(QueryContext(spark, data_dir).next_run())


def journal_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price row that a full sync inserts or updates, by surrogate key, including audit-only updates."""
    return ledgers.journal_price_changes(
        QueryContext(spark, data_dir).first_run()
    ).drop("synced_at")


def _run_and_read_table(
    job: Callable[[Run], object], run: Run, table_name: str
) -> DataFrame:
    job(run)
    return run.store.table(table_name).drop(*PRICE_TABLES.values())
