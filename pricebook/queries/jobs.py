"""End-to-end jobs, each returning its output or control totals for that output."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators.joins import union_all
from pricebook.plans import (
    cleanup,
    control_totals,
    cycle,
    exchange,
    export,
    ingest,
    ledgers,
    quote_sync,
    sync,
)
from pricebook.plans.consumer import QUOTE_FEEDS, QuoteCopy
from pricebook.plans.run import Run, set_marks
from pricebook.queries.delivery import QueryContext
from pricebook.runtime import run_in_parallel, new_scratch_path

_QUARTER = timedelta(days=92)


def run_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync statuses, list prices and both quote tables from the watermark; return one row per written table."""
    run = QueryContext(spark, data_dir).next_run()
    sync.run_sync(run)
    return control_totals.compute_sync_totals(run.store, run.time)


def run_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial export at the watermark and another at the run time; return one row per run and feed."""
    ctx = QueryContext(spark, data_dir)
    root = new_scratch_path(spark)
    totals = []
    for run_no, run_time in enumerate((ctx.mark, ctx.time), 1):
        run = ctx.run_on(root, run_time)
        watermark = export.get_export_watermark(run)
        export.run_export(run)
        totals.append(
            control_totals.compute_export_totals(run.store, watermark).selectExpr(
                f"{run_no} AS run_no", "*"
            )
        )
    return union_all(totals)


def run_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up the store and return each table's row count before and after."""
    run = QueryContext(spark, data_dir).first_run()
    snapshot = run.store.frozen()
    cleanup.run_cleanup(run)
    return control_totals.compute_cleanup_totals(snapshot, run.store)


def run_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync, export and cleanup; return the final control totals for each feed and table."""
    run = QueryContext(spark, data_dir).next_run()
    cycle.run_daily_cycle(run)
    return control_totals.compute_cycle_totals(run.store)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one failure each in a quote sync and its export, rerun them, and return the quote feed.

    Each job fails at the worst point: after writing its data but before committing its watermark. The feed
    must match the one produced by uninterrupted runs.
    """
    ctx = QueryContext(spark, data_dir)
    initial_run = ctx.next_run()

    def create_run(run_time: datetime) -> Run:
        return ctx.run_on(initial_run.store.root, run_time)

    def export_quotes(run: Run) -> None:
        export.run_export(run, names=["product_quote"])

    _fail_before_commit(
        quote_sync.sync_quotes_incremental,
        create_run(initial_run.time - timedelta(hours=1)),
    )
    quote_sync.sync_quotes_incremental(create_run(initial_run.time))
    _fail_before_commit(export_quotes, create_run(initial_run.time))
    export_quotes(create_run(initial_run.time))
    return create_run(initial_run.time).store.feed("product_quote")


def ingest_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all quote lines; return the valid rows and the quarantined rows with their rejection reason."""
    return ingest.ingest_quote_lines(
        QueryContext(spark, data_dir).erp, new_scratch_path(spark)
    ).all_rows()


def ingest_base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all ERP prices; return the valid rows and the quarantined rows with their rejection reason."""
    return ingest.ingest_base_prices(
        QueryContext(spark, data_dir).erp, new_scratch_path(spark)
    ).all_rows()


def deliver_feeds_to_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a consumer's quotes after an initial export at the watermark, then a sync and export at the run time."""
    ctx = QueryContext(spark, data_dir)
    replica_dir = new_scratch_path(spark)
    first_run = ctx.run_on(new_scratch_path(spark), ctx.mark)
    feed_addresses = first_run.store.feed_addresses()

    def refresh_replicas() -> list[QuoteCopy]:
        replicas = [QuoteCopy(spark, replica_dir, feed) for feed in QUOTE_FEEDS]
        run_in_parallel(
            spark, *[partial(replica.catch_up, feed_addresses) for replica in replicas]
        )
        return replicas

    set_marks(first_run, sync=ctx.mark, export=None)
    export.run_export(first_run)
    refresh_replicas()
    second_run = replace(first_run, time=ctx.time)
    for job in (sync.run_sync, export.run_export, export.export_price_deletions):
        job(second_run)
    customer_quotes, default_quotes = (
        replica.read().selectExpr(f"'{replica.feed}' AS feed", "*")
        for replica in refresh_replicas()
    )
    return customer_quotes.unionByName(default_quotes, allowMissingColumns=True)


def stage_erp_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ERP data that a sync needs; return one row of control totals per staged table."""
    staged = exchange.stage_erp_extract(
        QueryContext(spark, data_dir).next_run(), new_scratch_path(spark)
    )
    return control_totals.compute_extract_totals(staged)


def track_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of rejected quote lines after runs a quarter ago, at the watermark and at the run time."""
    ctx = QueryContext(spark, data_dir)
    root = new_scratch_path(spark)
    for run_time in (ctx.time - _QUARTER, ctx.mark, ctx.time):
        run = ctx.run_on(root, run_time)
        ledgers.track_rejected_lines(run)
    return run.store.table("rejected_line").selectExpr(
        "quote_type",
        "quote_number",
        "sku",
        "ppl",
        "country",
        "raw.q5qty",
        "problem",
        "rejected_at",
        "corrected_at",
    )


class _SimulatedFailure(Exception):
    """Raised to abort a job deliberately when testing recovery."""


def _fail_before_commit(job: Callable[[Run], None], run: Run) -> None:
    with suppress(_SimulatedFailure), run.store.update() as transaction:
        job(replace(run, store=transaction))
        raise _SimulatedFailure
