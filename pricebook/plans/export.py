"""Export jobs for the daily CSV change feeds, plus feeds of discontinued products and price deletions."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from pricebook.operators import catalog, feeds, retention
from pricebook.plans.run import EXPORT, Run, job

INITIAL_EXPORT_WATERMARK = datetime(1970, 1, 1)

DAILY_FEEDS = (
    "product",
    "product_action",
    "product_quote",
    "product_dummy_quote",
    "research_group_st_mapping",
)


@job
def run_export(run: Run, names: Sequence[str] = DAILY_FEEDS) -> None:
    """Overwrite the daily feeds with the changes since the last export, then advance the export watermark.

    The feeds share one watermark, so a store that publishes a subset must export the same subset on every run.
    """
    run.steps(*[partial(export_feed, name=name) for name in names])
    run.store.set_mark(EXPORT, run.time.replace(microsecond=0))


@job
def export_feed(run: Run, name: str) -> None:
    """Overwrite one daily feed without advancing the watermark, which all five feeds share."""
    run.store.write_feed(name, _get_feed_changes(run, name))


@job
def announce_discontinued(run: Run) -> None:
    """Flag tracked SKUs that are no longer sold, update their audit columns and export discontinued products.

    The sync sets the flag without updating the audit columns, so the product feed alone misses discontinuations.
    Run this before the sync, which would otherwise flag the SKUs first.
    """
    products = run.store.table("product")
    sellable = catalog.sellable_skus(run.erp.branches, run.rules)
    discontinued = catalog.classify_discontinued(
        catalog.tracked_skus(products), sellable
    ).filter("discontinued")
    flagged = catalog.set_discontinued_flags(products, discontinued)
    run.store.write(
        product=catalog.touch_products(flagged, discontinued, run.time, run.rules)
    )
    run.store.write_feed(
        "discontinued_product", _get_feed_changes(run, "product").filter("discontinued")
    )


@job
def export_price_deletions(run: Run) -> None:
    """Export the prices that a cleanup with the same run time would delete. The daily feeds omit deletions."""
    deletions = retention.find_pending_deletions(
        run.store.price_tables(), run.store.table("product"), run.time
    )
    run.store.write_feed("price_deletion", deletions)


def get_export_watermark(run: Run) -> datetime:
    """Return the timestamp from which the next export reports changes."""
    return run.store.mark(EXPORT) or INITIAL_EXPORT_WATERMARK


def _get_feed_changes(run: Run, name: str) -> DataFrame:
    read_table = run.store.table
    since = get_export_watermark(run)
    match name:
        case "product":
            return feeds.product_feed(
                read_table("product"),
                read_table("list_price"),
                since,
                run.time,
                run.rules,
            )
        case "product_action":
            return feeds.action_feed(read_table("product_action"), since)
        case "product_quote":
            return feeds.quote_feed(read_table("quote_price"), since)
        case "product_dummy_quote":
            return feeds.dummy_quote_feed(read_table("dummy_quote_price"), since)
        case "research_group_st_mapping":
            return feeds.research_group_feed(
                read_table("research_group_link"), read_table("ship_to"), since
            )
    raise ValueError(f"unknown feed {name!r}; expected one of {DAILY_FEEDS}")
