"""The sync job: product status, ship-to status, list prices, quotes and the default price list."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from pricebook.operators import catalog, list_prices, ship_tos
from pricebook.operators.joins import never_broadcast
from pricebook.plans.quote_sync import (
    prepare_shared_inputs,
    sync_dummy_quotes,
    sync_quotes_incremental,
)
from pricebook.plans.run import SYNC, Run, job
from pricebook.runtime import checkpoint, eager_shuffle_cleanup
from pricebook.sources.schemas import LIST_PRICE_KEY

log = logging.getLogger(__name__)


@job
def run_sync(run: Run) -> None:
    """Sync the whole store with the ERP and advance the watermark to the run's start time.

    Statuses are synced first because they determine which products and ship-tos are in scope for pricing.
    """
    run.steps(sync_product_status, sync_ship_to_status)
    with eager_shuffle_cleanup(run.store.spark):
        shared = prepare_shared_inputs(run, run.store.mark(SYNC))
        quote_syncs = [
            partial(step, shared=shared)
            for step in (sync_quotes_incremental, sync_dummy_quotes)
        ]
        run.steps(*quote_syncs, sync_list_prices, _log_scope)


@job
def sync_product_status(run: Run) -> None:
    """Flag tracked SKUs that are no longer sellable in the ERP, and restore archived SKUs that are sellable again."""
    products = run.store.table("product")
    sellable = checkpoint(catalog.sellable_skus(run.erp.branches, run.rules))
    statuses = catalog.classify_discontinued(catalog.tracked_skus(products), sellable)
    flagged = catalog.set_discontinued_flags(
        products, catalog.find_changed_statuses(statuses, products)
    )
    live, archive = catalog.restore_products(
        flagged, run.store.table("product_discontinued"), sellable, run.time, run.rules
    )
    run.store.write(product=live, product_discontinued=archive)


@job
def sync_ship_to_status(run: Run) -> None:
    """Refresh the status of every ship-to found in the ERP, whether active or not."""
    existing = run.store.table("ship_to")
    statuses = ship_tos.lookup_ship_to_status(run.erp.addresses, existing)
    run.store.write(ship_to=ship_tos.set_ship_to_status(existing, statuses, run.time))


@job
def sync_list_prices(run: Run) -> DataFrame:
    """Upsert and return the current and future list prices of tracked SKUs. Quarantine rows with a null price."""
    skus = never_broadcast(catalog.tracked_skus(run.store.table("product")))
    prices = list_prices.get_current_list_prices(
        run.erp.prices, skus, run.today, run.rules
    )
    changes = list_prices.deduplicate_prices(prices.filter("raw_price IS NOT NULL"))
    written, _ = run.together(
        lambda: run.store.merge("list_price", run.stamp(changes), LIST_PRICE_KEY),
        lambda: run.store.set_aside("base_price", prices.filter("raw_price IS NULL")),
    )
    return written


def _log_scope(run: Run) -> None:
    tables = map(run.store.table, ("product", "product_discontinued", "ship_to"))
    counts = catalog.count_sync_scope(*tables).first()
    log.info(
        "syncing %d tracked SKUs and %d tracked lines for %d active ship-tos",
        counts.tracked_skus,
        counts.tracked_lines,
        counts.active_ship_tos,
    )
