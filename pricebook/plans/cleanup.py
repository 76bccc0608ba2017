"""The cleanup job, with its three steps also available as standalone jobs."""

from functools import partial

from pyspark.sql import DataFrame

from pricebook.functions.pricing import is_expired
from pricebook.operators import retention
from pricebook.operators.catalog import flagged_skus
from pricebook.operators.joins import restrict_to_keys
from pricebook.plans.run import Run, job
from pricebook.sources.schemas import PRICE_TABLES
from pricebook.sources.store import Transform

CLEANED_TABLES = (
    "product",
    "product_discontinued",
    "list_price",
    "quote_price",
    "dummy_quote_price",
    "product_action",
    "product_action_backup",
)


@job
def run_cleanup(run: Run) -> None:
    """Archive discontinued SKUs, delete their prices and all expired prices, and back up old actions.

    Only files containing deleted rows are rewritten. Run this after the export, which still needs those rows.
    """
    products = run.store.table("product")
    run.together(
        lambda: _delete_from_price_tables(
            run,
            lambda prices: retention.find_obsolete_prices(prices, products, run.time),
            lambda prices: retention.purge_discontinued(
                retention.purge_expired(prices, run.time), products
            ),
        ),
        lambda: run.store.write(**_archive_products(run)),
        lambda: archive_old_actions(run),
    )


@job
def archive_discontinued(run: Run) -> DataFrame:
    """Archive discontinued SKUs and delete their prices; return the deleted row counts per SKU."""
    products = run.store.table("product")
    impact = retention.summarize_archiving_impact(
        products, run.store.table("product_discontinued"), run.store.price_tables()
    )
    _delete_from_price_tables(
        run,
        lambda prices: restrict_to_keys(
            prices, flagged_skus(products), ["sku"], unique=True
        ),
        lambda prices: retention.purge_discontinued(prices, products),
    )
    run.store.write(**_archive_products(run))
    return impact


@job
def purge_expired_prices(run: Run) -> None:
    """Delete the list prices, quotes and dummy quotes that expired before the run."""
    drop_expired = partial(retention.purge_expired, moment=run.time)
    _delete_from_price_tables(
        run, lambda prices: prices.filter(is_expired(run.time)), drop_expired
    )


@job
def archive_old_actions(run: Run) -> None:
    """Move product actions that are older than the retention period to the backup table."""
    is_old = retention.is_old_action(run.time, run.rules)
    old_actions = run.store.table("product_action").filter(is_old)
    run.together(
        lambda: run.store.append("product_action_backup", old_actions),
        lambda: run.store.revise(
            "product_action",
            lambda actions: actions.filter(is_old),
            lambda actions: actions.filter(f"NOT {is_old}"),
        ),
    )


def _delete_from_price_tables(
    run: Run, select_deleted: Transform, select_retained: Transform
) -> None:
    run.together(
        *[
            partial(run.store.revise, name, select_deleted, select_retained)
            for name in PRICE_TABLES
        ]
    )


def _archive_products(run: Run) -> dict[str, DataFrame]:
    table_names = ("product", "product_discontinued")
    return dict(
        zip(
            table_names,
            retention.archive_flagged_products(*map(run.store.table, table_names)),
        )
    )
