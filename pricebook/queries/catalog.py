"""Product, ship-to and list price queries: sync scope, sellable SKUs and individual sync steps."""

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators import catalog, list_prices, ship_tos
from pricebook.queries.delivery import QueryContext
from pricebook.rules import ACTIVE_SHIP_TO, SKU
from pricebook.sources.schemas import LIST_PRICES


def scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SKUs, product lines and ship-tos in scope for a sync."""
    return catalog.count_sync_scope(
        *map(
            QueryContext(spark, data_dir).table,
            ("product", "product_discontinued", "ship_to"),
        )
    )


def select_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked SKUs with their business unit, sorted by product code."""
    products = QueryContext(spark, data_dir).table("product")
    tracked = catalog.select_products(
        products, ["product", "business_unit"], product_type=SKU, discontinued=False
    )
    return tracked.orderBy("product")


def select_ship_tos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active ship-tos, sorted by ship-to number."""
    return ship_tos.select_ship_tos(
        QueryContext(spark, data_dir).table("ship_to"), ACTIVE_SHIP_TO
    ).orderBy("st")


def sellable_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs sold by any branch in the configured country."""
    ctx = QueryContext(spark, data_dir)
    return catalog.sellable_skus(ctx.erp.branches, ctx.rules)


def map_skus_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sellable SKU to every product line it belongs to."""
    ctx = QueryContext(spark, data_dir)
    return catalog.sku_line_map(ctx.erp.branches, ctx.rules)


def group_skus_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product line with a list of its sellable SKUs."""
    ctx = QueryContext(spark, data_dir)
    return catalog.skus_by_line(ctx.erp.branches, ctx.table("product"), ctx.rules)


def classify_discontinued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked SKU with a flag for whether it is discontinued in the ERP."""
    tracked = catalog.tracked_skus(QueryContext(spark, data_dir).table("product"))
    return catalog.classify_discontinued(tracked, sellable_skus(spark, data_dir))


def find_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product codes whose discontinued flag will change in the next sync."""
    return catalog.find_changed_statuses(
        classify_discontinued(spark, data_dir),
        QueryContext(spark, data_dir).table("product"),
    )


def set_discontinued_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live products with updated discontinued flags."""
    return catalog.set_discontinued_flags(
        QueryContext(spark, data_dir).table("product"),
        find_status_changes(spark, data_dir),
    )


def touch_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live products, with audit columns updated where the discontinued flag is about to change."""
    ctx = QueryContext(spark, data_dir)
    status_changes = find_status_changes(spark, data_dir)
    return catalog.touch_products(
        ctx.table("product"), status_changes, ctx.time, ctx.rules
    )


def restore_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with an ``archived`` flag, after restoring those that are sellable again."""
    ctx = QueryContext(spark, data_dir)
    tables = map(ctx.table, ("product", "product_discontinued"))
    live, archive = catalog.restore_products(
        *tables, sellable_skus(spark, data_dir), ctx.time, ctx.rules
    )
    return live.selectExpr("*", "false AS archived").unionByName(
        archive.selectExpr("*", "true AS archived")
    )


def lookup_ship_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the status of each ship-to found in the ERP."""
    ctx = QueryContext(spark, data_dir)
    return ship_tos.lookup_ship_to_status(ctx.erp.addresses, ctx.table("ship_to"))


def set_ship_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ship-tos with their ERP statuses applied."""
    ctx = QueryContext(spark, data_dir)
    return ship_tos.set_ship_to_status(
        ctx.table("ship_to"), lookup_ship_to_status(spark, data_dir), ctx.time
    )


def select_current_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and future ERP list prices of tracked SKUs, before deduplication."""
    ctx = QueryContext(spark, data_dir)
    tracked = catalog.tracked_skus(ctx.table("product"))
    return list_prices.get_current_list_prices(
        ctx.erp.prices, tracked, ctx.today, ctx.rules
    ).to(LIST_PRICES)
