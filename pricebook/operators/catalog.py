"""Query the products tracked in the store and sold in the ERP, and keep the two in sync."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import equals, literal
from pricebook.operators.joins import (
    flag_matching_keys,
    never_broadcast,
    restrict_to_keys,
)
from pricebook.operators.mutations import (
    audit_values,
    delete_by_keys,
    insert_if_absent,
    stamp,
    update_matching,
)
from pricebook.rules import (
    ACTIVE_SHIP_TO,
    DEFAULT_RULES,
    PRODUCT_LINE,
    SKU,
    DISCONTINUED_STOCK,
    Rules,
)
from pricebook.sources.schemas import PRODUCT_KEY


def select_products(
    products: DataFrame,
    columns: Sequence[str] = ("product",),
    *,
    product_type: str | None = None,
    discontinued: bool | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Select columns from the products matching the filters. A missing ``discontinued`` column is treated as null."""
    if "discontinued" not in products.columns:
        products = products.selectExpr("*", "CAST(NULL AS BOOLEAN) AS discontinued")
    if product_type is not None:
        products = products.filter(equals("product_type", product_type))
    if discontinued is not None:
        products = products.filter(equals("discontinued", discontinued))
    if codes is not None:
        products = restrict_to_keys(products, codes, ["product"])
    return products.selectExpr(*columns)


def tracked_skus(products: DataFrame) -> DataFrame:
    """Return one ``sku`` row per live SKU that is not discontinued."""
    return select_products(
        products, ["product AS sku"], product_type=SKU, discontinued=False
    )


def tracked_lines(products: DataFrame) -> DataFrame:
    """Return one ``ppl`` row per live product line that is not discontinued."""
    return select_products(
        products, ["product AS ppl"], product_type=PRODUCT_LINE, discontinued=False
    )


def flagged_skus(products: DataFrame) -> DataFrame:
    """Return one ``sku`` row per live SKU that is flagged as discontinued."""
    return select_products(
        products, ["product AS sku"], product_type=SKU, discontinued=True
    )


def is_sellable(rules: Rules = DEFAULT_RULES) -> str:
    """Build a SQL predicate for branch rows that are in the configured country and not discontinued."""
    return f"(startswith(branch, {literal(rules.country)}) AND stocking_type != {literal(DISCONTINUED_STOCK)})"


def sellable_skus(branches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct ``sku`` values that are sellable in at least one branch."""
    return (
        branches.filter(f"{is_sellable(rules)} AND sku IS NOT NULL")
        .select("sku")
        .distinct()
    )


def sku_line_map(branches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct (``sku``, ``ppl``) pairs for sellable SKUs. A SKU can belong to several product lines."""
    sellable = branches.filter(
        f"{is_sellable(rules)} AND sku IS NOT NULL AND ppl IS NOT NULL"
    )
    return sellable.select("sku", "ppl").distinct()


def get_line_members(
    branches: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the SKU-to-line mapping with ``sku_tracked`` and ``line_tracked`` flags."""
    members = flag_matching_keys(
        sku_line_map(branches, rules), tracked_lines(products), ["ppl"], "line_tracked"
    )
    return flag_matching_keys(
        members, never_broadcast(tracked_skus(products)), ["sku"], "sku_tracked"
    )


def skus_by_line(
    branches: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each product line with a sorted array of its sellable SKUs and its tracking coverage.

    The array is for reporting only. Jobs join to ``get_line_members``, which never collects a line into one row.
    """
    by_line = get_line_members(branches, products, rules).groupBy("ppl")
    return by_line.agg(
        F.expr("sort_array(collect_list(sku)) AS skus"),
        F.expr("count(*) AS sku_count"),
        F.expr("count_if(sku_tracked) AS tracked_sku_count"),
        F.expr("bool_or(line_tracked) AS line_tracked"),
    )


def count_sync_scope(
    products: DataFrame, archive: DataFrame, ship_tos: DataFrame
) -> DataFrame:
    """Return a single row with counts of the products and ship-tos in scope for a sync."""
    combined = (
        products.selectExpr("'live' AS source", "product_type AS code", "discontinued")
        .union(archive.selectExpr("'archive'", "product_type", "false"))
        .union(ship_tos.selectExpr("'ship_to'", "status", "false"))
    )
    return combined.selectExpr(
        f"count_if(source = 'live' AND code = '{SKU}' AND NOT discontinued) AS tracked_skus",
        f"count_if(source = 'live' AND code = '{PRODUCT_LINE}' AND NOT discontinued) AS tracked_lines",
        f"count_if(source = 'live' AND code = '{SKU}' AND discontinued) AS flagged_skus",
        "count_if(source = 'archive') AS archived_products",
        "count_if(source = 'ship_to') AS ship_tos",
        f"count_if(source = 'ship_to' AND code = '{ACTIVE_SHIP_TO}') AS active_ship_tos",
    )


def classify_discontinued(skus: DataFrame, sellable: DataFrame) -> DataFrame:
    """Return each SKU as ``product``, flagged ``discontinued`` if it is not sellable or is unknown to the ERP."""
    flagged = flag_matching_keys(skus, never_broadcast(sellable), ["sku"], "sold")
    return flagged.selectExpr("sku AS product", "NOT sold AS discontinued")


def find_changed_statuses(statuses: DataFrame, products: DataFrame) -> DataFrame:
    """Return the (``product``, ``discontinued``) pairs that match no live product of any type."""
    return delete_by_keys(
        statuses, never_broadcast(products), ["product", "discontinued"]
    )


def set_discontinued_flags(products: DataFrame, statuses: DataFrame) -> DataFrame:
    """Update ``discontinued`` on all rows with a matching code, regardless of type. Audit columns are unchanged."""
    flags = statuses.selectExpr("product", "discontinued AS new_flag")
    return update_matching(products, flags, ["product"], {"discontinued": "new_flag"})


def touch_products(
    products: DataFrame,
    codes: DataFrame,
    moment: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update the audit columns of the products in ``codes`` so that the next product feed includes them."""
    return update_matching(
        products,
        codes.select("product").distinct(),
        ["product"],
        audit_values(moment, rules),
    )


def restore_products(
    products: DataFrame,
    archive: DataFrame,
    sellable: DataFrame,
    moment: datetime,
    rules: Rules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Restore archived products that are sellable again, and return the updated live and archive tables.

    A product that is already live keeps its existing row and is still removed from the archive.
    """
    codes = never_broadcast(sellable.selectExpr("sku AS product"))
    restored = restrict_to_keys(archive, codes, ["product"], unique=True).withColumn(
        "discontinued", F.lit(False)
    )
    live_products = insert_if_absent(
        products, stamp(restored, moment, rules), PRODUCT_KEY
    )
    return live_products, delete_by_keys(archive, codes, ["product"], unique=True)
