"""Store audits: key uniqueness, referential integrity, and list price discrepancies in the sync or feeds."""

from collections.abc import Callable, Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame

from pricebook.functions.pricing import is_expired
from pricebook.functions.sql import all_not_null, concat_key, literal
from pricebook.operators.catalog import tracked_skus
from pricebook.operators.feeds import product_feed, filter_updated_since
from pricebook.operators.groups import count_row_occurrences
from pricebook.operators.joins import skew_aware_join, restrict_to_keys, union_all
from pricebook.operators.list_prices import get_current_list_prices, deduplicate_prices
from pricebook.operators.mutations import delete_by_keys
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.sources.schemas import LIST_PRICE_KEY, PRODUCT_KEY, QUOTE_KEY_COLUMNS

UNIQUE_KEYS = {
    "product": PRODUCT_KEY,
    "product_discontinued": PRODUCT_KEY,
    "ship_to": ["st"],
    "list_price": LIST_PRICE_KEY,
    "quote_price": QUOTE_KEY_COLUMNS,
    "dummy_quote_price": [column for column in QUOTE_KEY_COLUMNS if column != "st"],
}


def find_integrity_violations(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return duplicate and orphaned keys in the store, since Parquet does not enforce constraints.

    ``read_table`` returns a store table by name. Quotes may reference unknown SKUs, because a tracked
    product line covers all of its SKUs.
    """
    products = read_table("product")
    ship_tos = read_table("ship_to")
    key_counts = [
        _count_findings_by_key(name, "repeated_key", read_table(name), key)
        for name, key in UNIQUE_KEYS.items()
    ]
    unknown_ship_tos = [
        _count_findings_by_key(
            name,
            "unknown_ship_to",
            delete_by_keys(read_table(name), ship_tos, ["st"]),
            ["st"],
        )
        for name in ("quote_price", "research_group_link")
    ]
    orphaned_prices = delete_by_keys(
        read_table("list_price"), products.selectExpr("product AS sku"), ["sku"]
    )
    also_archived = restrict_to_keys(
        products, read_table("product_discontinued"), PRODUCT_KEY
    )
    return union_all(
        [
            union_all(key_counts).filter("row_count > 1"),
            *unknown_ship_tos,
            _count_findings_by_key(
                "list_price", "unknown_product", orphaned_prices, ["sku"]
            ),
            _count_findings_by_key(
                "product", "also_archived", also_archived, PRODUCT_KEY
            ),
        ]
    )


def reconcile_list_prices(
    erp_prices: DataFrame,
    products: DataFrame,
    list_prices: DataFrame,
    moment: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return price periods of tracked SKUs that are ``missing``, ``outdated`` or ``obsolete`` in the store.

    A sync fixes the first two but never deletes. A period that the ERP has removed or re-dated therefore
    stays effective alongside its replacement until it expires.
    """
    skus = tracked_skus(products)
    current_prices = get_current_list_prices(
        erp_prices, skus, moment.date(), rules
    ).filter("raw_price IS NOT NULL")
    expected = deduplicate_prices(current_prices).selectExpr(
        *LIST_PRICE_KEY, "list_price AS erp_price"
    )
    stored = restrict_to_keys(
        list_prices.filter(f"NOT {is_expired(moment)}"), skus, ["sku"]
    ).selectExpr(*LIST_PRICE_KEY, "list_price_id", "list_price AS stored_price")
    mismatches = skew_aware_join(stored, expected, LIST_PRICE_KEY, "left").filter(
        "NOT stored_price <=> erp_price"
    )
    findings = mismatches.unionByName(
        delete_by_keys(expected, stored, LIST_PRICE_KEY), allowMissingColumns=True
    )
    finding_expr = "CASE WHEN stored_price IS NULL THEN 'missing' WHEN erp_price IS NULL THEN 'obsolete' ELSE 'outdated' END"
    return findings.selectExpr("*", f"{finding_expr} AS finding")


def unannounced_list_prices(
    products: DataFrame,
    list_prices: DataFrame,
    since: datetime,
    moment: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return unexpired prices of tracked SKUs that may have changed after the last export but on the same day.

    The feed filters on the ERP update date, which has no time component and so falls before the watermark. This
    reports that day's prices that were stored since the export and that the next export would not otherwise include.
    """
    on_or_after_export_day = (
        f"e1_updated_date >= {literal(datetime.combine(since, time()))}"
    )
    updated_prices = filter_updated_since(list_prices, since).filter(
        f"{on_or_after_export_day} AND NOT {is_expired(moment)}"
    )
    feed_prices = product_feed(products, list_prices, since, moment, rules).selectExpr(
        "product AS sku", "list_price"
    )
    tracked_prices = restrict_to_keys(updated_prices, tracked_skus(products), ["sku"])
    return delete_by_keys(tracked_prices, feed_prices, ["sku", "list_price"]).drop(
        "updated_by"
    )


def _count_findings_by_key(
    table_name: str, finding: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return count_row_occurrences(
        df.filter(all_not_null(key)).selectExpr(*key), "row_count"
    ).selectExpr(
        f"{literal(table_name)} AS table_name",
        f"{literal(finding)} AS finding",
        f"{concat_key(key)} AS key_text",
        "row_count",
    )
