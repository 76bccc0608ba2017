"""Audit queries for ERP data quality, sync results, the quote resolution policy and store integrity."""

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators.quote_resolution import resolve_quotes
from pricebook.queries.delivery import QueryContext
from pricebook.reports import erp_quality, quote_audit, store_audit


def profile_erp_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null, empty and distinct counts for every ERP column to detect broken extracts."""
    return erp_quality.profile_tables(QueryContext(spark, data_dir).erp)


def erp_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes, accounts, SKUs and lines that are referenced in one ERP table but missing from another."""
    return erp_quality.find_orphan_keys(QueryContext(spark, data_dir).erp)


def erp_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ERP keys, whether their rows are identical or conflicting."""
    return erp_quality.find_key_conflicts(QueryContext(spark, data_dir).erp)


def quote_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discounts and fixed prices that are outliers for their SKU."""
    return erp_quality.find_amount_outliers(QueryContext(spark, data_dir).erp.lines)


def reconcile_stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored quotes against the ERP and return those that are missing, outdated or obsolete."""
    ctx = QueryContext(spark, data_dir)
    return quote_audit.reconcile(
        resolve_quotes(ctx.open_quotes()), ctx.table("quote_price")
    )


def incremental_sync_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that the next incremental sync would write but a full sync would not."""
    ctx = QueryContext(spark, data_dir)
    return quote_audit.find_incremental_mismatches(
        ctx.changed_quotes(), ctx.open_quotes()
    )


def quote_policy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates remaining after each rule of the quote resolution policy."""
    return quote_audit.compute_policy_funnel(
        QueryContext(spark, data_dir).open_quotes()
    )


def quotes_lost_to_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer terms that are dropped solely because of duplicate ERP rows."""
    return quote_audit.find_terms_lost_to_duplicates(
        QueryContext(spark, data_dir).open_quotes()
    )


def quote_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quote keys whose candidates are still tied after all five ranking criteria."""
    return quote_audit.find_tie_conflicts(QueryContext(spark, data_dir).open_quotes())


def quote_precedence_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU-level terms that override the product line terms of the same quote."""
    return quote_audit.find_precedence_overrides(
        QueryContext(spark, data_dir).open_quotes()
    )


def quote_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates each quote expands to, to identify the few quotes that dominate a sync."""
    return quote_audit.compute_fan_out_sizes(
        QueryContext(spark, data_dir).open_quotes()
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and dangling references in the store that database constraints would have rejected."""
    return store_audit.find_integrity_violations(QueryContext(spark, data_dir).table)


def reconcile_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored list prices against the ERP and return those that are missing, outdated or obsolete."""
    ctx = QueryContext(spark, data_dir)
    tables = map(ctx.table, ("product", "list_price"))
    return store_audit.reconcile_list_prices(
        ctx.erp.prices, *tables, ctx.time, ctx.rules
    )


def unannounced_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list prices from the day of the last export that the next product feed omits."""
    ctx = QueryContext(spark, data_dir)
    tables = map(ctx.table, ("product", "list_price"))
    return store_audit.unannounced_list_prices(*tables, ctx.mark, ctx.time, ctx.rules)
