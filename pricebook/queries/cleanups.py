"""Queries that run individual steps of the cleanup job."""

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators.retention import union_price_tables
from pricebook.plans import cleanup
from pricebook.queries.delivery import QueryContext


def archive_discontinued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive discontinued SKUs and return the counts of product and price rows deleted for each."""
    return cleanup.archive_discontinued(QueryContext(spark, data_dir).first_run())


def purge_expired_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired rows from the three price tables and return the remaining rows."""
    run = QueryContext(spark, data_dir).first_run()
    cleanup.purge_expired_prices(run)
    return union_price_tables(run.store.price_tables()).selectExpr(
        "table_name", "row_id", "sku", "expiration_date"
    )


def archive_old_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old product actions and return all actions, with ``archived`` set for those in the backup table."""
    run = QueryContext(spark, data_dir).first_run()
    cleanup.archive_old_actions(run)
    return run.store.paired_table("product_action")
