"""Queries for account hierarchies and research group clusters."""

from pyspark.sql import DataFrame, SparkSession

from pricebook.queries.delivery import QueryContext
from pricebook.reports import accounts


def find_account_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each account, flagging accounts whose parent chain leads to a cycle."""
    return accounts.account_roots(QueryContext(spark, data_dir).erp.addresses)


def inherited_quote_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active ship-tos deeper in an account hierarchy that a parent-level quote does not cover."""
    ctx = QueryContext(spark, data_dir)
    erp = ctx.erp
    return accounts.find_missed_descendants(
        erp.assignments, erp.addresses, ctx.table("ship_to"), ctx.rules
    )


def cluster_research_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster research groups that are connected by shared ship-tos."""
    return accounts.research_group_clusters(
        QueryContext(spark, data_dir).table("research_group_link")
    )
