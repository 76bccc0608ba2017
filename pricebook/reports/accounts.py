"""Customer relationship reports: account hierarchies of any depth and clusters of research groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.graphs import (
    find_matching_ancestors,
    connected_components,
    find_nearest_ancestor_marks,
)
from pricebook.operators.joins import (
    skew_aware_join,
    fan_out_join,
    flag_matching_keys,
    restrict_to_keys,
)
from pricebook.operators.mutations import delete_by_keys
from pricebook.operators.quote_selection import get_assignment_routes
from pricebook.operators.ship_tos import filter_active_addresses
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.runtime import checkpoint
from pricebook.sources.tables import scratch_table


def resolve_account_parents(addresses: DataFrame) -> DataFrame:
    """Map each account (``node``) to its lowest known ``parent`` ID, ignoring self-references, or to null."""
    accounts = addresses.filter("st IS NOT NULL")
    flagged_accounts = flag_matching_keys(
        accounts, accounts.selectExpr("st AS parent").distinct(), ["parent"], "known"
    )
    min_parent_expr = "min(parent) FILTER (WHERE known AND parent != st)"
    return flagged_accounts.groupBy(F.expr("st AS node")).agg(
        F.expr(f"{min_parent_expr} AS parent")
    )


def account_roots(addresses: DataFrame) -> DataFrame:
    """Return each account's root account and depth, flagging it as ``cyclic`` if it has no root."""
    parents = checkpoint(resolve_account_parents(addresses))
    roots = parents.filter("parent IS NULL").selectExpr("node AS ancestor")
    paths = find_matching_ancestors(parents.filter("parent IS NOT NULL"), roots)
    return parents.join(paths, "node", "left").selectExpr(
        "node AS st",
        "IF(parent IS NULL, node, ancestor) AS root_account",
        "int(IF(parent IS NULL, 0, distance)) AS depth",
        "parent IS NOT NULL AND ancestor IS NULL AS cyclic",
    )


def find_missed_descendants(
    assignments: DataFrame,
    addresses: DataFrame,
    ship_tos: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find active ship-tos that descend from a parent-level quote's accounts but that the sync's one-level lookup misses."""
    parent_routes = get_assignment_routes(assignments, rules).filter("via_parent")
    quoted_accounts = scratch_table(
        parent_routes.selectExpr(
            "account AS ancestor", "quote_number AS mark"
        ).distinct()
    )
    active_ship_tos = (
        filter_active_addresses(addresses, ship_tos)
        .selectExpr("st AS node", "parent AS ancestor")
        .distinct()
    )
    descendants = find_nearest_ancestor_marks(
        resolve_account_parents(addresses).filter("parent IS NOT NULL"), quoted_accounts
    )
    direct_children = fan_out_join(active_ship_tos, quoted_accounts, ["ancestor"])
    missed_descendants = delete_by_keys(
        restrict_to_keys(descendants, active_ship_tos, ["node"]),
        direct_children,
        ["node", "mark"],
    )
    return missed_descendants.selectExpr(
        "mark AS quote_number", "node AS st", "int(distance) AS distance"
    )


def research_group_clusters(links: DataFrame) -> DataFrame:
    """Cluster research groups into connected components based on shared ship-tos.

    Each ship-to's groups are connected to the one with the lowest ID rather than pairwise, so the number
    of edges stays below the number of input links.
    """
    memberships = links.selectExpr("research_group_id AS node", "st")
    min_groups = (
        memberships.filter("st IS NOT NULL")
        .groupBy("st")
        .agg(F.expr("min(node) AS low"))
    )
    edges = (
        skew_aware_join(memberships, min_groups, ["st"])
        .selectExpr("node AS high", "low")
        .filter("high != low")
    )
    # Count each ship-to only for its lowest group ID to avoid double counting within a cluster.
    groups = (
        memberships.selectExpr("node", "0 AS ship_tos")
        .union(min_groups.selectExpr("low", "1"))
        .groupBy("node")
        .agg(F.expr("sum(ship_tos) AS ship_tos"))
    )
    clustered_groups = groups.join(
        connected_components(edges), "node", "left"
    ).selectExpr(
        "node AS research_group_id",
        "coalesce(component, node) AS cluster_id",
        "ship_tos",
    )
    cluster_sizes = clustered_groups.groupBy("cluster_id").agg(
        F.expr("count(*) AS group_count"), F.expr("sum(ship_tos) AS ship_to_count")
    )
    return skew_aware_join(
        clustered_groups.drop("ship_tos"), cluster_sizes, ["cluster_id"]
    )
