"""Traverse graphs of any depth in a logarithmic number of iterations, each materialized in the shared folder."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.joins import skew_aware_join, fan_out_join
from pricebook.runtime import run_in_parallel
from pricebook.sources.tables import scratch_table


def find_matching_ancestors(parents: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each ``node`` with every ``ancestor`` it has in ``targets`` and the ``distance`` to that ancestor."""
    marks = targets.selectExpr("ancestor", "ancestor AS mark")
    return find_nearest_ancestor_marks(parents, marks).withColumnRenamed(
        "mark", "ancestor"
    )


def find_nearest_ancestor_marks(parents: DataFrame, marks: DataFrame) -> DataFrame:
    """Return each ``node`` with every ``mark`` on its ancestors and the ``distance`` to the nearest one with that mark.

    ``parents`` has one ``parent`` per non-root ``node``; cycles are allowed. ``marks`` has distinct
    (``ancestor``, ``mark``) pairs. Pointer jumping doubles the search depth on each iteration. A node keeps
    only its farthest ancestor and one row per mark, so no iteration produces more rows than the result.
    """
    # Materialize iterations as tables, because with checkpoints Spark would square its size estimate each time.
    farthest = scratch_table(parents.selectExpr("node", "parent AS ancestor"))
    children = fan_out_join(farthest, marks, ["ancestor"])
    matches = new_matches = scratch_table(
        children.selectExpr("node", "mark", "1L AS distance")
    )
    depth = 1
    while not new_matches.isEmpty():
        inherited = matches.selectExpr(
            "node AS ancestor", "mark", f"distance + {depth} AS distance"
        )
        candidates = fan_out_join(inherited, farthest, ["ancestor"]).drop("ancestor")
        next_farthest = skew_aware_join(
            farthest,
            farthest.selectExpr("node AS ancestor", "ancestor AS above"),
            ["ancestor"],
        )
        new_matches, farthest = run_in_parallel(
            parents.sparkSession,
            partial(
                scratch_table, candidates.join(matches, ["node", "mark"], "left_anti")
            ),
            partial(
                scratch_table, next_farthest.selectExpr("node", "above AS ancestor")
            ),
        )
        matches = matches.unionByName(new_matches)
        depth *= 2
    return matches


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``. The smallest node itself is omitted.

    Each edge connects a ``high`` node to a ``low`` node. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until no edge changes.
    """
    edges = scratch_table(edges.selectExpr("high", "low", "true AS moved"))
    while not edges.filter("moved").isEmpty():
        edges = scratch_table(_small_star(_large_star(edges.drop("moved"))))
    return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.expr("min(low) AS lowest"))
        .selectExpr("high AS low", "lowest")
    )
    return skew_aware_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS lowest"))
    relinked = skew_aware_join(edges, min_neighbours, ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.expr("bool_or(moved) AS moved"))
