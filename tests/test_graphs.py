"""Tests for graph operators on long chains, cycles and hubs, checked against a naive traversal."""

import random
from itertools import pairwise

from pricebook.operators.graphs import (
    find_matching_ancestors,
    connected_components,
    find_nearest_ancestor_marks,
)
from tests.support import to_multiset, make_df


def traverse_ancestors(parents, targets):
    for node in parents:
        visited, current = [], node
        while current in parents and parents[current] not in visited:
            current = parents[current]
            visited.append(current)
            if current in targets:
                yield node, current, len(visited)


def test_finds_ancestors_in_chains_cycles_and_paths_into_cycles(spark):
    parents = {node: node + 1 for node in range(130)}
    parents |= {node: 200 + (node + 1) % 10 for node in range(200, 210)} | {
        210: 211,
        211: 205,
    }
    parents |= {300: 301, 301: 300, 302: 300}
    parents |= dict.fromkeys(range(400, 450), 64)
    targets = {130, 65, 64, 203, 204, 999}
    edges_df = make_df(spark, "node long, parent long", parents.items())
    result_df = find_matching_ancestors(
        edges_df, make_df(spark, "ancestor long", zip(targets))
    )
    assert to_multiset(result_df) == to_multiset(traverse_ancestors(parents, targets))


def test_finds_root_of_long_chain(spark):
    edges_df = spark.range(5000).selectExpr("id AS node", "id + 1 AS parent")
    result_df = find_matching_ancestors(
        edges_df, make_df(spark, "ancestor long", [(5000,)])
    )
    assert to_multiset(result_df) == to_multiset(
        (node, 5000, 5000 - node) for node in range(5000)
    )


def test_chain_with_identical_marks_returns_one_row_per_node(spark):
    edges_df = spark.range(5000).selectExpr("id AS node", "id + 1 AS parent")
    result_df = find_nearest_ancestor_marks(
        edges_df, spark.range(5001).selectExpr("id AS ancestor", "7 AS mark")
    )
    assert to_multiset(result_df) == to_multiset((node, 7, 1) for node in range(5000))


def test_connected_components_of_shuffled_chains_and_star_graph(spark):
    nodes = random.Random(4).sample(range(-50, 1000), 400)
    chain = nodes[:250]
    other_chain = nodes[250:300]
    star = nodes[300:]
    edges = [
        *pairwise(chain),
        *pairwise(other_chain),
        *[(star[0], leaf) for leaf in star[1:]],
    ] * 2
    edges_df = make_df(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(component))
        for component in (chain, other_chain, star)
        for node in component
        if node != min(component)
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_connected_components_size_estimate_does_not_grow_exponentially(spark):
    components_df = connected_components(
        spark.range(4).selectExpr("id + 1 AS high", "id AS low")
    )
    assert (
        int(
            str(
                components_df._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 100_000
    )
