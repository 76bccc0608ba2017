"""Test that M-tree search matches brute force exactly and prunes inner product computations where possible."""

import duckdb
import numpy as np
import pytest

from pricebook.llm.mtree import (
    LEAF_CAPACITY,
    BestFirstSearch,
    group_similar_queries,
    build_tree,
)
from pricebook.llm.queries import TOP_INNER_PRODUCTS_SQL, nearest_embeddings
from pricebook.llm.vector_search import quantize, top_inner_products
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_same_table, to_multiset, make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def generate_vectors(kind, count):
    rng = np.random.default_rng(1)
    return {
        "scattered": rng.integers(-64, 64, (count, 16)),
        "clustered": rng.integers(-500, 500, (24, 16))[rng.integers(0, 24, count)]
        + rng.integers(-9, 9, (count, 16)),
        "tied": rng.integers(-1, 2, (count, 2)),
        "of all lengths": rng.integers(-9, 9, (count, 3))
        * rng.integers(0, 999, (count, 1)),
        "beyond doubles": 2**29 + rng.integers(-2, 2, (count, 4)),
    }[kind]


@pytest.mark.parametrize(
    "kind", ["scattered", "clustered", "tied", "of all lengths", "beyond doubles"]
)
def test_single_tree_matches_brute_force(kind):
    vectors = generate_vectors(kind, 2500)
    ids = np.random.default_rng(2).permutation(len(vectors)) - 100
    actual = BestFirstSearch(
        build_tree(ids, vectors), ids[:12], vectors[:12], k=7
    ).run()
    rows = list(zip(ids.tolist(), vectors.tolist()))
    assert to_multiset(zip(*actual)) == to_multiset(
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows[:12], 7)
    )


def test_prunes_most_inner_products_on_clustered_vectors():
    vectors = generate_vectors("clustered", 8000)
    ids = np.arange(len(vectors))
    pages = build_tree(ids, vectors)
    search = BestFirstSearch(pages, ids[:50], vectors[:50], k=10)
    search.run()
    assert max(len(page.targets) for page in pages) == LEAF_CAPACITY
    assert search.products < 0.5 * 50 * len(vectors)


@pytest.mark.parametrize("kind", ["scattered", "tied"])
def test_multiple_trees_and_query_blocks_match_brute_force(spark, kind):
    rows = list(enumerate(generate_vectors(kind, 700).tolist()))
    inputs = make_df(spark, VECTOR_SCHEMA, rows), make_df(
        spark, VECTOR_SCHEMA, rows[::20]
    )
    actual_df = top_inner_products(
        *inputs, k=20, rows_per_tree=250, queries_per_block=15
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_top_k(rows, rows[::20], 20)
    )


@pytest.mark.parametrize(
    ("kind", "k"),
    [("scattered", 5), ("tied", 5), ("beyond doubles", 5), ("of all lengths", 40)],
)
def test_three_pass_search_preserves_ties_even_if_first_pass_finds_fewer_than_k(
    spark, kind, k
):
    rows = list(enumerate(generate_vectors(kind, 600).tolist()))
    actual_df = top_inner_products(
        make_df(spark, VECTOR_SCHEMA, rows),
        make_df(spark, VECTOR_SCHEMA, rows[::20]),
        k,
        rows_per_tree=20,
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_top_k(rows, rows[::20], k))


def test_score_threshold_prunes_inner_products_and_results():
    vectors = generate_vectors("clustered", 8000)
    ids = np.arange(len(vectors))
    pages = build_tree(ids, vectors)
    baseline_search = BestFirstSearch(pages, ids[:50], vectors[:50], k=10)
    baseline_results = baseline_search.run()
    thresholds = baseline_results[2].reshape(50, 10)[:, 3]
    bounded_search = BestFirstSearch(pages, ids[:50], vectors[:50], 10, thresholds)
    assert to_multiset(zip(*bounded_search.run())) == to_multiset(
        row for row in zip(*baseline_results) if row[2] > thresholds[row[0]]
    )
    assert bounded_search.products < baseline_search.products


def test_groups_queries_by_direction():
    queries = np.array([[1, 0], [0, 900], [500, 1], [0, 2], [7, 1], [1, 30]])
    assert sorted(sorted(group) for group in group_similar_queries(queries, 3)) == [
        [0, 2, 4],
        [1, 3, 5],
    ]


@pytest.mark.parametrize("extreme", [-128, 128, -(2**15) - 1, 2**31])
def test_pages_preserve_components_at_integer_type_boundaries(spark, extreme):
    rows = [(1, [extreme, 127]), (2, [-1, 3])]
    queries = [(0, [2, 1])]
    actual_df = top_inner_products(
        make_df(spark, VECTOR_SCHEMA, rows), make_df(spark, VECTOR_SCHEMA, queries), k=2
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_top_k(rows, queries, 2))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.01]),
        (1, [0.5, -0.01]),
        (1, [0.0, 9.0]),
        (2, [1.0]),
        (3, []),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
    ]
    vectors_df = quantize(
        make_df(
            spark, "vec_id long, embedding array<float>", valid_rows + invalid_rows
        ),
        64,
    )
    vectors_df = with_conflicting_columns(vectors_df).selectExpr(
        "*", "0 AS tree", "0 AS block", "0 AS score"
    )
    quantized_rows = [(1, [32, -1]), (2, [64]), (3, []), (4, [64, 64, 64])]
    assert to_multiset(top_inner_products(vectors_df, vectors_df, k=5)) == to_multiset(
        brute_force_top_k(quantized_rows, quantized_rows, 5)
    )


def test_returns_no_results_for_empty_inputs_or_self_match(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(vectors_df, queries_df, k=3).collect() == []


def test_nearest_embeddings_match_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{small_dir}/embeddings.parquet'"
        )
        expected = connection.sql(TOP_INNER_PRODUCTS_SQL).to_arrow_table()
    assert_same_table(nearest_embeddings(spark, small_dir).toArrow(), expected)
