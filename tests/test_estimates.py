"""Tests that approximate aggregates stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from pricebook.functions.sketches import approx_distinct_count
from pricebook.queries import audits, prices
from pricebook.queries.sql import load_statement
from pricebook.reports.estimates import PERCENTILES
from tests.support import to_multiset, run_sql


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, key):
    return {tuple(row[name] for name in key): row for row in table.to_pylist()}


@pytest.mark.parametrize(
    ("query", "exact", "key"),
    [
        (audits.profile_erp_tables, "exact_erp_profile", ["table_name", "column_name"]),
        (prices.approx_quote_reach, "exact_quote_reach", ["ppl"]),
    ],
)
def test_distinct_counts_are_within_tolerance_and_other_metrics_are_exact(
    spark, tables, query, exact, key
):
    actual = index_by_key(query(spark, tables).toArrow(), key)
    expected = index_by_key(run_sql(tables, load_statement(exact)), key)
    assert actual.keys() == expected.keys()
    for group, row in expected.items():
        assert actual[group] == {
            name: (
                pytest.approx(value, rel=0.05, abs=3)
                if name.startswith("approx_")
                else value
            )
            for name, value in row.items()
        }


def test_high_cardinality_distinct_count_is_within_tolerance(spark):
    estimate = (
        spark.range(2_000_000).selectExpr(approx_distinct_count("id DIV 2")).first()[0]
    )
    assert estimate == pytest.approx(1_000_000, rel=0.03)


def test_percentiles_are_observed_discounts_within_rank_tolerance(spark, tables):
    key = ["quote_type", "effective_year"]
    actual = index_by_key(
        prices.approx_discount_quantiles(spark, tables).toArrow(), key
    )
    groups = index_by_key(run_sql(tables, load_statement("sorted_discounts")), key)
    assert actual.keys() == groups.keys()
    for group, row in actual.items():
        values = groups[group]["discounts"]
        assert row["line_count"] == len(values)
        for percentile in PERCENTILES:
            value = row[f"p{percentile}"]
            target_rank = percentile / 100 * len(values)
            tolerance = 0.01 * len(values) + 1
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= target_rank
                <= bisect_right(values, value) + tolerance
            )


def test_profiles_empty_tables(spark, empty_dir):
    profile_df = audits.profile_erp_tables(spark, empty_dir)
    assert to_multiset(profile_df.drop("table_name", "column_name")) == to_multiset(
        [(0, 0, 0, 0)] * 32
    )
