"""Tests that term history is the same with and without splitting a term's versions into time buckets."""

import pytest

from pricebook.queries.delivery import QueryContext
from pricebook.queries.sql import load_statement
from pricebook.reports.term_history import build_term_history
from tests.support import assert_same_table, get_physical_plan, run_sql


def test_terms_with_few_versions_are_shuffled_once(spark, hostile_dir):
    assert (
        get_physical_plan(
            build_term_history(QueryContext(spark, hostile_dir).erp)
        ).count("Exchange ")
        == 1
    )


@pytest.mark.parametrize(
    "versions_per_window", [0, 2, 10**9], ids=["all in blocks", "some", "none"]
)
def test_splitting_skewed_terms_preserves_history(
    spark, hostile_dir, versions_per_window
):
    history_df = build_term_history(
        QueryContext(spark, hostile_dir).erp, versions_per_window=versions_per_window
    )
    assert_same_table(
        history_df.toArrow(),
        run_sql(hostile_dir, load_statement("quote_terms_history")),
    )
