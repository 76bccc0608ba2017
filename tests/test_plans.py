"""Tests that physical plans avoid Python workers and Cartesian products and use predicate pushdown."""

import re

import pytest

from pricebook.queries import audits, prices, quotes
from pricebook.runtime import session_settings
from pricebook.sources.tables import write_table
from tests.support import find_fan_out_buffering_operators, get_physical_plan

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


def get_query_plan(spark, query, input_dir):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        return get_physical_plan(query(spark, input_dir))


@pytest.mark.parametrize(
    "query",
    [
        quotes.resolve_quotes,
        quotes.quote_candidates,
        audits.quote_policy_funnel,
        audits.quotes_lost_to_repeats,
        audits.quote_amount_outliers,
        prices.list_price_timeline,
        prices.price_at_action_time,
        prices.line_price_index,
        prices.best_customer_prices,
        prices.competing_quotes,
        prices.expiring_quotes,
        prices.daily_quotes_in_force,
        prices.quantity_break_ladders,
    ],
)
def test_large_table_plans_avoid_unscalable_operators(spark, hostile_dir, query):
    plan = get_query_plan(spark, query, hostile_dir)
    for operator in (
        "Broadcast",
        "CartesianProduct",
        "SinglePartition",
        "Python",
        "InPandas",
        "InArrow",
    ):
        assert operator not in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (quotes.resolve_quotes, "GreaterThanOrEqual(q5efdj,121166)"),
        (quotes.resolve_quotes, "StringContains(q5ctr,CN)"),
        (quotes.changed_quote_lines, "GreaterThan(q5upmj,121160)"),
        (prices.list_price_timeline, "EqualTo(bpcgid,20316)"),
        (prices.quotes_above_list, "EqualTo(quote_status,A)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, hostile_dir, query, pushed):
    assert pushed in get_query_plan(spark, query, hostile_dir)


def test_resolve_quotes_limits_shuffle_count_for_large_tables(spark, hostile_dir):
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        resolved_df = quotes.resolve_quotes(spark, hostile_dir)
        resolved_df.collect()
        final_plan = get_physical_plan(resolved_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"- Exchange ", final_plan)) <= 19


def test_scans_prune_unused_columns(spark, hostile_dir):
    assert "ReadSchema: struct<q5litm:string>" in get_query_plan(
        spark, prices.frequent_quoted_skus, hostile_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.quote_policy_funnel,
        audits.quote_tie_conflicts,
        quotes.pick_winning_quotes,
        quotes.apply_quote_precedence,
        audits.quote_precedence_overrides,
        audits.quotes_lost_to_repeats,
        audits.reconcile_stored_quotes,
        quotes.resolve_quotes,
    ],
)
def test_tasks_do_not_buffer_fan_out_rows(spark, hostile_dir, query, monkeypatch):
    plans = []

    def write_table_spy(df, folder):
        plans.append(get_physical_plan(df))
        return write_table(df, folder)

    monkeypatch.setattr("pricebook.sources.tables.write_table", write_table_spy)
    plans.append(get_query_plan(spark, query, hostile_dir))
    assert find_fan_out_buffering_operators("\n".join(plans)) == set()
