"""Test that the full SKU, account and quote status tables are never broadcast, regardless of file size."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from pricebook.operators.quote_resolution import materialize_scope, get_sku_level_terms
from pricebook.plans import cycle
from pricebook.queries import audits, quotes, syncs
from pricebook.queries.delivery import QueryContext
from pricebook.runtime import session_settings
from tests.made_up import make_single_quote_tables, write_input_tables
from tests.support import get_physical_plan

# Expected broadcasts: there are few product lines, and syncing a few quotes should not shuffle every quote line.
PRODUCT_LINES = ("LeftOuter", "ppl")
SELECTED_QUOTES = ("LeftSemi", "quote_number", "quote_type")


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def find_broadcast_joins(*plans):
    """Return the join type and join keys of each ``skew_aware_join`` planned as a broadcast join."""
    joins = re.findall(
        r"BroadcastHashJoin (.*_other_.*)\], (\w+), Build", "\n".join(plans)
    )
    return {
        (join_type, *sorted(set(re.findall(r"_other_(\w+)", join_keys))))
        for join_keys, join_type in joins
    }


@pytest.mark.parametrize(
    "query",
    [
        audits.quote_precedence_overrides,
        audits.quotes_lost_to_repeats,
        audits.reconcile_stored_quotes,
        quotes.resolve_quotes,
    ],
)
def test_quote_resolution_does_not_broadcast_master_data(
    spark, hostile_dir, written_plans, query
):
    plan = get_physical_plan(query(spark, hostile_dir))
    assert find_broadcast_joins(plan, *written_plans) == {
        PRODUCT_LINES,
        SELECTED_QUOTES,
    }


def test_initial_load_does_not_broadcast_master_data(spark, written_plans, tmp_path):
    seed_keys = {"sku": "A", "line": "L1", "ship_to": "10"}
    for kind, key in seed_keys.items():
        (tmp_path / kind).write_text(key)
    run = QueryContext(
        spark, write_input_tables(tmp_path / "delivery", **make_single_quote_tables())
    ).first_run()
    cycle.run_initial_load(run, {kind: str(tmp_path / kind) for kind in seed_keys})
    newly_flagged_joins = {("LeftOuter", "product"), ("LeftAnti", "product")}
    assert find_broadcast_joins(*written_plans) == {
        PRODUCT_LINES,
        SELECTED_QUOTES,
        *newly_flagged_joins,
    }


def test_small_quote_selection_is_broadcast_regardless_of_ship_to_count(
    spark, tmp_path
):
    ship_tos = [{"st": st} for st in range(5000)]
    assignments = [{"account": row["st"]} for row in ship_tos]
    tables = make_single_quote_tables() | {
        "ship_to": ship_tos,
        "address_book": ship_tos,
        "quote_customer": assignments,
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        scope, _ = materialize_scope(
            QueryContext(spark, write_input_tables(tmp_path, **tables)).open_quotes()
        )
        assert find_broadcast_joins(get_physical_plan(get_sku_level_terms(scope))) == {
            SELECTED_QUOTES
        }


def test_backfill_does_not_broadcast_stored_quotes(spark, hostile_dir, written_plans):
    syncs.backfill_new_scope(spark, hostile_dir)
    new_scope_joins = {("LeftOuter", "sku"), ("LeftSemi", "st")}
    assert find_broadcast_joins(*written_plans) == {
        PRODUCT_LINES,
        SELECTED_QUOTES,
        *new_scope_joins,
    }
