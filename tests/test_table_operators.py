"""Tests for inserts, updates, deletes and per-group row selection."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricebook.functions.ranking import highest, lowest
from pricebook.operators.catalog import select_products
from pricebook.operators.groups import (
    top_row_per_group,
    drop_repeated_rows,
    filter_to_group_extreme,
    top_rows_with_ties,
)
from pricebook.operators.mutations import (
    DuplicateKeyError,
    insert_if_absent,
    update_matching,
    upsert,
)
from tests.made_up import MAX_LONG
from tests.support import to_multiset, make_df

KEY_VALUE_SCHEMA = "k int, v int"
few_examples = settings(max_examples=6, deadline=None, database=None)
values = st.none() | st.integers(0, 2)
tables = st.dictionaries(st.integers(0, 5), values)


@few_examples
@given(tables, tables)
def test_upsert_matches_dict_update_and_is_idempotent(spark, existing, changes):
    changes_df = make_df(spark, KEY_VALUE_SCHEMA, changes.items())
    upserted_df = upsert(
        make_df(spark, KEY_VALUE_SCHEMA, existing.items()), changes_df, ["k"]
    )
    assert (
        to_multiset(upserted_df)
        == to_multiset(upsert(upserted_df, changes_df, ["k"]))
        == to_multiset((existing | changes).items())
    )


def test_null_keys_never_conflict(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(None, 1), (None, 1)])
    assert upsert(df, df, ["k"]).count() == 4


def test_upsert_rejects_duplicate_source_keys(spark):
    with pytest.raises(DuplicateKeyError, match="'k': 1"):
        upsert(
            make_df(spark, KEY_VALUE_SCHEMA, []),
            make_df(spark, KEY_VALUE_SCHEMA, [(1, 1), (1, 1), (2, 1)]),
            ["k"],
        )


def test_insert_preserves_existing_rows_and_deduplicates_new_keys(spark):
    result_df = insert_if_absent(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]),
        make_df(spark, KEY_VALUE_SCHEMA, [(1, 9), (2, 9), (2, 9)]),
        ["k"],
    )
    assert to_multiset(result_df) == to_multiset([(1, 1), (2, 9)])


def test_update_can_set_null_and_respects_condition(spark):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, 1), (2, 2), (3, 1)])
    updates_df = make_df(spark, "k int, new int", [(1, None), (2, 7)])
    assert to_multiset(
        update_matching(target_df, updates_df, ["k"], {"v": "new"}, "v = 1")
    ) == to_multiset([(1, None), (2, 2), (3, 1)])


def test_drops_all_copies_of_duplicate_rows(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, None), (1, None), (1, 1), (None, None)])
    assert to_multiset(drop_repeated_rows(df)) == to_multiset([(1, 1), (None, None)])


@few_examples
@given(st.lists(st.tuples(st.integers(0, 3), values, values), min_size=8, max_size=30))
def test_single_pass_ranking_matches_sequential_filtering(spark, rows):
    df = make_df(spark, "k int, a int, b int", rows)
    criteria = [highest("a"), lowest("b")]
    sequential_df = filter_to_group_extreme(
        filter_to_group_extreme(df, ["k"], criteria[0]), ["k"], criteria[1]
    )
    top_rows_df = top_rows_with_ties(df, ["k"], criteria)
    assert to_multiset(top_rows_df.dropna()) == to_multiset(sequential_df)
    assert to_multiset(top_row_per_group(df, ["k"], criteria)) == to_multiset(
        top_rows_df.distinct()
    )


def test_top_row_per_group_handles_extreme_values(spark):
    df = make_df(
        spark,
        "k int, v long",
        [(1, -MAX_LONG - 1), (1, None), (2, MAX_LONG), (2, -MAX_LONG - 1)],
    )
    assert to_multiset(top_row_per_group(df, ["k"], [highest("v")])) == to_multiset(
        [(1, -MAX_LONG - 1), (2, MAX_LONG)]
    )


def test_selects_products_by_code_when_discontinued_column_is_missing(spark):
    archive_df = make_df(
        spark,
        "product string, product_type string",
        [("A", "S"), ("A", "P"), ("B", "S")],
    )
    codes_df = make_df(spark, "product string", [("A",), ("A",)])
    selected_df = select_products(
        archive_df, ["product", "discontinued"], product_type="S", codes=codes_df
    )
    assert to_multiset(selected_df) == to_multiset([("A", None)])
