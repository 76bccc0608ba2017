"""Tests for atomic store updates and the session-configured checkpoint directory."""

from decimal import Decimal
from types import SimpleNamespace

import pytest

from pricebook.operators.mutations import DuplicateKeyError
from pricebook.runtime import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    new_scratch_path,
    session_settings,
)
from pricebook.sources.manifest import ConcurrentUpdateError
from pricebook.sources.schemas import QUOTE_KEY, QUOTE_ITEM_KEY, STORE_TABLES
from pricebook.sources.store import Draft, Store
from tests.made_up import NOW, write_input_tables
from tests.support import to_multiset, make_df, get_physical_plan


@pytest.fixture
def open_store(spark, tmp_path):
    quotes = [
        {"quote_price_id": 7, "sku": "A", "discount": Decimal(5)},
        {"quote_price_id": 8, "sku": "B", "discount": Decimal(5)},
        {"quote_price_id": 9, "sku": "A", "is_dummy": True},
    ]
    snapshot = write_input_tables(
        tmp_path / "snapshot", ship_to=[{"st": 1}, {"st": 2}], quote_price=quotes
    )
    return lambda: Store(spark, str(tmp_path / "store"), snapshot)


def test_update_reads_own_writes_and_is_isolated_until_commit(open_store):
    with open_store().update() as draft:
        draft.write(ship_to=draft.table("ship_to").filter("st = 1"))
        draft.set_mark("sync", NOW)
        assert draft.table("ship_to").count() == 1
        assert (open_store().table("ship_to").count(), open_store().mark("sync")) == (
            2,
            None,
        )
    assert (open_store().table("ship_to").count(), open_store().mark("sync")) == (
        1,
        NOW,
    )


def test_failed_update_rolls_back(open_store):
    with pytest.raises(KeyboardInterrupt), open_store().update() as draft:
        draft.write(ship_to=draft.table("ship_to").filter("false"))
        draft.set_mark("sync", NOW)
        raise KeyboardInterrupt
    assert (open_store().table("ship_to").count(), open_store().mark("sync")) == (
        2,
        None,
    )


def test_second_commit_of_concurrent_updates_is_rejected(open_store):
    with pytest.raises(ConcurrentUpdateError), open_store().update() as outer_draft:
        outer_draft.set_mark("sync", NOW)
        with open_store().update() as inner_draft:
            inner_draft.set_mark("export", NOW)
    assert list(open_store().marks) == ["export"]


def test_merge_overwrites_with_nulls_preserves_ids_and_generates_unique_ids_across_quote_tables(
    open_store,
):
    store = open_store()
    changes_df = (
        store.table("quote_price")
        .filter("sku = 'A'")
        .selectExpr("* EXCEPT (quote_price_id, discount)")
    )
    changes_df = changes_df.selectExpr(
        "* EXCEPT (sku)", "explode(array('A', 'C')) AS sku", "decimal(NULL) AS discount"
    )
    with store.update() as draft:
        run_in_parallel(
            store.spark,
            lambda: draft.merge("quote_price", changes_df, QUOTE_KEY),
            lambda: draft.merge("dummy_quote_price", changes_df, QUOTE_ITEM_KEY),
        )
    merged = to_multiset(
        store.table("quote_price"), "sku", "discount", "least(quote_price_id, 10)"
    )
    assert merged == to_multiset([("A", None, 7), ("B", 5, 8), ("C", None, 10)])
    assert (
        store.paired_table("quote_price").select("quote_price_id").distinct().count()
        == 5
    )


def test_single_quote_merge_rewrites_only_one_file(spark, open_store):
    store = open_store()
    template_df = store.table("quote_price").filter("sku = 'A'")
    quotes_df = template_df.selectExpr(
        "* EXCEPT (quote_number)", "explode(sequence(2L, 20000L)) AS quote_number"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), store.update() as draft:
        draft.append("quote_price", quotes_df)
    paths_before = set(store.paths("tables/quote_price"))
    with store.update() as draft:
        draft.merge(
            "quote_price",
            quotes_df.filter("quote_number = 77").replace("A", "C", "quote_status"),
            QUOTE_KEY,
        )
    assert (
        len(paths_before) > 4
        and len(paths_before - set(store.paths("tables/quote_price"))) == 1
    )
    assert to_multiset(
        store.table("quote_price").groupBy("quote_status").count()
    ) == to_multiset([("A", 20_000), ("C", 1)])


def test_rejected_rows_from_earlier_runs_are_retained(spark, open_store):
    for keys in ([1], [], [2]):
        with open_store().update() as draft:
            draft.set_aside("ship_to_list", make_df(spark, "key int", zip(keys)))
    assert to_multiset(
        open_store().rejected("ship_to_list"), "key", "store_version"
    ) == to_multiset([(1, 1), (2, 3)])


def test_merge_with_duplicate_keys_leaves_store_unchanged(open_store):
    with pytest.raises(DuplicateKeyError), open_store().update() as draft:
        df = draft.table("quote_price")
        draft.merge("quote_price", df.union(df), QUOTE_KEY)
    assert open_store().version == 0


def test_write_rejects_missing_column(open_store):
    with pytest.raises(ValueError, match="status"), open_store().update() as draft:
        draft.write(ship_to=draft.table("ship_to").drop("status"))


def test_store_without_snapshot_returns_empty_table_with_schema(spark, tmp_path):
    df = Store(spark, str(tmp_path)).table("quote_price")
    assert (df.schema, df.count()) == (STORE_TABLES["quote_price"], 0)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(cluster_session)


def test_merge_shuffles_changed_and_unchanged_rows_once_and_keeps_min_id(
    spark, tmp_path, monkeypatch
):
    quotes = [
        {"quote_price_id": row_id, "sku": sku}
        for row_id, sku in ((7, "A"), (5, "A"), (6, "B"))
    ]
    store = Store(
        spark,
        str(tmp_path / "store"),
        write_input_tables(tmp_path / "snapshot", quote_price=quotes),
    )
    changes_df = (
        store.table("quote_price")
        .filter("sku = 'B'")
        .selectExpr("* EXCEPT (sku)", "stack(2, 'A', 'C') AS sku")
    )
    plans = []
    original_write_files = Draft._write_files

    def write_files_spy(draft, name, df):
        plans.append(get_physical_plan(df))
        return original_write_files(draft, name, df)

    monkeypatch.setattr(Draft, "_write_files", write_files_spy)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), store.update() as draft:
        draft.merge("quote_price", changes_df, QUOTE_KEY)
    assert [plan.count("partitioning(") for plan in plans] == [1, 1]
    assert to_multiset(
        store.table("quote_price"), "sku", "least(quote_price_id, 8)"
    ) == to_multiset([("A", 5), ("B", 6), ("C", 8)])
