"""Tests that jobs scan shared inputs once and write the same output as running their steps separately."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from pricebook.plans import cycle, ledgers, quote_sync, sync
from pricebook.plans.run import DUMMY_SYNC, SYNC
from pricebook.queries.delivery import QueryContext
from pricebook.rules import Rules
from tests.made_up import WATERMARK, make_single_quote_tables, write_input_tables
from tests.support import to_multiset, get_physical_plan

# Each of the two syncs has a quote type that the other lacks.
OVERLAPPING_TYPES = Rules(quote_types=("F", "E", "D"), dummy_quote_types=("D", "P"))


@pytest.fixture
def scanned_columns(monkeypatch):
    """Record the columns of each file scan in the physical plans of Parquet writes."""
    scans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        for columns in re.findall(
            r"FileScan \w+ \[(.*?)\]", get_physical_plan(writer._df)
        ):
            scans.append(set(re.findall(r"(\w+)#", columns)))
        return original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return scans


def collect_stored_and_rejected_quotes(run):
    stored_dfs = [
        run.store.table(name).drop("quote_price_id")
        for name in ("quote_price", "dummy_quote_price")
    ]
    return [
        to_multiset(df)
        for df in (
            *stored_dfs,
            *map(run.store.rejected, ("quote_line", "dummy_quote_line")),
        )
    ]


def test_journal_scans_shared_inputs_once_and_matches_separate_syncs(
    spark, hostile_dir, scanned_columns
):
    combined_run, separate_run = (
        replace(QueryContext(spark, hostile_dir).first_run(), rules=OVERLAPPING_TYPES)
        for _ in range(2)
    )
    ledgers.journal_price_changes(combined_run)
    assert sum("q5qty" in columns for columns in scanned_columns) == 3
    assert sum("ibsrp3" in columns for columns in scanned_columns) == 1
    assert {"quote_price_id", "is_dummy"} not in scanned_columns

    with separate_run.store.update() as draft:
        replace(separate_run, store=draft).steps(
            quote_sync.sync_quotes_full, quote_sync.sync_dummy_quotes
        )
    expected = collect_stored_and_rejected_quotes(separate_run)
    assert (
        all(expected) and collect_stored_and_rejected_quotes(combined_run) == expected
    )


def test_initial_load_scans_shared_inputs_once(spark, tmp_path, scanned_columns):
    keys = {"sku": "A", "ship_to": "10"}
    for key_type, key in keys.items():
        (tmp_path / key_type).write_text(key)
    run = QueryContext(
        spark, write_input_tables(tmp_path / "delivery", **make_single_quote_tables())
    ).first_run()
    cycle.run_initial_load(
        run, {key_type: str(tmp_path / key_type) for key_type in keys}
    )
    assert sum("q5qty" in columns for columns in scanned_columns) == 3
    assert sum("ibsrp3" in columns for columns in scanned_columns) == 1
    assert [
        sum(row_counts.values())
        for row_counts in collect_stored_and_rejected_quotes(run)
    ] == [1, 0, 0, 0]


def test_incremental_sync_matches_running_steps_separately(spark, hostile_dir):
    combined_run, separate_run = (
        replace(QueryContext(spark, hostile_dir).next_run(), rules=OVERLAPPING_TYPES)
        for _ in range(2)
    )
    assert (
        combined_run.store.mark(SYNC)
        == combined_run.store.mark(DUMMY_SYNC)
        == WATERMARK
    )
    sync.run_sync(combined_run)

    with separate_run.store.update() as draft:
        replace(separate_run, store=draft).steps(
            sync.sync_product_status, sync.sync_ship_to_status
        )
        replace(separate_run, store=draft).steps(
            quote_sync.sync_quotes_incremental, quote_sync.sync_dummy_quotes
        )
    expected = collect_stored_and_rejected_quotes(separate_run)
    assert (
        all(expected) and collect_stored_and_rejected_quotes(combined_run) == expected
    )


def test_syncs_with_different_watermarks_do_not_share_inputs(spark, tmp_path):
    run = QueryContext(
        spark, write_input_tables(tmp_path, **make_single_quote_tables())
    ).first_run()
    with run.store.update() as draft:
        draft.set_mark(DUMMY_SYNC, WATERMARK)
    assert quote_sync.prepare_shared_inputs(run) is None


def test_generated_ids_increase_across_appends_within_one_update(spark, tmp_path):
    run = QueryContext(
        spark, write_input_tables(tmp_path, quote_price=[{"quote_price_id": -7}])
    ).first_run()
    quote_df = run.store.table("quote_price")
    with run.store.update() as draft:
        assert (
            draft.highest_id("quote_price"),
            draft.highest_id("dummy_quote_price"),
        ) == (-7, None)
        ids = [
            draft.append("quote_price", quote_df).first().quote_price_id
            for _ in range(2)
        ]
        assert -7 < ids[0] < ids[1] == draft.highest_id("quote_price")
