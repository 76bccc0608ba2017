"""Tests for feed pointers, the consumer replica, staged extracts and ledgers across runs and interruptions."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from pricebook.plans import export, ledgers, sync
from pricebook.plans.consumer import QuoteCopy
from pricebook.plans.run import Run, set_marks
from pricebook.sources.feed_addresses import FeedPointers
from tests.made_up import WATERMARK, NOW, make_single_quote_tables, write_input_tables
from tests.support import to_multiset

FEED = "product_quote"


@pytest.fixture
def run_on(spark, tmp_path):
    return lambda input_dir, run_time=NOW: Run.open(
        spark, input_dir, str(tmp_path / "store"), run_time
    )


@pytest.fixture
def addresses(spark, tmp_path):
    return FeedPointers(spark, str(tmp_path / "store" / "feeds"))


def stop(*_):
    raise KeyboardInterrupt


def test_feed_pointer_references_only_committed_deliveries_and_skips_none(
    run_on, addresses, tmp_path, monkeypatch
):
    input_dir = write_input_tables(
        tmp_path / "input", quote_price=[{"quote_price_id": 1}]
    )
    export.run_export(run_on(input_dir, WATERMARK), [FEED])
    first = addresses.current(FEED)
    assert (first.number, addresses.read(FEED, first).count()) == (1, 1)

    run = run_on(input_dir)
    with pytest.raises(KeyboardInterrupt), run.store.update() as txn:
        export.run_export(replace(run, store=txn), [FEED])
        stop()
    assert addresses.current(FEED) == first

    with pytest.raises(
        KeyboardInterrupt
    ), monkeypatch.context() as patch, run.store.update() as txn:
        export.run_export(replace(run, store=txn), [FEED])
        patch.setattr(FeedPointers, "publish", stop)
    assert addresses.current(FEED) == first
    set_marks(run_on(input_dir), sync=None, export=NOW)
    second = addresses.current(FEED)
    assert (second.number, addresses.read(FEED, second).count()) == (2, 0)


def test_consumer_applies_upserts_and_deletes_once_per_delivery(
    spark, run_on, addresses, tmp_path
):
    def sync_and_read_replica():
        replica = QuoteCopy(spark, str(tmp_path / "copy"), FEED)
        replica.catch_up(addresses)
        return to_multiset(replica.read(), "delivery", "sku", "discount")

    stored = [
        {"quote_price_id": 1, "expiration_date": WATERMARK},
        {"quote_price_id": 2, "sku": "B"},
    ]
    input_dir = write_input_tables(
        tmp_path / "input", **make_single_quote_tables(), quote_price=stored
    )
    export.run_export(run_on(input_dir, WATERMARK), [FEED])
    export.export_price_deletions(run_on(input_dir))
    assert sync_and_read_replica() == to_multiset([(1, "B", None)])

    # The deletion feed still lists A when the ERP sync reinserts it.
    sync.sync_quotes_incremental(run_on(input_dir))
    export.run_export(run_on(input_dir), [FEED])
    assert (
        sync_and_read_replica()
        == sync_and_read_replica()
        == to_multiset([(2, "A", 5), (1, "B", None)])
    )


def test_journal_retains_history_and_distinguishes_updated_from_unchanged_rows(
    run_on, tmp_path
):
    ledgers.journal_price_changes(
        run_on(
            write_input_tables(tmp_path / "first", **make_single_quote_tables()),
            WATERMARK,
        )
    )
    second_run = run_on(
        write_input_tables(
            tmp_path / "second",
            **make_single_quote_tables() | {"base_price": [{"raw_price": 20000}]}
        )
    )
    ledgers.journal_price_changes(second_run)
    journal_df = second_run.store.table("price_journal")
    assert to_multiset(
        journal_df,
        "synced_at",
        "table_name",
        "change",
        "old_price",
        "new_price",
        "kept_id = row_id",
    ) == to_multiset(
        [
            (WATERMARK, "list_price", "inserted", None, Decimal(1), None),
            (WATERMARK, "quote_price", "inserted", None, None, None),
            (NOW, "list_price", "updated", Decimal(1), Decimal(2), True),
            (NOW, "quote_price", "unchanged", None, None, True),
        ]
    )
    assert journal_df.select("table_name", "row_id").distinct().count() == 2


def test_rejected_line_is_marked_corrected_only_by_later_run(run_on, tmp_path):
    at_watermark = {"raw_update_day": 121160, "raw_update_clock": 120000}
    invalid_lines = [
        {"raw_quantity": 150},
        {"raw_quantity": 150},
        {"raw_update_day": 0, "raw_quantity": 200},
    ]
    input_dir = write_input_tables(
        tmp_path / "input",
        quote_line=[
            *invalid_lines,
            {},
            at_watermark,
            at_watermark | {"raw_discount": None},
        ],
    )
    for run_time in (WATERMARK, NOW, NOW, WATERMARK, NOW + timedelta(days=1)):
        ledgers.track_rejected_lines(run_on(input_dir, run_time))
    ledger_df = run_on(input_dir).store.table("rejected_line")
    assert to_multiset(
        ledger_df, "raw.q5qty", "problem", "rejected_at", "corrected_at"
    ) == to_multiset(
        [
            *[(150, "bad_quantity", WATERMARK, NOW)] * 2,
            (200, "bad_date", WATERMARK, None),
            (100, "no_amount", NOW, None),
        ]
    )
