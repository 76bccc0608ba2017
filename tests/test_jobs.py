"""Tests for jobs across multiple runs: watermarks, failures, restarts and idempotency."""

import logging
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from pricebook.plans import cleanup, cycle, quote_sync, seed, sync
from pricebook.plans.ingest import ingest_quote_lines
from pricebook.plans.run import DUMMY_SYNC, EXPORT, SYNC, Run, set_marks
from pricebook.sources.erp import Erp
from pricebook.sources.tables import write_table
from tests.made_up import WATERMARK, NOW, make_single_quote_tables, write_input_tables
from tests.support import to_multiset

TOMORROW = NOW + timedelta(days=1)


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a factory that reopens the same store for each run, as a separate process would."""
    return lambda input_dir, run_time=NOW: Run.open(
        spark, input_dir, str(tmp_path / "store"), run_time
    )


def write_text_file(path, text):
    path.write_bytes(text.encode())
    return str(path)


def test_initial_load_followed_by_daily_cycle(run_on, tmp_path, caplog):
    sku_rows = [{"sku": "A"}, {"sku": "B"}]
    tables = make_single_quote_tables() | {
        "item_branch": sku_rows,
        "base_price": sku_rows,
        "quote_line": sku_rows,
    }
    key_lists = {"sku": "A\r\nB", "line": "", "ship_to": "10\r\n"}
    first_run = run_on(write_input_tables(tmp_path / "first", **tables))
    with caplog.at_level(logging.INFO, "pricebook"):
        cycle.run_initial_load(
            first_run,
            {
                kind: write_text_file(tmp_path / kind, text)
                for kind, text in key_lists.items()
            },
        )
    assert to_multiset(
        first_run.store.feed("product_quote"), "sku", "discount"
    ) == to_multiset([("A", 5), ("B", 5)])
    assert first_run.store.mark(SYNC) == first_run.store.mark(EXPORT) == NOW
    assert "2 tracked SKUs and 0 tracked lines for 1 active ship-tos" in caplog.text

    # Overnight, B is discontinued and A gets a quote line effective earlier than the stored one.
    change = {"raw_discount": 700000, "raw_effective": 120001, "raw_update_day": 121167}
    tables |= {
        "item_branch": [{"sku": "A"}],
        "quote_line": [*sku_rows, change, change | {"raw_quantity": 50}],
    }
    second_run = run_on(write_input_tables(tmp_path / "second", **tables), TOMORROW)
    cycle.run_daily_cycle(second_run)
    store = second_run.store
    assert to_multiset(
        store.table("quote_price"), "sku", "discount", "updated_date"
    ) == to_multiset([("A", 7, TOMORROW)])
    assert to_multiset(store.table("product_discontinued"), "product") == to_multiset(
        [("B",)]
    )
    assert to_multiset(store.table("list_price"), "sku") == to_multiset([("A",)])
    assert to_multiset(store.rejected("quote_line"), "raw_quantity") == to_multiset(
        [(50,)]
    )
    assert store.mark(SYNC) == store.mark(EXPORT) == TOMORROW


def test_rerunning_initial_load_does_not_restore_archived_skus(
    run_on, empty_dir, tmp_path
):
    for _ in range(2):
        cycle.run_initial_load(
            run_on(empty_dir), {"sku": write_text_file(tmp_path / "skus", "unsold")}
        )
        assert to_multiset(
            run_on(empty_dir).store.paired_table("product"), "product", "archived"
        ) == to_multiset([("unsold", True)])


def test_failed_export_preserves_watermark_skips_cleanup_and_is_resumable(
    run_on, tmp_path
):
    expired_change = {"raw_update_day": 121161, "raw_expiry": 121100}
    tables = make_single_quote_tables() | {
        "quote_line": [expired_change],
        "base_price": [{"raw_effective": 0}],
    }
    incomplete_dir = tmp_path / "incomplete"
    incomplete_dir.mkdir()
    complete_dir = write_input_tables(tmp_path / "complete", **tables)
    for file in (tmp_path / "complete").iterdir():
        if file.stem != "research_group_link":
            (incomplete_dir / file.name).write_bytes(file.read_bytes())

    set_marks(run_on(complete_dir), sync=WATERMARK, export=WATERMARK)
    with pytest.raises(AnalysisException, match="research_group_link"):
        cycle.run_daily_cycle(run_on(str(incomplete_dir)))
    store = run_on(complete_dir).store
    assert (
        store.mark(SYNC),
        store.mark(EXPORT),
        store.table("quote_price").count(),
    ) == (NOW, WATERMARK, 1)
    assert not any(output.startswith("feeds/") for output in store.outputs)

    cycle.run_daily_cycle(run_on(complete_dir))
    store = run_on(complete_dir).store
    assert (
        store.feed("product_quote").count(),
        store.table("quote_price").count(),
    ) == (1, 0)
    # A price with a null effective date matches no stored row, so rerunning the sync would have duplicated it.
    assert store.table("list_price").count() == 1


def test_catch_up_matches_running_each_sync_on_schedule(spark, run_on, tmp_path):
    changes = [
        {
            "raw_update_day": 121165,
            "raw_update_clock": 195959,
            "raw_discount": 100000,
            "raw_effective": 121100,
        },
        {"raw_update_day": 121165, "raw_update_clock": 120000, "raw_quantity": 500},
        {"raw_update_day": 121165, "raw_update_clock": 200000, "raw_discount": 900000},
    ]
    watermark = NOW - timedelta(days=2)
    set_marks(run_on(None), sync=watermark, export=None)
    for run_time, visible_changes in (
        (NOW - timedelta(days=1), changes[:2]),
        (NOW, changes),
    ):
        input_dir = write_input_tables(
            tmp_path / str(len(visible_changes)),
            **make_single_quote_tables() | {"quote_line": visible_changes},
        )
        quote_sync.sync_quotes_incremental(run_on(input_dir, run_time))

    late_run = Run.open(spark, input_dir, str(tmp_path / "late"), NOW)
    set_marks(late_run, sync=watermark, export=None)
    quote_sync.catch_up_daily_syncs(late_run)
    on_time_df, caught_up_df = (
        run.store.table("quote_price").drop("quote_price_id")
        for run in (run_on(input_dir), late_run)
    )
    assert to_multiset(caught_up_df) == to_multiset(on_time_df)
    assert to_multiset(caught_up_df, "min_order_quantity", "discount") == to_multiset(
        [(1, 9), (5, 5)]
    )
    assert (late_run.store.mark(SYNC), late_run.store.mark(DUMMY_SYNC)) == (
        NOW,
        watermark,
    )


def test_daily_start_times_include_only_syncs_after_watermark():
    assert quote_sync.get_daily_start_times(WATERMARK, NOW) == [
        datetime(2021, 6, day, 20) for day in range(9, 16)
    ]
    assert quote_sync.get_daily_start_times(NOW - timedelta(days=1), NOW) == [NOW]
    assert (
        quote_sync.get_daily_start_times(NOW, NOW)
        == quote_sync.get_daily_start_times(TOMORROW, NOW)
        == []
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (cleanup.run_cleanup, cleanup.CLEANED_TABLES),
        (quote_sync.sync_quotes_full, ["quote_price"]),
        (quote_sync.sync_quotes_incremental, ["quote_price"]),
        (quote_sync.sync_dummy_quotes, ["dummy_quote_price"]),
        (quote_sync.sync_quote_assignments, ["quote_price"]),
        (quote_sync.backfill_new_scope, ["quote_price"]),
        (quote_sync.refresh_quote_status, ["quote_price", "dummy_quote_price"]),
        (sync.sync_product_status, ["product", "product_discontinued"]),
    ],
)
def test_job_is_idempotent(run_on, hostile_dir, job, tables):
    def snapshot_tables():
        return {
            name: to_multiset(run_on(hostile_dir).store.table(name)) for name in tables
        }

    set_marks(run_on(hostile_dir), sync=WATERMARK, export=WATERMARK)
    before = snapshot_tables()
    job(run_on(hostile_dir))
    after_first_run = snapshot_tables()
    set_marks(run_on(hostile_dir), sync=WATERMARK, export=WATERMARK)
    job(run_on(hostile_dir))
    assert before != after_first_run == snapshot_tables()


def test_noop_sync_and_repeated_cleanup_write_no_price_files(run_on, tmp_path):
    stored = [
        {"quote_price_id": 1, "sku": "B"},
        {"quote_price_id": 2, "sku": "C", "expiration_date": WATERMARK},
    ]
    input_dir = write_input_tables(
        tmp_path / "input",
        **make_single_quote_tables(),
        quote_price=stored,
        list_price=[{"list_price_id": 1}],
    )
    paths_per_run = []
    for run_time in (NOW, TOMORROW):
        run = run_on(input_dir, run_time)
        quote_sync.sync_quotes_incremental(run)
        cleanup.run_cleanup(run)
        paths_per_run.append(
            [
                run.store.paths(f"tables/{name}")
                for name in ("quote_price", "list_price")
            ]
        )
        assert to_multiset(run.store.table("quote_price"), "sku") == to_multiset(
            [("A",), ("B",)]
        )
    assert paths_per_run[0] == paths_per_run[1]


def test_sync_preserves_current_price_when_effective_dates_tie(run_on, tmp_path):
    start = datetime(2021, 1, 1)
    erp_end = datetime(2022, 1, 1, 23, 59, 59)
    stored = [
        {
            "list_price_id": price_id,
            "list_price": Decimal(price_id),
            "effective_date": start,
            "expiration_date": end,
        }
        for price_id, end in ((1, erp_end), (2, erp_end), (3, TOMORROW))
    ]
    run = run_on(
        write_input_tables(
            tmp_path / "input", **make_single_quote_tables(), list_price=stored
        )
    )
    sync.sync_list_prices(run)
    # The highest ID breaks effective date ties, so a new ID for the synced row would change the current price.
    assert to_multiset(
        run.store.table("list_price"), "list_price_id", "updated_by"
    ) == to_multiset([(1, "System"), (3, "clerk")])


def test_status_refresh_sets_updated_by_only_on_changed_rows(run_on, tmp_path):
    stored = [
        {"quote_price_id": 1},
        {"quote_price_id": 2, "sku": "B", "quote_status": "C"},
    ]
    run = run_on(
        write_input_tables(
            tmp_path / "input",
            quote_header=[{"quote_status": "C "}],
            quote_price=stored,
        )
    )
    quote_sync.refresh_quote_status(run)
    assert to_multiset(
        run.store.table("quote_price"), "quote_price_id", "quote_status", "updated_by"
    ) == to_multiset([(1, "C", "System"), (2, "C", "clerk")])


def test_row_with_null_price_is_rejected(run_on, tmp_path):
    prices = [
        {"raw_price": None, "raw_update_day": 121100},
        {"raw_price": 20000},
        {"raw_price": 30000},
    ]
    run = run_on(
        write_input_tables(tmp_path / "input", product=[{}], base_price=prices)
    )
    sync.sync_list_prices(run)
    assert to_multiset(run.store.table("list_price"), "list_price") == to_multiset(
        [(Decimal(2),)]
    )
    assert to_multiset(
        run.store.rejected("base_price"), "raw_update_day"
    ) == to_multiset([(121100,)])


def test_retention_cutoff_is_clamped_to_last_day_of_short_month(run_on, tmp_path):
    cutoff = datetime(2021, 2, 28, 10)
    actions = [
        {"updated_date": updated_at}
        for updated_at in (cutoff - timedelta(seconds=1), cutoff, None)
    ]
    run = run_on(
        write_input_tables(tmp_path / "input", product_action=actions),
        datetime(2021, 5, 31, 10),
    )
    cleanup.archive_old_actions(run)
    assert to_multiset(
        run.store.table("product_action"), "updated_date"
    ) == to_multiset([(cutoff,), (None,)])
    assert run.store.table("product_action_backup").count() == 1


def test_seeding_inserts_missing_keys_and_rejects_invalid_keys(run_on, tmp_path):
    run = run_on(
        write_input_tables(
            tmp_path / "input",
            product=[{"discontinued": True}],
            ship_to=[{"status": "X"}],
        )
    )
    seed.seed_master_data(
        run,
        "sku",
        write_text_file(
            tmp_path / "skus", f"A\r\n 001\u3000\r\n\r\n001\n\t1\r{'x' * 26}"
        ),
    )
    seed.seed_master_data(
        run,
        "ship_to",
        write_text_file(
            tmp_path / "ship_tos", f"10\r\n011\r\n11\r\n1.5\r\nabc\r\n{2**63}"
        ),
    )
    products_df = run.store.table("product")
    assert to_multiset(products_df, "product", "discontinued") == to_multiset(
        [("A", True), ("001", False), ("1", False)]
    )
    assert to_multiset(run.store.table("ship_to"), "st", "status") == to_multiset(
        [(10, "X"), (11, "S")]
    )
    assert to_multiset(run.store.rejected("sku_list"), "problem") == to_multiset(
        [("long_code",)]
    )
    assert to_multiset(run.store.rejected("ship_to_list"), "key") == to_multiset(
        [("1.5",), ("abc",), (str(2**63),)]
    )


def test_quarantine_preserves_raw_values(spark, tmp_path):
    invalid_line = {"sku": "B  ", "raw_quantity": 150, "raw_effective": 0}
    input_dir = write_input_tables(tmp_path / "input", quote_line=[{}, invalid_line])
    valid_df, quarantine_df = ingest_quote_lines(
        Erp.from_folder(spark, input_dir), str(tmp_path / "ingested")
    )
    assert to_multiset(valid_df, "sku") == to_multiset([("A",)])
    assert to_multiset(
        quarantine_df, "problem", "raw.q5litm", "raw.q5qty"
    ) == to_multiset([("bad_quantity", "B  ", 150)])


@pytest.mark.parametrize(
    "job", [quote_sync.sync_quotes_incremental, quote_sync.catch_up_daily_syncs]
)
def test_only_quotes_with_changed_lines_are_routed_to_ship_tos(
    run_on, tmp_path, monkeypatch, job
):
    quotes = [{"quote_number": number} for number in (1, 2, 3)]
    change = {"quote_number": 2, "raw_update_day": 121161}
    tables = make_single_quote_tables() | {
        "quote_header": quotes,
        "quote_customer": quotes,
        "quote_line": [*quotes, change],
    }
    run = run_on(write_input_tables(tmp_path / "input", **tables))
    written_tables = []

    def write_table_spy(df, folder):
        table = write_table(df, folder)
        written_tables.append(table)
        return table

    monkeypatch.setattr("pricebook.sources.tables.write_table", write_table_spy)
    set_marks(run, sync=WATERMARK, export=WATERMARK)
    job(run)
    assert [
        to_multiset(table, "quote_number", "st")
        for table in written_tables
        if "st" in table.columns
    ] == [to_multiset([(2, 10)])]
    assert to_multiset(
        run.store.table("quote_price"), "quote_number", "st"
    ) == to_multiset([(2, 10)])
