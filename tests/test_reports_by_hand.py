"""Tests for each report on boundary values, ties and nulls, using hand-computed expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from pricebook.queries.registry import discover_queries
from tests.made_up import (
    LONG_AGO,
    WATERMARK,
    NOW,
    ONE_MICROSECOND,
    make_single_quote_tables,
    write_input_tables,
)
from tests.support import to_multiset

FAR_FUTURE = datetime(2040, 1, 1)
ONE_SECOND = timedelta(seconds=1)
# The quote key and decoded dates of the default quote line.
KEY = ("E", 1, "A", 10, 1)
PERIOD = {
    "effective_date": datetime(2021, 1, 1),
    "expiration_date": datetime(2022, 1, 1, 23, 59, 59),
}
PRODUCT_LINE_TABLES = make_single_quote_tables() | {"item_branch": [{"ppl": "L1"}]}


def january(day):
    return date(2021, 1, day)


def erp_price(price, effective_day, expiry_day, **overrides):
    return {
        "raw_price": price * 10000,
        "raw_effective": 121000 + effective_day,
        "raw_expiry": 121000 + expiry_day,
        **overrides,
    }


def make_store_rows(id_column, *rows):
    """Build store rows that are in effect by default, with sequential IDs starting at 1."""
    decimal_columns = ("list_price", "discount", "fixed_price")
    return [
        {id_column: row_id, "effective_date": LONG_AGO, "expiration_date": FAR_FUTURE}
        | {
            name: Decimal(value) if name in decimal_columns else value
            for name, value in row.items()
        }
        for row_id, row in enumerate(rows, 1)
    ]


def quotes(*rows):
    return {"quote_price": make_store_rows("quote_price_id", *rows)}


def make_list_prices(*rows):
    return {"list_price": make_store_rows("list_price_id", *rows)}


# Maps each report name to its non-empty input tables and expected rows.
CASES = {
    # A later-starting price overrides until it expires; the latest update breaks start-date ties; a gap follows.
    "list_price_timeline": (
        {
            "base_price": [
                erp_price(5, 1, 10),
                erp_price(7, 4, 4),
                erp_price(1, 4, 5, raw_update_day=None),
                erp_price(5, 11, 12),
                erp_price(2, 14, 14),
                erp_price(9, 20, 19),
            ]
        },
        [
            ("A", january(start_day), january(end_day), price)
            for start_day, end_day, price in [
                (1, 3, 5),
                (4, 4, 7),
                (5, 5, 1),
                (6, 12, 5),
                (13, 13, None),
                (14, 14, 2),
            ]
        ],
    ),
    "list_price_changes": (
        {
            "base_price": [
                erp_price(price, day, 0)
                for price, day in [(0, 1), (4, 3), (9, 3), (4, 4), (6, 9)]
            ]
        },
        [("A", january(3), 0, 4, 2, None), ("A", january(9), 4, 6, 5, 1.5)],
    ),
    # In July, A's price has quadrupled and B's is unchanged; C had no price on the base date.
    "line_price_index": (
        {
            "item_branch": [{"sku": sku, "ppl": "L1"} for sku in "AABC"],
            "base_price": [
                {
                    "sku": sku,
                    "raw_price": price,
                    "raw_effective": start_day,
                    "raw_expiry": 120183,
                }
                for sku, price, start_day in [
                    ("A", 1, 120153),
                    ("A", 4, 120183),
                    ("B", 3, 120153),
                    ("C", 3, 120154),
                ]
            ],
        },
        [("L1", date(2020, 7, 1), 2, 200.0)],
    ),
    "price_at_action_time": (
        {
            "base_price": [erp_price(5, 1, 159)],
            "product_action": [
                {"updated_date": ts}
                for ts in (
                    datetime(2021, 6, 9) - ONE_MICROSECOND,
                    WATERMARK,
                    WATERMARK,
                    None,
                )
            ],
        },
        [
            ("A", "U", datetime(2021, 6, 9) - ONE_MICROSECOND, 5),
            *[("A", "U", WATERMARK, None)] * 2,
            ("A", "U", None, None),
        ],
    ),
    "quotes_above_list": (
        make_list_prices({"list_price": 99}, {"list_price": 10})
        | quotes(
            {"fixed_price": 10},
            {"fixed_price": 11, "expiration_date": NOW},
            {},
            {"fixed_price": 11, "sku": "a"},
        ),
        [(2, 10, "A", 11, 10, 1)],
    ),
    # The ship-to's own quote applies from 100 units, even though the default quote from 10 units is cheaper.
    "best_customer_prices": (
        make_list_prices({"list_price": "0.0005"})
        | quotes(
            {"min_order_quantity": 100, "fixed_price": 2},
            {"min_order_quantity": 100, "fixed_price": 2, "quote_number": 2},
            {"min_order_quantity": 10, "discount": 50, "is_dummy": True},
            {"sku": "B", "discount": 5},
        ),
        [
            (10, "A", 1, Decimal("0.0005"), Decimal("0.0005"), "list", None),
            (10, "A", 10, Decimal("0.0005"), Decimal("0.0003"), "default", 3),
            (10, "A", 100, Decimal("0.0005"), 2, "quote", 1),
            *[
                (10, "B", quantity, None, None, "none", None)
                for quantity in (1, 10, 100)
            ],
        ],
    ),
    "quantity_break_ladders": (
        quotes(
            {"discount": 5},
            {"min_order_quantity": 2, "discount": 4},
            {"min_order_quantity": 70_000, "fixed_price": 1},
            {"min_order_quantity": 3, "is_dummy": True},
        ),
        [(1, 1, 1, 1, False), (2, 2, 2, 69_999, True), (3, 3, 70_000, None, False)],
    ),
    "competing_quotes": (
        quotes(
            {"expiration_date": NOW},
            *[
                {"effective_date": start}
                for start in (NOW, NOW + ONE_MICROSECOND, None)
            ],
        ),
        [(1, 10, "A", 1, 1), (2, 10, "A", 1, 2), (3, 10, "A", 1, 1)],
    ),
    # A's successor starts one second later, B's is a microsecond too late, and C expires just outside the 30-day window.
    "expiring_quotes": (
        quotes(
            {"expiration_date": NOW},
            {"effective_date": NOW + ONE_SECOND, "quote_number": 2},
            {"sku": "B", "expiration_date": NOW + ONE_SECOND},
            {
                "sku": "B",
                "effective_date": NOW + 2 * ONE_SECOND + ONE_MICROSECOND,
                "quote_number": 2,
            },
            {"sku": "C", "expiration_date": datetime(2021, 7, 16)},
        ),
        [("E", 1, 10, NOW, 2, 2, 1)],
    ),
    "daily_quotes_in_force": (
        quotes(
            {"expiration_date": datetime(2021, 1, 2, 12)},
            {"sku": "B", "expiration_date": datetime(2021, 1, 2, 12) - ONE_MICROSECOND},
            {"st": 11, "effective_date": datetime(2021, 12, 30, 12) + ONE_MICROSECOND},
            {"st": 12, "expiration_date": None},
        ),
        [
            (
                january(1) + timedelta(days=day),
                "E",
                *{0: (2, 1), 1: (1, 1), 364: (1, 1)}.get(day, (0, 0)),
            )
            for day in range(365)
        ],
    ),
    "ship_to_quote_coverage": (
        quotes(
            {},
            {"sku": "a", "quote_type": "D"},
            {"sku": "B", "expiration_date": NOW - ONE_MICROSECOND},
        )
        | {"item_branch": [{}], "product": [{}, {"product": "B"}]}
        | {"ship_to": [{}, {"st": 11}, {"st": 12, "status": "X"}]},
        [(10, 2, 2, 1, 1, 0.5), (11, 0, 0, 0, 0, 0.0)],
    ),
    "discount_rollup": (
        quotes({"discount": 2}, {"discount": 5, "st": 11, "ppl": "L1"}, {"sku": "B"})
        | {"product": [{}, {"product": "B", "archived": True}]},
        [
            *[
                (level, "BID", quote_type, 2, 1, 2, 3.5, 5)
                for level, quote_type in enumerate(("E", "(all)"))
            ],
            *[
                (level, "(none)", quote_type, 1, 0, 1, None, None)
                for level, quote_type in enumerate(("E", "(all)"))
            ],
            *[
                (level, "(all)", quote_type, 3, 1, 2, 3.5, 5)
                for level, quote_type in enumerate(("E", "(all)"), 2)
            ],
        ],
    ),
    "frequent_quoted_skus": (
        {
            "quote_line": [
                {"sku": sku} for sku in [*["A"] * 1496, "B", "B ", "B", "b", " ", None]
            ]
        },
        [("A", 1496, 1500), ("B", 3, 1500)],
    ),
    "erp_orphan_audit": (
        make_single_quote_tables()
        | {
            "quote_line": [
                {"sku": "A "},
                {"quote_type": "e"},
                {"quote_type": "e", "ppl": "L9"},
                {"quote_type": " "},
            ],
            "address_book": [{"parent": 0}],
        },
        [
            ("line_without_header", "e:1", 2),
            ("unknown_line", "L9", 1),
            ("unknown_parent", "0", 1),
        ],
    ),
    "erp_key_conflicts": (
        {
            "quote_header": [{}, {"quote_status": "A "}],
            "address_book": [{}, {}, {"parent": 1}, {"st": None}, {"st": None}],
            "item_branch": [{"ppl": " "}, {}, {"sku": "a"}],
        },
        [
            ("quote_header", "E|1", 2, 1),
            ("address_book", "10", 3, 2),
            ("item_branch", "A|CN1", 2, 1),
        ],
    ),
    # The median is the third of the six positive values. Values at exactly 5x or 1/5 of it are not outliers.
    "quote_amount_outliers": (
        {
            "quote_line": [
                {"raw_discount": value} for value in (0, None, 1, 2, 10, 20, 50, 51)
            ]
        },
        [("E", 1, "A", "discount", 1, 10), ("E", 1, "A", "discount", 51, 10)],
    ),
    "reconcile_stored_quotes": (
        make_single_quote_tables()
        | {"quote_line": [{}, {"raw_quantity": 200}]}
        | quotes(
            {**PERIOD, "discount": 5, "fixed_price": 1},
            {"sku": "B"},
            {"sku": "C", "is_dummy": True},
        ),
        [
            (*KEY, "outdated", "fixed_price,e1_updated_date"),
            ("E", 1, "A", 10, 2, "missing", None),
            ("E", 1, "B", 10, 1, "obsolete", None),
        ],
    ),
    # Both changes are timestamped exactly at the watermark. One starts before the winning line; the other has expired.
    "incremental_sync_gaps": (
        make_single_quote_tables()
        | {
            "quote_line": [
                {},
                {
                    "raw_update_day": 121160,
                    "raw_update_clock": 120000,
                    "raw_effective": 120001,
                    "raw_discount": 0,
                },
                {
                    "raw_update_day": 121160,
                    "raw_update_clock": 120000,
                    "raw_expiry": 121165,
                    "raw_quantity": 200,
                },
            ]
        },
        [
            (*KEY, "other_terms", "A", None, None, 5, None),
            ("E", 1, "A", 10, 2, "not_in_full", "A", 5, None, None, None),
        ],
    ),
    "quote_policy_funnel": (
        make_single_quote_tables()
        | {
            "quote_line": [
                *[{"raw_effective": 121100}] * 2,
                {"raw_effective": None},
                {"raw_update_day": 120001},
                {"raw_update_clock": 1},
                {"raw_discount": 600000},
                {"raw_fixed_price": 1},
                {"raw_expiry": 123001},
                {},
            ]
        },
        [("E", 3, 9, 7, 6, 5, 4, 3, 2, 1)],
    ),
    "quotes_lost_to_repeats": (
        make_single_quote_tables()
        | {
            "quote_line": [
                {},
                {},
                {"raw_discount": 700000},
                *[{"raw_quantity": 200}] * 2,
            ]
        },
        [
            (*KEY, "other_terms", 5, None, 7, None),
            ("E", 1, "A", 10, 2, "lost", 5, None, None, None),
        ],
    ),
    # The tie between product-line terms is reported even though SKU-level terms override them.
    "quote_tie_conflicts": (
        PRODUCT_LINE_TABLES
        | {
            "quote_line": [
                {},
                {"sku": None, "ppl": "L1"},
                {"sku": None, "ppl": "L1", "raw_expiry": 123001},
            ]
        },
        [(2, *KEY, 2, 2, 1, 1)],
    ),
    "quote_precedence_overrides": (
        PRODUCT_LINE_TABLES
        | {
            "quote_line": [
                {},
                {"sku": None, "ppl": "L1", "raw_discount": 0, "raw_fixed_price": 30000},
            ]
        },
        [(*KEY, "L1", None, 3, 5, None, False)],
    ),
    "quote_fanout": (
        make_single_quote_tables()
        | {
            "quote_header": [{"quote_number": number} for number in (1, 2, 2, 3, 4)],
            "quote_customer": [{"quote_number": number} for number in (1, 2, 3)],
            "quote_line": [{"quote_number": number} for number in (1, 1, 2, 3, 4)],
        },
        [
            ("E", 1, 2, 1, 1, 0.4, 1),
            ("E", 2, 2, 1, 1, 0.4, 1),
            ("E", 3, 1, 1, 1, 0.2, 3),
        ],
    ),
    # Periods with a null date never count as duplicates, and the dummy quote key excludes the ship-to.
    "store_integrity_audit": (
        {"product": [{}, {"archived": True}]}
        | make_list_prices(
            {"effective_date": None}, {"effective_date": None}, {"sku": "B"}
        )
        | quotes({}, {"is_dummy": True}, {"is_dummy": True, "st": 11}),
        [
            ("product", "also_archived", "A|S", 1),
            ("list_price", "unknown_product", "B", 1),
            ("quote_price", "unknown_ship_to", "10", 1),
            ("dummy_quote_price", "repeated_key", "E|1|A|1", 2),
        ],
    ),
    "reconcile_list_prices": (
        make_single_quote_tables()
        | make_list_prices(
            {**PERIOD, "list_price": 2},
            {"list_price": 3, "expiration_date": NOW},
            {"list_price": 4, "expiration_date": NOW - ONE_MICROSECOND},
        ),
        [
            ("A", *PERIOD.values(), 1, 2, 1, "outdated"),
            ("A", LONG_AGO, NOW, 2, 3, None, "obsolete"),
        ],
    ),
    "unannounced_list_prices": (
        {"product": [{}]}
        | make_list_prices(
            *[
                {
                    "list_price": n,
                    "e1_updated_date": datetime(2021, 6, n),
                    "updated_date": WATERMARK,
                }
                for n in (8, 9, 10)
            ]
        ),
        [(2, "A", 9, LONG_AGO, FAR_FUTURE, datetime(2021, 6, 9), WATERMARK)],
    ),
    # The quote is assigned to accounts 1 and 2, so the sync covers 2 and 3; 4 is two levels below the nearest assignee.
    "inherited_quote_reach": (
        {
            "quote_customer": [
                {"quote_type": "F", "account": account} for account in (1, 2, 2)
            ],
            "address_book": [{"st": st, "parent": st - 1} for st in range(1, 6)],
            "ship_to": [{"st": st} for st in range(1, 5)],
        },
        [(1, 4, 2)],
    ),
    # Only the top-ranked version per timestamp wins; an earlier start date never does; all copies of a duplicate are dropped.
    "quote_terms_history": (
        {
            "quote_line": [
                {},
                {"raw_discount": 600000},
                {"raw_update_day": 121002, "raw_effective": 120001},
                *[{"raw_update_day": 121003}] * 2,
                {"raw_update_day": 121004, "raw_discount": 0},
            ]
        },
        [
            (
                "E",
                1,
                "A",
                None,
                1,
                1,
                datetime(2021, 1, 1, 9),
                datetime(2021, 1, 4, 9),
                5,
                None,
                *PERIOD.values(),
            ),
            (
                "E",
                1,
                "A",
                None,
                1,
                2,
                datetime(2021, 1, 4, 9),
                None,
                None,
                None,
                *PERIOD.values(),
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Submit all cases to a thread pool up front, since a single case leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("by_hand")
    queries = discover_queries()

    def run_report(name):
        return to_multiset(
            queries[name](spark, write_input_tables(base_dir / name, **CASES[name][0]))
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_report, name) for name in CASES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(CASES[name][1])
