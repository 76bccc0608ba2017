"""Tests for the quote resolution rules. Each case is one quote, and all cases are resolved in one batch."""

from datetime import date
from decimal import Decimal

import pytest

from pricebook.operators.quote_resolution import resolve_quotes
from pricebook.operators.quote_selection import (
    filter_changed_quote_lines,
    select_quotes,
)
from pricebook.queries.delivery import QueryContext
from pricebook.rules import Rules
from tests.made_up import WATERMARK, NOW, make_single_quote_tables, write_input_tables
from tests.support import to_multiset, make_df

NEWER = {"raw_effective": 121100}


def off(percent, **overrides):
    """Build a quote line whose discount percentage identifies it in assertions."""
    return {"raw_discount": percent and percent * 100000, **overrides}


def make_product_line_discount(ppl, percent, **overrides):
    return off(percent, sku=" ", ppl=ppl, **overrides)


# SKU A is tracked and SKU U is not. Both belong to product lines L1 and L2, of which only L1 is tracked.
# Each case lists the input quote lines and the expected (SKU, product line, discount) rows.
LINE_CASES = {
    "latest effective date wins": ([off(1), off(9, **NEWER)], [("A", None, 9)]),
    "then latest update day": (
        [off(1), off(9, raw_update_day=121002)],
        [("A", None, 9)],
    ),
    "then latest update clock": (
        [off(1), off(9, raw_update_clock=90001)],
        [("A", None, 9)],
    ),
    "then lowest discount": ([off(1, raw_fixed_price=5), off(9)], [("A", None, 1)]),
    "no discount is the lowest": (
        [off(0, raw_fixed_price=900000), off(5)],
        [("A", None, None)],
    ),
    "copies cancel and the older line wins": (
        [off(9, **NEWER), off(9, **NEWER), off(1)],
        [("A", None, 1)],
    ),
    "three copies cancel too": ([off(1)] * 3, []),
    "copies may differ in padding": ([off(1), off(1, sku="A   ")], []),
    "a null criterion loses": ([off(1, raw_effective=None), off(9)], [("A", None, 9)]),
    "a winner with a null leaves none": ([off(None, **NEWER), off(1)], []),
    "a tracked line covers untracked SKUs": (
        [make_product_line_discount("L1", 1)],
        [("A", "L1", 1), ("U", "L1", 1)],
    ),
    "an untracked line covers tracked SKUs": (
        [make_product_line_discount("L2", 1)],
        [("A", "L2", 1)],
    ),
    "SKU terms beat newer line terms": (
        [off(1), make_product_line_discount("L2", 9, **NEWER)],
        [("A", None, 1)],
    ),
    "line terms stand in for a dropped winner": (
        [off(None), make_product_line_discount("L2", 9)],
        [("A", "L2", 9)],
    ),
    "the lowest tier stands in last": (
        [
            make_product_line_discount("L2", None, **NEWER),
            make_product_line_discount("L1", 1),
        ],
        [("A", "L1", 1), ("U", "L1", 1)],
    ),
    "tied lines go to the smallest": (
        [make_product_line_discount("L2", 1), make_product_line_discount("L1", 1)],
        [("A", "L1", 1), ("U", "L1", 1)],
    ),
    "ties go to the latest expiry first": (
        [
            make_product_line_discount("L2", 1, raw_expiry=123001),
            make_product_line_discount("L1", 1),
        ],
        [("A", "L2", 1), ("U", "L1", 1)],
    ),
    "lines with both codes are copies as SKU terms only": (
        [off(1, ppl="L2"), off(1)],
        [("A", "L2", 1)],
    ),
    "a line is open on its last day": (
        [off(1, raw_expiry=121166), off(9, raw_expiry=121165, **NEWER)],
        [("A", None, 1)],
    ),
    "fractions and other countries are left out": (
        [off(1, raw_quantity=150), off(1, country="cn")],
        [],
    ),
}

# Accounts 10, 11 and 12 have parent 10, and 13 has parent 11. Account 12 is inactive in the ERP.
# Each case lists the quote type, assigned accounts, header statuses and expected ship-tos.
ROUTING_CASES = {
    "a parent quote reaches active children": ("F", [10], "A", [10, 11]),
    "and the account only if it is its own parent": ("F", [11], "A", [13]),
    "other types reach the account itself": ("E", [10, 12], "A", [10]),
    "a repeated assignment cancels that ship-to": ("E", [10, 10, 11], "A", [11]),
    "a repeated header cancels the quote": ("E", [10], "AA", []),
    "an inactive header beside an active one does not": ("E", [10], "AC", [10]),
    "an inactive quote reaches nobody": ("E", [10], "C", []),
}


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory):
    """Return the resolved rows, keyed by case name."""
    quotes = {name: ("E", [10], "A", lines) for name, (lines, _) in LINE_CASES.items()}
    quotes |= {name: (*quote, [off(1)]) for name, (*quote, _) in ROUTING_CASES.items()}
    headers, assignments, all_lines = [], [], []
    for quote_number, (quote_type, accounts, statuses, lines) in enumerate(
        quotes.values()
    ):
        quote_key = {"quote_type": quote_type, "quote_number": quote_number}
        headers += [{**quote_key, "quote_status": status} for status in statuses]
        assignments += [{**quote_key, "account": account} for account in accounts]
        all_lines += [{**quote_key, **line} for line in lines]
    input_dir = write_input_tables(
        tmp_path_factory.mktemp("cases"),
        quote_header=headers,
        quote_customer=assignments,
        quote_line=all_lines,
        item_branch=[{"sku": sku, "ppl": ppl} for sku in "AU" for ppl in ("L1", "L2")],
        product=[{}, {"product": "L1", "product_type": "P"}],
        address_book=[
            {"st": st, "parent": parent, "status": status}
            for st, parent, status in [
                (10, 10, "S"),
                (11, 10, "S"),
                (12, 10, "X"),
                (13, 11, "S"),
            ]
        ],
        ship_to=[{"st": st} for st in (10, 11, 12, 13)],
    )
    rows = resolve_quotes(QueryContext(spark, input_dir).open_quotes()).collect()
    return {
        name: [row for row in rows if row.quote_number == quote_number]
        for quote_number, name in enumerate(quotes)
    }


@pytest.mark.parametrize("case", LINE_CASES)
def test_selects_expected_quote_lines(resolved, case):
    assert to_multiset(
        (row.sku, row.ppl, row.discount) for row in resolved[case]
    ) == to_multiset(LINE_CASES[case][-1])


@pytest.mark.parametrize("case", ROUTING_CASES)
def test_routes_quote_to_expected_ship_tos(resolved, case):
    assert sorted(row.st for row in resolved[case]) == ROUTING_CASES[case][-1]


@pytest.mark.parametrize(
    ("today", "taken"),
    [
        (date(2021, 6, 15), [(121160, 120000), (121161, 0), (121170, None)]),
        (WATERMARK.date(), [(121160, 120000)]),
    ],
)
def test_change_filter_starts_at_watermark_and_includes_future_dates_only_after_watermark_day(
    spark, today, taken
):
    update_times = [
        (121160, 115959),
        (121160, 120000),
        (121160, None),
        (121161, 0),
        (121170, None),
        (None, 130000),
    ]
    schema = (
        "raw_update_day int, raw_update_clock int, quote_type string, country string"
    )
    lines_df = make_df(
        spark, schema, [(*update_time, "E", "CN") for update_time in update_times]
    )
    assert to_multiset(
        filter_changed_quote_lines(lines_df, WATERMARK, today),
        "raw_update_day",
        "raw_update_clock",
    ) == to_multiset(taken)


def test_country_and_quote_types_are_configurable(spark, tmp_path):
    overrides = {"country": "SG", "branch": "SG1", "quote_type": "T"}
    context = QueryContext(
        spark,
        write_input_tables(
            tmp_path, **{table: [overrides] for table in make_single_quote_tables()}
        ),
    )
    rules = Rules(country="SG", quote_types=("T",))
    quotes = select_quotes(
        context.erp,
        context.table("product"),
        context.table("ship_to"),
        NOW.date(),
        rules=rules,
    )
    assert to_multiset(resolve_quotes(quotes), "quote_type", "discount") == to_multiset(
        [("T", Decimal(5))]
    )
