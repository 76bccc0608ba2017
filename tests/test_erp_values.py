"""Tests for ERP value decoding, SQL literals and price arithmetic."""

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pricebook.functions.erp_values import encode_time, encode_julian_date
from pricebook.functions.pricing import apply_discount
from pricebook.functions.sql import literal, is_in
from pricebook.operators.normalize import (
    normalize_erp_amounts,
    normalize_erp_codes,
    normalize_erp_dates,
    null_sentinels,
)
from tests.made_up import MAX_LONG
from tests.support import to_multiset, make_df

few_examples = settings(max_examples=10, deadline=None, database=None)


def column(df, name):
    return [row[name] for row in df.collect()]


def test_julian_days_roll_over_and_invalid_dates_decode_to_null(spark):
    expected = {
        121166: datetime(2021, 6, 15),
        120366: datetime(2020, 12, 31),
        121366: datetime(2022, 1, 1),
        121000: datetime(2020, 12, 31),
        99365: datetime(1999, 12, 31),
        1: datetime(1900, 1, 1),
        0: None,
        -1: None,
        1000000: None,
        None: None,
    }
    decoded_df = normalize_erp_dates(make_df(spark, "raw_effective int", zip(expected)))
    assert column(decoded_df, "effective_date") == list(expected.values())


def test_expiration_date_decodes_to_last_second_of_day(spark):
    decoded_df = normalize_erp_dates(make_df(spark, "raw_expiry int", [(121166,)]))
    assert column(decoded_df, "expiration_date") == [datetime(2021, 6, 15, 23, 59, 59)]


def test_invalid_times_decode_to_null(spark):
    raw_timestamps = [
        (121166, raw_time) for raw_time in (126100, 120060, 240000, -1, None)
    ]
    raw_df = make_df(spark, "raw_update_day int, raw_update_clock int", raw_timestamps)
    assert column(normalize_erp_dates(raw_df), "e1_updated_date") == [None] * 5


@few_examples
@given(
    st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2899, 12, 31)),
        min_size=1,
        max_size=50,
    )
)
@example(
    [
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 6, 15, 1, 30),
        datetime(2021, 6, 15, 0, 0, 7),
    ]
)
def test_timestamp_encoding_round_trips(spark, timestamps):
    encoded_df = make_df(
        spark,
        "raw_update_day int, raw_update_clock int",
        [(encode_julian_date(ts), encode_time(ts)) for ts in timestamps],
    )
    assert column(normalize_erp_dates(encoded_df), "e1_updated_date") == [
        ts.replace(microsecond=0) for ts in timestamps
    ]


def test_amounts_are_exact_up_to_max_long(spark):
    amounts = [(1234567, 1250000, 100), (MAX_LONG, -1, 150)]
    raw_df = make_df(
        spark, "raw_price long, raw_discount long, raw_quantity long", amounts
    )
    assert to_multiset(
        normalize_erp_amounts(raw_df), "list_price", "discount", "min_order_quantity"
    ) == to_multiset(
        [
            (Decimal("123.4567"), Decimal("12.5"), 1),
            (Decimal("922337203685477.5807"), Decimal("-0.00001"), None),
        ]
    )


def test_zero_and_nan_become_null_only_in_sentinel_columns(spark):
    amounts = [(float("nan"), 0, 0), (0.0, 2, 0), (1.5, None, 1)]
    df = make_df(spark, "discount double, fixed_price long, other long", amounts)
    assert to_multiset(null_sentinels(df)) == to_multiset(
        [(None, None, 0), (None, 2, 0), (1.5, None, 1)]
    )


def test_only_spaces_are_trimmed_and_only_blank_item_codes_are_null(spark):
    codes = [(" a\u3000 ", "  CN", "007", " "), (" ", "", " ", "d")]
    raw_df = make_df(
        spark, "iblitm string, ibmcu string, ibsrp3 string, ibstkt string", codes
    )
    assert to_multiset(normalize_erp_codes(raw_df, "item_branch")) == to_multiset(
        [("a\u3000", "CN", "007", ""), (None, "", None, "d")]
    )


_UNITS = st.integers(-(10**18), 10**18)


@few_examples
@given(st.lists(st.tuples(_UNITS, _UNITS), min_size=1, max_size=50))
@example([(5, 1000000), (1, 5000001), (1, 5000000), (-1, 5000000), (10**19 - 1, 1)])
def test_discounted_price_is_exact_until_final_rounding(spark, pairs):
    amounts = [
        (Decimal(price).scaleb(-4), Decimal(percent).scaleb(-5))
        for price, percent in pairs
    ]
    with localcontext(prec=60):
        expected = [
            (price * (1 - discount / 100)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for price, discount in amounts
        ]
    df = make_df(spark, "price decimal(19,4), off decimal(19,5)", amounts)
    assert (
        column(df.selectExpr(f"{apply_discount('price', 'off')} AS net"), "net")
        == expected
    )


def test_sql_literals_round_trip(spark):
    values = ["it's", "back\\slash\\", "'; --", "", "线", True, -5]
    values += [date(2021, 6, 15), datetime(2021, 3, 14, 2, 30, 0, 1)]
    assert list(
        spark.range(1).selectExpr(*map(literal, values), is_in("id", [])).first()
    ) == [*values, False]


def test_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="wall-clock"):
        literal(datetime(2021, 6, 15, tzinfo=timezone.utc))
