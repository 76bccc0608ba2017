"""Tests for feed CSV serialization and row selection."""

from datetime import datetime, time
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from pricebook.operators import feeds
from pricebook.queries.delivery import QueryContext
from pricebook.runtime import new_scratch_path
from pricebook.sources.csv_feed import read_csv_feed, write_csv_feed
from tests.made_up import LONG_AGO, WATERMARK, NOW, ONE_MICROSECOND, write_input_tables
from tests.support import to_multiset, make_df


def write_and_read_text(df, output_dir):
    write_csv_feed(df.coalesce(1), str(output_dir))
    (file,) = output_dir.glob("*.csv")
    return file.read_bytes().decode()


def test_csv_dialect(spark, tmp_path):
    schema = "a boolean, b boolean, c string, d string, e string, f string, g timestamp_ntz, h decimal(19,4)"
    row = (
        True,
        False,
        None,
        "",
        'a"b',
        " x ",
        datetime(2021, 6, 15, 20, 0, 0, 999999),
        Decimal("12.5"),
    )
    assert write_and_read_text(make_df(spark, schema, [row]), tmp_path / "feed") == (
        'a,b,c,d,e,f,g,h\nt,f,,"","a""b", x ,2021-06-15 20:00:00,12.5000\n'
    )


def test_empty_feed_includes_header(spark, tmp_path):
    assert (
        write_and_read_text(
            make_df(spark, "sku string, action string", []), tmp_path / "feed"
        )
        == "sku,action\n"
    )


texts = st.none() | st.text(
    st.sampled_from(' ",\\\r\n\t#\0\ufeffa线') | st.characters(codec="utf-8"),
    max_size=6,
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(texts, texts), min_size=20, max_size=60))
@example(
    [("a", "b"), ("", ""), (None, None), ("NULL", "\r\n"), ("#", '""'), (" ", " ")]
)
@example([(None, '"\0'), ('\0"', '"\0"'), ('""\0,', '"'), ('"""', 'a"\0\n"')])
def test_arbitrary_text_round_trips_through_csv(spark, pairs):
    df = make_df(spark, "a string, b string", pairs)
    output_dir = new_scratch_path(spark)
    write_csv_feed(df, output_dir)
    assert to_multiset(read_csv_feed(spark, output_dir, df.schema)) == to_multiset(
        pairs
    )


@pytest.mark.parametrize(
    ("clock", "night"),
    [
        (time(17, 59, 59), False),
        (time(18), True),
        (time(6, 0, 0, 5), True),
        (time(6, 0, 1), False),
    ],
)
def test_next_day_price_is_exported_at_night_even_for_discontinued_product(
    spark, tmp_path, clock, night
):
    input_dir = write_input_tables(
        tmp_path,
        product=[{"discontinued": True, "updated_date": WATERMARK}],
        list_price=[
            {"list_price": Decimal(9), "effective_date": datetime(2021, 6, 16, 23, 59)}
        ],
    )
    ctx = QueryContext(spark, input_dir)
    run_time = datetime.combine(NOW, clock)
    feed_df = feeds.product_feed(
        ctx.table("product"), ctx.table("list_price"), WATERMARK, run_time
    )
    assert to_multiset(feed_df, "list_price") == to_multiset(
        [(None,), (9,)] if night else [(None,)]
    )


def test_link_is_exported_on_group_or_ship_to_update_but_not_link_update(
    spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path,
        ship_to=[
            {"st": st, "updated_date": updated_at}
            for st, updated_at in enumerate(
                [None, WATERMARK, WATERMARK - ONE_MICROSECOND], 1
            )
        ],
        research_group_link=[
            {"st": 1, "updated_date": WATERMARK},
            {"st": 2, "updated_date": None},
            {"st": 3, "updated_date": LONG_AGO, "link_updated_date": NOW},
            {"st": 4, "updated_date": NOW},
        ],
    )
    ctx = QueryContext(spark, input_dir)
    feed_df = feeds.research_group_feed(
        ctx.table("research_group_link"), ctx.table("ship_to"), WATERMARK
    )
    assert to_multiset(feed_df, "st") == to_multiset([(1,), (2,)])
