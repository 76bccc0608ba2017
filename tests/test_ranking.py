"""Tests that a sort key can be unpacked into its original values."""

from itertools import product

from pricebook.functions.ranking import unpack_sort_key, highest, lowest, sort_key
from tests.made_up import MAX_LONG
from tests.support import to_multiset, make_df


def test_sort_key_round_trip(spark):
    criteria = [lowest("code"), highest("amount"), highest("day")]
    rows = list(
        product(
            [None, "", "L1"], [None, 0, MAX_LONG, -MAX_LONG - 1], [None, -1, 121001]
        )
    )
    keys_df = make_df(spark, "code string, amount long, day int", rows).selectExpr(
        f"{sort_key(criteria)} AS standing"
    )
    assert to_multiset(
        keys_df, *unpack_sort_key("standing", criteria).values()
    ) == to_multiset(rows)
