"""Tests for which written rows the journal joins against the stored table."""

from pyspark.sql.classic.dataframe import DataFrame

from pricebook.plans.ledgers import _build_journal_entries
from pricebook.queries.delivery import QueryContext
from tests.made_up import NOW, write_input_tables
from tests.support import to_multiset


def test_inserted_rows_are_journalled_without_being_joined(
    spark, tmp_path, monkeypatch
):
    quotes = [{"quote_price_id": price_id} for price_id in (1, 2, 3)]
    written_df = QueryContext(
        spark, write_input_tables(tmp_path, quote_price=quotes)
    ).table("quote_price")
    join_input_counts = []
    original_join = DataFrame.join

    def join_spy(df, *args):
        join_input_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(DataFrame, "join", join_spy)
    for stored_filter, first_row_change in (
        ("quote_price_id = 1", "unchanged"),
        ("false", "inserted"),
    ):
        entries_df = _build_journal_entries(
            "quote_price", written_df, written_df.filter(stored_filter), NOW
        )
        assert to_multiset(entries_df, "row_id", "change") == to_multiset(
            [(1, first_row_change), (2, "inserted"), (3, "inserted")]
        )
    assert join_input_counts == [1, 0]
