"""Tests that the audit resolves only quote lines that duplicates can affect, without missing any findings."""

from pricebook.operators.quote_resolution import winning_terms
from pricebook.queries.audits import quotes_lost_to_repeats
from tests.made_up import make_single_quote_tables, write_input_tables
from tests.support import to_multiset


def test_lines_unaffected_by_duplicates_are_not_resolved(spark, tmp_path, monkeypatch):
    unaffected_lines = [{"raw_quantity": 200}, *[{"sku": f"S{i}"} for i in range(200)]]
    input_dir = write_input_tables(
        tmp_path,
        **make_single_quote_tables()
        | {"quote_line": [{}, {}, {"raw_discount": 700000}, *unaffected_lines]},
    )
    resolved_line_counts = []

    def winning_terms_spy(selection, *args):
        resolved_line_counts.append(selection.lines.count())
        return winning_terms(selection, *args)

    monkeypatch.setattr(
        "pricebook.reports.quote_audit.winning_terms", winning_terms_spy
    )
    assert to_multiset(
        quotes_lost_to_repeats(spark, input_dir), "sku", "finding"
    ) == to_multiset([("A", "other_terms")])
    assert resolved_line_counts == [3, 3]
