"""Select the inputs to quote resolution: quote lines, headers, ship-tos and products."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from pricebook.functions.erp_values import (
    encode_julian_date,
    is_whole_quantity,
    updated_since,
)
from pricebook.functions.sql import equals, is_in
from pricebook.operators.catalog import get_line_members, tracked_skus
from pricebook.operators.joins import never_broadcast, restrict_to_keys
from pricebook.operators.ship_tos import filter_active_addresses
from pricebook.rules import ACTIVE_QUOTE, ACTIVE_SHIP_TO, DEFAULT_RULES, Rules
from pricebook.sources.erp import Erp
from pricebook.sources.schemas import QUOTE_HEADER_KEY

# Join key from assignments to addresses, matching either the address's parent account or its own.
ROUTE_KEY = ["account", "via_parent"]


@dataclass(frozen=True)
class SharedInputs:
    """Product line members and ``side_lines``, materialized once for reuse across resolutions."""

    members: DataFrame
    side_lines: DataFrame


@dataclass(frozen=True)
class QuoteSelection:
    """Inputs to a single quote resolution. Duplicate ERP rows are preserved.

    Only lines belonging to ``quotes`` are processed. Initially, that is every quote with a header and a ship-to.
    """

    quotes: DataFrame
    lines: DataFrame
    headers: DataFrame
    assignments: DataFrame
    addresses: DataFrame
    tracked_skus: DataFrame
    members: DataFrame
    shared: SharedInputs | None = None

    @property
    def side_lines(self) -> DataFrame:
        """Quote lines that reference a product line or have a fractional quantity. These are processed separately."""
        if self.shared:
            return self.shared.side_lines
        return self.lines.filter(
            f"ppl IS NOT NULL OR NOT ({is_whole_quantity('raw_quantity')})"
        )

    def sharing(
        self, shared: SharedInputs | None, quote_types: Sequence[str]
    ) -> "QuoteSelection":
        """Return this selection using the ``shared`` inputs, if any, with their lines filtered to ``quote_types``."""
        if shared is None:
            return self
        filtered_inputs = replace(
            shared,
            side_lines=shared.side_lines.filter(is_in("quote_type", quote_types)),
        )
        return replace(self, members=filtered_inputs.members, shared=filtered_inputs)

    def limited_to(
        self, quotes: DataFrame, *, unique: bool = False
    ) -> "QuoteSelection":
        """Return this selection restricted to the given quotes, keeping all of their lines."""
        field_names = ("quotes", "headers", "assignments")
        filtered_fields = {
            name: restrict_to_keys(
                getattr(self, name), quotes, QUOTE_HEADER_KEY, unique=unique
            )
            for name in field_names
        }
        return replace(self, **filtered_fields)


def select_quotes(
    erp: Erp,
    products: DataFrame,
    ship_tos: DataFrame,
    today: date,
    since: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> QuoteSelection:
    """Select the quotes for active ship-tos and tracked products.

    Without ``since``, select the open lines of active quotes. With it, select the lines changed since
    that time, including those of expired and inactive quotes so that their changes also reach the store.
    """
    erp = erp.narrowed(rules)
    assignments = get_assignment_routes(erp.assignments, rules)
    return _build_selection(
        erp,
        products,
        assignments,
        filter_active_addresses(erp.addresses, ship_tos),
        today,
        since,
        rules,
    )


def select_dummy_quotes(
    erp: Erp,
    products: DataFrame,
    today: date,
    since: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> QuoteSelection:
    """Select the quotes that make up the default price list. Their ship-to only needs to be active in the ERP."""
    dummy_rules = replace(rules, quote_types=rules.dummy_quote_types)
    erp = erp.narrowed(dummy_rules)
    addresses = erp.addresses.filter(
        f"{equals('st', rules.dummy_ship_to)} AND {equals('status', ACTIVE_SHIP_TO)}"
    )
    route_predicate = f"via_parent OR {equals('account', rules.dummy_ship_to)}"
    assignments = get_assignment_routes(erp.assignments, dummy_rules).filter(
        route_predicate
    )
    return _build_selection(
        erp, products, assignments, addresses, today, since, dummy_rules
    )


def filter_open_quote_lines(
    lines: DataFrame, today: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the lines for the configured country and quote types that expire today or later."""
    return lines.filter(
        f"{is_in_scope(rules)} AND raw_expiry >= {encode_julian_date(today)}"
    )


def filter_changed_quote_lines(
    lines: DataFrame, since: datetime, today: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the lines for the configured country and quote types that changed at or after ``since``."""
    return lines.filter(f"{is_in_scope(rules)} AND {is_line_changed(since, today)}")


def is_line_changed(since: datetime, today: date) -> str:
    """Return a SQL predicate for lines changed at or after ``since``. Only a day's first sync includes future-dated lines."""
    changed = updated_since("raw_update_day", "raw_update_clock", since)
    if encode_julian_date(since) == encode_julian_date(today):
        return f"({changed} AND raw_update_day = {encode_julian_date(today)})"
    return changed


def find_fractional_quantity_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be stored because their minimum quantity is not a whole number."""
    return lines.filter(f"NOT ({is_whole_quantity('raw_quantity')})")


def select_quote_headers(
    headers: DataFrame, active_only: bool = True, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the quote key and ``quote_status`` of in-scope headers with a status, by default only active ones."""
    status_predicate = (
        equals("quote_status", ACTIVE_QUOTE)
        if active_only
        else "quote_status IS NOT NULL"
    )
    return headers.filter(f"{is_in_scope(rules)} AND {status_predicate}").selectExpr(
        *QUOTE_HEADER_KEY, "quote_status"
    )


def get_assignment_routes(
    assignments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the quote key and route key of each assignment with a configured quote type."""
    in_scope = assignments.filter(
        f"{is_in('quote_type', rules.quote_types)} AND quote_number IS NOT NULL"
    )
    return in_scope.selectExpr(
        *QUOTE_HEADER_KEY,
        f"{equals('quote_type', rules.parent_quote_type)} AS via_parent",
        "account",
    )


def get_address_routes(addresses: DataFrame) -> DataFrame:
    """Unpivot each ``st`` into its parent and direct routes, so that one equi-join covers all quote types."""
    return addresses.selectExpr(
        "stack(2, true, parent, false, st) AS (via_parent, account)", "st"
    )


def is_in_scope(rules: Rules) -> str:
    """Return a SQL predicate for lines or headers that match the configured quote types and country."""
    return f"{is_in('quote_type', rules.quote_types)} AND {equals('country', rules.country)}"


def _build_selection(
    erp: Erp,
    products: DataFrame,
    assignments: DataFrame,
    addresses: DataFrame,
    today: date,
    since: datetime | None,
    rules: Rules,
) -> QuoteSelection:
    if since is None:
        lines = filter_open_quote_lines(erp.lines, today, rules)
    else:
        lines = filter_changed_quote_lines(erp.lines, since, today, rules)
    headers = select_quote_headers(erp.headers, since is None, rules)
    routes = get_address_routes(addresses)
    routed_quotes = restrict_to_keys(
        assignments, never_broadcast(routes), ROUTE_KEY
    ).selectExpr(*QUOTE_HEADER_KEY)
    return QuoteSelection(
        quotes=restrict_to_keys(
            routed_quotes, never_broadcast(headers), QUOTE_HEADER_KEY
        ),
        lines=lines,
        headers=headers,
        assignments=assignments,
        addresses=routes,
        tracked_skus=tracked_skus(products),
        members=get_line_members(erp.branches, products, rules).filter(
            "line_tracked OR sku_tracked"
        ),
    )
