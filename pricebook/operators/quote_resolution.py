"""Resolve the terms that apply to each ship-to per quote, SKU and quantity.

A candidate is a combination of a quote line, a header, a route to a ship-to and a tier:

1. the line is for a tracked product line and covers all of its SKUs;
2. the line is for any product line and covers its tracked SKUs;
3. the line is for one tracked SKU.

All copies of a duplicated candidate are dropped. ``QUOTE_RANKING`` then selects a winner in each tier,
winners with a null ranking column are dropped, and the highest tier with a winner takes precedence.

The full candidate set is never built during resolution. A candidate is unique if and only if its line,
header and route are each unique, and the ranking depends only on the line. Terms are therefore resolved
once per quote, product lines are expanded only for their top-ranked terms, and ship-tos are joined last.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.erp_values import is_whole_quantity
from pricebook.functions.ranking import unpack_sort_key, highest, lowest, sort_key
from pricebook.functions.sql import all_not_null, comma_separated
from pricebook.operators.groups import (
    top_row_per_group,
    count_row_occurrences,
    drop_repeated_rows,
    top_rows_with_ties,
)
from pricebook.operators.joins import (
    skew_aware_join,
    fan_out_join,
    never_broadcast,
    repartition_after_fan_out,
    restrict_to_keys,
)
from pricebook.operators.normalize import (
    normalize_erp_amounts,
    normalize_erp_dates,
    null_sentinels,
)
from pricebook.operators.quote_selection import ROUTE_KEY, QuoteSelection
from pricebook.runtime import run_in_parallel
from pricebook.sources.schemas import QUOTE_HEADER_KEY, RESOLVED_QUOTES
from pricebook.sources.tables import scratch_table

# The five ranking criteria use raw values, so a zero amount still ranks as the lowest.
QUOTE_RANKING = (
    highest("raw_effective"),
    highest("raw_update_day"),
    highest("raw_update_clock"),
    lowest("raw_discount"),
    lowest("raw_fixed_price"),
)
LATEST_EXPIRY = highest("raw_expiry")
_RANKING_WITH_TIEBREAKERS = (*QUOTE_RANKING, LATEST_EXPIRY, lowest("ppl"))

TERM_KEY = ["sku", *QUOTE_HEADER_KEY, "raw_quantity"]
LINE_TERM_KEY = [*QUOTE_HEADER_KEY, "ppl", "raw_quantity"]
RAW_TERM_COLUMNS = [
    "raw_discount",
    "raw_fixed_price",
    "raw_effective",
    "raw_expiry",
    "raw_update_day",
    "raw_update_clock",
]

# Predicates that select the rows of ``union_term_levels`` eligible for each tier.
TIER_PREDICATES = {1: "line_tracked", 2: "sku_tracked", 3: "ppl IS NULL"}

Transform = Callable[[DataFrame], DataFrame]


def resolve_quotes(selection: QuoteSelection) -> DataFrame:
    """Return one row of decoded terms per quote, SKU, ship-to and minimum quantity."""
    scoped_selection, eligible_ship_tos = materialize_scope(selection)
    return expand_to_ship_tos(winning_terms(scoped_selection), eligible_ship_tos).to(
        RESOLVED_QUOTES
    )


def materialize_scope(selection: QuoteSelection) -> tuple[QuoteSelection, DataFrame]:
    """Return the selection restricted to quotes with eligible ship-tos, along with those ship-tos.

    The eligible ship-tos and product line members are each reused several times, so they are materialized
    in the shared folder, which also gives Spark accurate size statistics. The distinct quote keys are materialized
    too: as long as Spark can broadcast them, lines of other quotes are dropped during the scan and never shuffled.
    """
    eligible_ship_tos, members = run_in_parallel(
        selection.headers.sparkSession,
        lambda: scratch_table(get_eligible_ship_tos(selection)),
        lambda: (
            selection.members if selection.shared else scratch_table(selection.members)
        ),
    )
    quotes = scratch_table(eligible_ship_tos.select(*QUOTE_HEADER_KEY).distinct())
    return replace(selection, quotes=quotes, members=members), eligible_ship_tos


def winning_terms(
    selection: QuoteSelection, handle_duplicates: Transform = drop_repeated_rows
) -> DataFrame:
    """Return the decoded winning terms and their ``tier`` per quote, SKU and quantity."""
    return decode_terms(
        apply_quote_precedence(select_tier_winners(selection, handle_duplicates))
    )


def expand_to_ship_tos(terms: DataFrame, ship_tos: DataFrame) -> DataFrame:
    """Fan out each quote's rows to all of its ship-tos."""
    return fan_out_join(terms, ship_tos, QUOTE_HEADER_KEY)


def get_eligible_ship_tos(selection: QuoteSelection) -> DataFrame:
    """Return each quote with its ``quote_status`` and every ``st`` matched by exactly one route."""
    ship_tos = count_routes(selection).filter("routes = 1").drop("routes")
    return skew_aware_join(
        ship_tos, never_broadcast(get_quote_statuses(selection)), QUOTE_HEADER_KEY
    )


def get_quote_statuses(selection: QuoteSelection) -> DataFrame:
    """Return the minimum ``quote_status`` per quote, excluding all copies of duplicated headers."""
    return (
        drop_repeated_rows(selection.headers)
        .groupBy(*QUOTE_HEADER_KEY)
        .agg(F.expr("min(quote_status) AS quote_status"))
    )


def resolve_quote_ship_tos(assignments: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per route from a quote to a ship-to. Duplicates on either side multiply the rows."""
    return fan_out_join(assignments, addresses, ROUTE_KEY).drop("via_parent")


def count_routes(selection: QuoteSelection) -> DataFrame:
    """Count the ``routes`` from each quote to each ``st``, pre-aggregating duplicates to limit join fan-out."""
    pairs = resolve_quote_ship_tos(
        count_row_occurrences(selection.assignments, "assignments"),
        count_row_occurrences(selection.addresses, "addresses"),
    )
    return (
        repartition_after_fan_out(pairs, [*QUOTE_HEADER_KEY, "st"])
        .groupBy(*QUOTE_HEADER_KEY, "st")
        .agg(F.expr("sum(assignments * addresses) AS routes"))
    )


def get_sku_level_terms(
    selection: QuoteSelection, within: Sequence[str] = ()
) -> DataFrame:
    """Return the raw terms of quote lines that reference a tracked SKU, including duplicates."""
    terms = _filter_usable_lines(selection.lines, selection.quotes).selectExpr(
        *TERM_KEY, *within, *RAW_TERM_COLUMNS
    )
    return restrict_to_keys(terms, never_broadcast(selection.tracked_skus), ["sku"])


def get_line_level_terms(
    selection: QuoteSelection, within: Sequence[str] = ()
) -> DataFrame:
    """Return the raw terms of quote lines that reference a product line, including duplicates."""
    lines = _filter_usable_lines(selection.side_lines, selection.quotes).filter(
        "ppl IS NOT NULL"
    )
    return lines.selectExpr(*LINE_TERM_KEY, *within, *RAW_TERM_COLUMNS)


def expand_line_quotes(line_terms: DataFrame, members: DataFrame) -> DataFrame:
    """Fan out each product line's terms to its member SKUs."""
    return fan_out_join(line_terms, members, ["ppl"])


def union_term_levels(
    sku_terms: DataFrame, line_terms: DataFrame, members: DataFrame
) -> DataFrame:
    """Union SKU-level terms with product line terms expanded to SKUs. ``ppl`` is null for SKU-level terms."""
    return expand_line_quotes(line_terms, members).unionByName(
        sku_terms, allowMissingColumns=True
    )


def build_term_candidates(
    sku_terms: DataFrame, line_terms: DataFrame, members: DataFrame
) -> DataFrame:
    """Explode the result of ``union_term_levels`` into one row per eligible ``tier``."""
    return _assign_tiers(union_term_levels(sku_terms, line_terms, members))


def build_quote_candidates(selection: QuoteSelection) -> DataFrame:
    """Build all candidates, including duplicates. Intended for inspection; resolution does not need them."""
    routes = resolve_quote_ship_tos(selection.assignments, selection.addresses).drop(
        "account"
    )
    terms = build_term_candidates(
        get_sku_level_terms(selection),
        get_line_level_terms(selection),
        selection.members,
    )
    candidates = expand_to_ship_tos(
        terms, skew_aware_join(routes, selection.headers, QUOTE_HEADER_KEY)
    )
    return candidates.selectExpr(
        "tier",
        "quote_type",
        "quote_number",
        "quote_status",
        "sku",
        "ppl",
        "st",
        "raw_quantity",
        *RAW_TERM_COLUMNS,
    )


def pick_winning_quotes(selection: QuoteSelection) -> DataFrame:
    """Return the top raw terms in each ``tier`` by ``QUOTE_RANKING``, keeping ties as separate rows."""
    top_line_terms = top_rows_with_ties(
        drop_repeated_rows(get_line_level_terms(selection)),
        LINE_TERM_KEY,
        QUOTE_RANKING,
    )
    expanded_terms = repartition_after_fan_out(
        expand_line_quotes(top_line_terms, selection.members), TERM_KEY
    )
    inherited_winners = top_rows_with_ties(
        _assign_tiers(expanded_terms), [*TERM_KEY, "tier"], QUOTE_RANKING
    )
    sku_winners = top_rows_with_ties(
        drop_repeated_rows(get_sku_level_terms(selection)), TERM_KEY, QUOTE_RANKING
    ).selectExpr("*", "3 AS tier")
    return inherited_winners.unionByName(sku_winners, allowMissingColumns=True).filter(
        is_rankable()
    )


def select_tier_winners(
    selection: QuoteSelection,
    handle_duplicates: Transform = drop_repeated_rows,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the winners per quote, SKU and quantity as nullable structs ``tier_1`` to ``tier_3``.

    Ties are broken by latest expiry, then by lowest product line code. ``within`` lists additional
    grouping columns for the ranking, which must not be null.
    """
    inherited_terms = get_inherited_terms(
        handle_duplicates(get_line_level_terms(selection, within)),
        selection.members,
        within,
    )
    return rank_terms(
        handle_duplicates(get_sku_level_terms(selection, within)),
        inherited_terms,
        within,
    )


def get_inherited_terms(
    line_terms: DataFrame, members: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return each product line's top-ranked terms, expanded to its member SKUs."""
    return expand_line_quotes(
        top_row_per_group(
            line_terms, [*LINE_TERM_KEY, *within], [*QUOTE_RANKING, LATEST_EXPIRY]
        ),
        members,
    )


def rank_terms(
    sku_terms: DataFrame, inherited_terms: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Rank SKU-level and inherited terms, returning the winners as described in ``select_tier_winners``.

    SKU-level terms can have very many versions, so they are partially aggregated before the shuffle. A SKU inherits
    only one row per product line, so inherited terms are ranked after the shuffle. Both sides are then
    co-partitioned by key and join without another shuffle.
    """
    key = [*TERM_KEY, *within]
    sku_sort_keys = _best_sort_keys_by_tier(
        sku_terms.selectExpr("*", "string(NULL) AS ppl"), key, tiers=[3]
    )
    best_sort_keys = _best_sort_keys_by_tier(
        repartition_after_fan_out(inherited_terms, key), key, tiers=[1, 2]
    ).join(sku_sort_keys, key, "full")
    return best_sort_keys.selectExpr(
        *key,
        *[
            f"{_unpack_winner(f'tier_{tier}')} AS tier_{tier}"
            for tier in TIER_PREDICATES
        ],
    )


def apply_quote_precedence(winners: DataFrame) -> DataFrame:
    """Return the raw terms and ``tier`` of the highest-tier winner from ``select_tier_winners``, regardless of dates."""
    selected = winners.selectExpr(
        "* EXCEPT (tier_1, tier_2, tier_3)",
        "CASE WHEN tier_3 IS NOT NULL THEN 3 WHEN tier_2 IS NOT NULL THEN 2 ELSE 1 END AS tier",
        "coalesce(tier_3, tier_2, tier_1) AS terms",
    )
    return selected.filter("terms IS NOT NULL").selectExpr(
        "* EXCEPT (terms)", "terms.*"
    )


def decode_terms(terms: DataFrame) -> DataFrame:
    """Decode raw terms into the store's format, converting zero amounts to null."""
    return null_sentinels(
        normalize_erp_amounts(normalize_erp_dates(terms)).drop(
            "raw_quantity", *RAW_TERM_COLUMNS
        )
    )


def is_rankable(prefix: str = "") -> str:
    """Return a SQL predicate that all five ranking columns are non-null. ``prefix`` names their enclosing struct."""
    return all_not_null(f"{prefix}{criterion.column}" for criterion in QUOTE_RANKING)


def _assign_tiers(terms: DataFrame) -> DataFrame:
    tier_exprs = comma_separated(
        f"IF({predicate}, {tier}, NULL)" for tier, predicate in TIER_PREDICATES.items()
    )
    tiered = terms.selectExpr(
        "* EXCEPT (line_tracked, sku_tracked)", f"explode(array({tier_exprs})) AS tier"
    )
    return tiered.filter("tier IS NOT NULL")


def _best_sort_keys_by_tier(
    terms: DataFrame, key: Sequence[str], tiers: Sequence[int]
) -> DataFrame:
    # The sort key encodes every term column, which avoids sorting and shuffling a second copy of them.
    with_sort_key = terms.selectExpr(
        "*", f"{sort_key(_RANKING_WITH_TIEBREAKERS)} AS standing"
    )
    return with_sort_key.groupBy(*key).agg(
        *[
            F.expr(
                f"min(standing) FILTER (WHERE {TIER_PREDICATES[tier]}) AS tier_{tier}"
            )
            for tier in tiers
        ]
    )


def _unpack_winner(sort_key_column: str) -> str:
    """Return SQL that unpacks a winning sort key into a struct of terms, or null if any ranking column is null."""
    values = unpack_sort_key(sort_key_column, _RANKING_WITH_TIEBREAKERS)
    terms = comma_separated(
        f"{values[column]} AS {column}" for column in ("ppl", *RAW_TERM_COLUMNS)
    )
    return f"IF({all_not_null(values[criterion.column] for criterion in QUOTE_RANKING)}, struct({terms}), NULL)"


def _filter_usable_lines(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    return restrict_to_keys(
        lines.filter(is_whole_quantity("raw_quantity")), quotes, QUOTE_HEADER_KEY
    )
