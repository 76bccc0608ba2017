"""Audit reports on how the ranking policy and the full and incremental syncs affect quotes.

Like quote resolution, these reports operate at the term level. Ship-tos are either joined to the
findings only, or accounted for by multiplying by their count.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.ranking import order_by
from pricebook.functions.sql import comma_separated
from pricebook.operators.groups import top_row_per_group, count_row_occurrences
from pricebook.operators.joins import (
    skew_aware_join,
    fan_out_join,
    flag_matching_keys,
    never_broadcast,
    repartition_after_fan_out,
)
from pricebook.operators.quote_resolution import (
    LINE_TERM_KEY,
    QUOTE_RANKING,
    RAW_TERM_COLUMNS,
    TERM_KEY,
    count_routes,
    decode_terms,
    expand_line_quotes,
    expand_to_ship_tos,
    get_line_level_terms,
    is_rankable,
    pick_winning_quotes,
    get_quote_statuses,
    materialize_scope,
    get_sku_level_terms,
    build_term_candidates,
    select_tier_winners,
    winning_terms,
)
from pricebook.operators.quote_selection import QuoteSelection
from pricebook.operators.sequences import magnitude_block, with_running_totals
from pricebook.runtime import checkpoint, run_in_parallel
from pricebook.sources.schemas import (
    QUOTE_HEADER_KEY,
    QUOTE_KEY,
    QUOTE_KEY_COLUMNS,
    QUOTE_ITEM_KEY,
    RESOLVED_QUOTES,
)
from pricebook.sources.tables import scratch_table

_AMOUNTS = ("discount", "fixed_price")
_PERIOD = ("effective_date", "expiration_date")

# Identifies what a quote line's terms apply to. ``item`` is a SKU code or a product line code.
_ITEM_KEY = ["item", *QUOTE_HEADER_KEY, "raw_quantity"]
# Salt the join from lines to quotes so that the lines of a very large quote are spread across tasks.
_NUM_SLICES = 16

# Funnel stages, and the criteria on which a row must tie with the top-ranked row to pass each stage.
_CRITERIA = [criterion.column for criterion in QUOTE_RANKING]
_STAGES = (
    "after_repeats",
    "after_effective",
    "after_update_date",
    "after_update_clock",
    "after_discount",
    "after_fixed_price",
)
_TIED_WITH_LEADER = {
    stage: " AND ".join(
        ["true", *[f"{column} = leader.{column}" for column in _CRITERIA[:depth]]]
    )
    for depth, stage in enumerate(_STAGES)
}


def reconcile(resolved: DataFrame, stored: DataFrame) -> DataFrame:
    """Return quote keys that are ``missing``, ``obsolete`` or ``outdated`` in the store, with any changed columns."""
    values = [name for name in RESOLVED_QUOTES.names if name not in QUOTE_KEY]
    stored_terms = _pack_into_struct(stored, QUOTE_KEY, values, "held")
    joined = _pack_into_struct(resolved, QUOTE_KEY, values, "erp").join(
        stored_terms, QUOTE_KEY, "full"
    )
    changed_columns = comma_separated(
        f"IF(erp.{name} <=> held.{name}, NULL, '{name}')" for name in values
    )
    return joined.filter("NOT erp <=> held").selectExpr(
        *QUOTE_KEY_COLUMNS,
        "CASE WHEN held IS NULL THEN 'missing' WHEN erp IS NULL THEN 'obsolete' ELSE 'outdated' END AS finding",
        f"IF(held IS NULL OR erp IS NULL, NULL, concat_ws(',', {changed_columns})) AS changed_columns",
    )


def find_incremental_mismatches(
    incremental: QuoteSelection, full: QuoteSelection
) -> DataFrame:
    """Return rows an incremental sync would write that a full sync would omit or write with different terms."""
    compared_columns = [*_AMOUNTS, *_PERIOD]
    incremental, quote_ship_tos = materialize_scope(incremental)
    incremental_terms = _pack_into_struct(
        winning_terms(incremental), QUOTE_ITEM_KEY, compared_columns, "incremental"
    )
    scoped = replace(full, quotes=quote_ship_tos, members=incremental.members)
    affected = scoped.limited_to(get_quote_statuses(full)).limited_to(incremental.lines)
    joined = incremental_terms.join(
        _pack_into_struct(
            winning_terms(affected), QUOTE_ITEM_KEY, compared_columns, "whole"
        ),
        QUOTE_ITEM_KEY,
        "left",
    )
    return expand_to_ship_tos(
        joined.filter("NOT incremental <=> whole"), quote_ship_tos
    ).selectExpr(
        *QUOTE_KEY_COLUMNS,
        "IF(whole IS NULL, 'not_in_full', 'other_terms') AS finding",
        "quote_status",
        *[f"incremental.{amount} AS incremental_{amount}" for amount in _AMOUNTS],
        *[f"whole.{amount} AS full_{amount}" for amount in _AMOUNTS],
    )


def find_terms_lost_to_duplicates(selection: QuoteSelection) -> DataFrame:
    """Return terms that are ``lost`` or changed (``other_terms``) by dropping all copies of a duplicate candidate.

    Intended and actual terms can differ only where there are duplicates, so only those keys are resolved.
    """
    quotes = selection.headers.select(*QUOTE_HEADER_KEY).distinct()
    headers = flag_matching_keys(
        quotes,
        never_broadcast(get_quote_statuses(selection)),
        QUOTE_HEADER_KEY,
        "has_header",
    )
    routes = skew_aware_join(
        count_routes(selection), never_broadcast(headers), QUOTE_HEADER_KEY
    )
    quote_ship_tos = scratch_table(
        routes.selectExpr(
            *QUOTE_HEADER_KEY, "st", "has_header AND routes = 1 AS served"
        )
    )
    selection = replace(selection, members=scratch_table(selection.members))
    selection = _filter_affected_by_duplicates(
        selection,
        quote_ship_tos.filter("NOT served").select(*QUOTE_HEADER_KEY).distinct(),
    )
    intended = _pack_into_struct(
        winning_terms(selection, lambda terms: terms.distinct()),
        QUOTE_ITEM_KEY,
        _AMOUNTS,
        "intended",
    )
    actual = _pack_into_struct(
        winning_terms(selection), QUOTE_ITEM_KEY, _AMOUNTS, "actual"
    )
    # A ship-to with a duplicate header or route loses all terms; other ship-tos lose only the terms that differ.
    outcomes = intended.join(actual, QUOTE_ITEM_KEY, "left").selectExpr(
        *QUOTE_ITEM_KEY,
        "intended",
        "stack(2, true, actual, false, NULL) AS (served, actual)",
    )
    return fan_out_join(
        outcomes.filter("NOT intended <=> actual"),
        quote_ship_tos,
        [*QUOTE_HEADER_KEY, "served"],
    ).selectExpr(
        *QUOTE_KEY_COLUMNS,
        "IF(actual IS NULL, 'lost', 'other_terms') AS finding",
        *[
            f"{side}.{amount} AS {side}_{amount}"
            for side in ("intended", "actual")
            for amount in _AMOUNTS
        ],
    )


def find_precedence_overrides(selection: QuoteSelection) -> DataFrame:
    """Return keys where SKU-level terms override product-line terms from the same quote."""
    selection, quote_ship_tos = materialize_scope(selection)
    tier_winners = select_tier_winners(selection).selectExpr(
        *TERM_KEY, "tier_3 AS own", "coalesce(tier_2, tier_1) AS inherited"
    )
    overrides = tier_winners.filter(
        "own IS NOT NULL AND inherited IS NOT NULL"
    ).selectExpr(
        *TERM_KEY,
        "own",
        "inherited.*",
        "inherited.raw_effective > own.raw_effective AS line_is_newer",
    )
    with_line_terms = decode_terms(overrides).selectExpr(
        *QUOTE_ITEM_KEY,
        "ppl",
        "line_is_newer",
        *[f"{amount} AS line_{amount}" for amount in _AMOUNTS],
        *[f"own.raw_{amount}" for amount in _AMOUNTS],
    )
    return expand_to_ship_tos(decode_terms(with_line_terms), quote_ship_tos).selectExpr(
        *QUOTE_KEY_COLUMNS,
        "ppl",
        *[f"line_{amount}" for amount in _AMOUNTS],
        *[f"{amount} AS sku_{amount}" for amount in _AMOUNTS],
        "line_is_newer",
    )


def find_tie_conflicts(selection: QuoteSelection) -> DataFrame:
    """Return keys with multiple winners in a tier after all five ranking criteria, and how the winners differ."""
    selection, quote_ship_tos = materialize_scope(selection)
    winner_counts = (
        pick_winning_quotes(selection)
        .groupBy(*TERM_KEY, "tier")
        .agg(
            F.expr("count(*) AS tied"),
            # Tied rows differ only in these columns. Set sizes are bounded by calendar days or the SKU's product lines.
            F.expr("bigint(size(collect_set(raw_expiry))) AS expiry_count"),
            F.expr("bigint(size(collect_set(ppl))) AS line_count"),
        )
    )
    status_counts = _count_headers(selection).selectExpr(
        *QUOTE_HEADER_KEY, "single_headers AS status_count"
    )
    ties = skew_aware_join(winner_counts, status_counts, QUOTE_HEADER_KEY).selectExpr(
        "*", "tied * status_count AS winner_count"
    )
    return expand_to_ship_tos(
        decode_terms(ties.filter("winner_count > 1")), quote_ship_tos
    ).selectExpr(
        "tier",
        *QUOTE_KEY_COLUMNS,
        "winner_count",
        "expiry_count",
        "line_count",
        "status_count",
    )


def compute_policy_funnel(selection: QuoteSelection) -> DataFrame:
    """Count candidates per quote type and tier, and how many remain after each rule.

    Versions of SKU-level and product-line terms are first counted against their own top-ranked version. After
    expansion to SKUs, a stage's count applies only if that version still ties with the tier's top-ranked row.
    """
    quote_counts, members = run_in_parallel(
        selection.headers.sparkSession,
        lambda: scratch_table(_count_headers_and_routes(selection)),
        lambda: scratch_table(selection.members),
    )
    selection = replace(selection, quotes=quote_counts, members=members)
    candidates = build_term_candidates(
        _count_by_stage(get_sku_level_terms(selection), TERM_KEY),
        _count_by_stage(get_line_level_terms(selection), LINE_TERM_KEY),
        selection.members,
    )
    # Each key now has at most two rows per product line of its SKU, so both windows can share one shuffle.
    key_window = f"PARTITION BY {comma_separated(TERM_KEY)}"
    tier_window = (
        f"{key_window}, tier {order_by(QUOTE_RANKING)} ROWS UNBOUNDED PRECEDING"
    )
    ranked = repartition_after_fan_out(candidates, TERM_KEY).selectExpr(
        "*",
        f"first(struct({comma_separated(_CRITERIA)})) OVER ({tier_window}) AS leader",
        f"row_number() OVER ({tier_window}) = 1 AND {is_rankable()} AS wins",
    )
    per_quote = (
        ranked.selectExpr(
            "*",
            f"wins AND tier = max(IF(wins, tier, NULL)) OVER ({key_window}) AS chosen",
        )
        .groupBy(*QUOTE_HEADER_KEY, "tier")
        .agg(
            F.expr("sum(terms) AS terms"),
            *[
                F.expr(f"sum(IF({is_tied}, {stage}, 0)) AS {stage}")
                for stage, is_tied in _TIED_WITH_LEADER.items()
            ],
            F.expr("count_if(chosen) AS chosen"),
        )
    )
    # Force a sort-merge join: the counts compress so well that Spark would broadcast millions of rows.
    return (
        per_quote.join(quote_counts.hint("merge"), QUOTE_HEADER_KEY)
        .groupBy("quote_type", "tier")
        .agg(
            F.expr("sum(terms * headers * routes) AS candidates"),
            *[
                F.expr(f"sum({stage} * single_headers * single_routes) AS {stage}")
                for stage in _STAGES
            ],
            F.expr(
                "sum(IF(single_headers > 0, chosen * single_routes, 0)) AS resolved"
            ),
        )
    )


def compute_fan_out_sizes(selection: QuoteSelection) -> DataFrame:
    """Count each quote's candidates, ship-tos and SKUs, and compute its share and rank by candidate count."""
    sku_counts = count_row_occurrences(
        get_sku_level_terms(selection).selectExpr(*QUOTE_HEADER_KEY, "sku"), "terms"
    )
    line_counts = count_row_occurrences(
        get_line_level_terms(selection).selectExpr(*QUOTE_HEADER_KEY, "ppl")
    )
    inherited_counts = expand_line_quotes(line_counts, selection.members).selectExpr(
        *QUOTE_HEADER_KEY,
        "sku",
        "copies * (int(line_tracked) + int(sku_tracked)) AS terms",
    )
    per_sku = (
        repartition_after_fan_out(
            sku_counts.union(inherited_counts), [*QUOTE_HEADER_KEY, "sku"]
        )
        .groupBy(*QUOTE_HEADER_KEY, "sku")
        .agg(F.expr("sum(terms) AS terms"))
    )
    per_quote = per_sku.groupBy(*QUOTE_HEADER_KEY).agg(
        F.expr("sum(terms) AS terms"), F.expr("count(*) AS sku_count")
    )
    sizes = checkpoint(
        per_quote.join(
            _count_headers_and_routes(selection), QUOTE_HEADER_KEY
        ).selectExpr(
            "quote_type",
            "quote_number",
            "terms * headers * routes AS candidate_rows",
            "ship_to_count",
            "sku_count",
        )
    )
    histogram = sizes.groupBy("candidate_rows").agg(
        F.expr("count(*) AS quotes"), F.expr("sum(candidate_rows) AS total")
    )
    # Rank distinct sizes in blocks, so only a few thousand block totals are shuffled to a single task.
    running_totals = with_running_totals(
        histogram,
        [],
        "candidate_rows",
        magnitude_block("candidate_rows"),
        ["quotes", "total"],
    )
    return skew_aware_join(sizes, running_totals, ["candidate_rows"]).selectExpr(
        *sizes.columns,
        "candidate_rows / total_overall AS row_share",
        "quotes_overall - quotes_so_far + 1 AS size_rank",
    )


def _pack_into_struct(
    df: DataFrame, key: Sequence[str], values: Sequence[str], name: str
) -> DataFrame:
    return df.selectExpr(*key, f"struct({comma_separated(values)}) AS {name}")


def _filter_affected_by_duplicates(
    selection: QuoteSelection, fully_affected_quotes: DataFrame
) -> QuoteSelection:
    """Filter the selection to lines that compete with a duplicate line, plus all lines of ``fully_affected_quotes``.

    Some lines of other keys may remain. None of those are duplicates, so both deduplication rules give the same result.
    """
    lines = selection.lines.selectExpr(
        *QUOTE_HEADER_KEY,
        "raw_quantity",
        *RAW_TERM_COLUMNS,
        "stack(2, true, sku, false, ppl) AS (is_sku, item)",
    ).filter("item IS NOT NULL")
    affected_items = scratch_table(
        _find_items_with_duplicates(lines, selection.members)
    )
    salt_expr = f"pmod(hash(item), {_NUM_SLICES}) AS slice"
    salted_quotes = scratch_table(
        affected_items.selectExpr(*QUOTE_HEADER_KEY, salt_expr, "false AS whole")
        .union(
            fully_affected_quotes.selectExpr(
                *QUOTE_HEADER_KEY, f"explode(sequence(0, {_NUM_SLICES - 1}))", "true"
            )
        )
        .groupBy(*QUOTE_HEADER_KEY, "slice")
        .agg(F.expr("bool_or(whole) AS whole"))
    )
    candidate_lines = skew_aware_join(
        lines.selectExpr("*", salt_expr),
        never_broadcast(salted_quotes),
        [*QUOTE_HEADER_KEY, "slice"],
    )
    affected_lines = flag_matching_keys(
        candidate_lines, never_broadcast(affected_items), _ITEM_KEY, "contested"
    ).filter("whole OR contested")
    output_lines = affected_lines.selectExpr(
        *QUOTE_HEADER_KEY,
        "raw_quantity",
        *RAW_TERM_COLUMNS,
        "IF(is_sku, item, NULL) AS sku",
        "IF(is_sku, NULL, item) AS ppl",
    )
    return replace(
        selection, quotes=salted_quotes, lines=scratch_table(output_lines), shared=None
    )


def _find_items_with_duplicates(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``_ITEM_KEY`` of each SKU covered by a duplicate line, and of each of that SKU's product lines.

    Terms are hashed before the shuffle. A hash collision only adds an extra key, whose lines are then compared in full.
    """
    versions = lines.selectExpr(
        *_ITEM_KEY, "is_sku", f"hash({comma_separated(RAW_TERM_COLUMNS)}) AS version"
    )
    duplicates = scratch_table(
        count_row_occurrences(versions)
        .filter("copies > 1")
        .select(*_ITEM_KEY, "is_sku")
        .distinct()
    )
    sku_duplicates = duplicates.filter("is_sku").withColumnRenamed("item", "sku")
    inherited_duplicates = expand_line_quotes(
        duplicates.filter("NOT is_sku").withColumnRenamed("item", "ppl"), members
    )
    affected_keys = sku_duplicates.select(*TERM_KEY).union(
        inherited_duplicates.select(*TERM_KEY)
    )
    with_product_lines = skew_aware_join(
        affected_keys, never_broadcast(members.select("sku", "ppl")), ["sku"], "left"
    )
    items = with_product_lines.selectExpr(
        *QUOTE_HEADER_KEY, "raw_quantity", "stack(2, sku, ppl) AS item"
    )
    return items.filter("item IS NOT NULL").distinct()


def _count_by_stage(terms: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's top-ranked criteria values, its ``terms`` count and the count remaining after each stage."""
    versions = count_row_occurrences(terms).selectExpr(*key, *_CRITERIA, "copies")
    top_ranked = _pack_into_struct(
        top_row_per_group(versions.filter("copies = 1"), key, QUOTE_RANKING),
        key,
        _CRITERIA,
        "leader",
    )
    return (
        skew_aware_join(versions, top_ranked, key, "left")
        .groupBy(
            *key, *[F.expr(f"leader.{column} AS {column}") for column in _CRITERIA]
        )
        .agg(
            F.expr("sum(copies) AS terms"),
            *[
                F.expr(f"count_if(copies = 1 AND {is_tied}) AS {stage}")
                for stage, is_tied in _TIED_WITH_LEADER.items()
            ],
        )
    )


def _count_headers(selection: QuoteSelection) -> DataFrame:
    by_quote = count_row_occurrences(selection.headers).groupBy(*QUOTE_HEADER_KEY)
    return by_quote.agg(
        F.expr("sum(copies) AS headers"),
        F.expr("count_if(copies = 1) AS single_headers"),
    )


def _count_headers_and_routes(selection: QuoteSelection) -> DataFrame:
    """Count total and non-duplicated headers and routes for each quote that has both."""
    routes = count_routes(selection).groupBy(*QUOTE_HEADER_KEY)
    return routes.agg(
        F.expr("sum(routes) AS routes"),
        F.expr("count_if(routes = 1) AS single_routes"),
        F.expr("count(*) AS ship_to_count"),
    ).join(_count_headers(selection), QUOTE_HEADER_KEY)
