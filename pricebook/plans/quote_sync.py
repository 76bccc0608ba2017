"""Jobs that sync the quote tables with the ERP and backfill or repair what a regular sync misses."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.erp_values import updated_since
from pricebook.functions.ranking import highest
from pricebook.functions.sql import equals, comma_separated, literal
from pricebook.operators.catalog import select_products
from pricebook.operators.feeds import filter_updated_since
from pricebook.operators.groups import top_row_per_group
from pricebook.operators.joins import (
    skew_aware_join,
    fan_out_join,
    flag_matching_keys,
    never_broadcast,
    restrict_to_keys,
)
from pricebook.operators.mutations import audit_values, delete_by_keys, update_matching
from pricebook.operators.quote_resolution import (
    TERM_KEY,
    apply_quote_precedence,
    count_routes,
    decode_terms,
    expand_to_ship_tos,
    resolve_quotes,
    materialize_scope,
    select_tier_winners,
    winning_terms,
)
from pricebook.operators.quote_selection import (
    QuoteSelection,
    SharedInputs,
    find_fractional_quantity_lines,
    is_line_changed,
    select_dummy_quotes,
    select_quotes,
)
from pricebook.plans.run import DUMMY_SYNC, SYNC, Run, job
from pricebook.rules import PRODUCT_LINE, SKU
from pricebook.sources.schemas import QUOTE_HEADER_KEY, QUOTE_KEY, QUOTE_ITEM_KEY
from pricebook.sources.tables import scratch_table

_ASSIGNMENT_KEY = [*QUOTE_HEADER_KEY, "st"]


@job
def sync_quotes_full(run: Run, shared: SharedInputs | None = None) -> DataFrame:
    """Upsert and return the terms of all open, active quotes, without deleting rows or advancing the watermark."""
    selection = selected_quotes(run).sharing(shared, run.rules.quote_types)
    return _store_quotes(
        run, selection, run.stamp(resolve_quotes(selection)), touched=None
    )


@job
def sync_quotes_incremental(run: Run, shared: SharedInputs | None = None) -> None:
    """Upsert the terms of lines changed since the watermark, or of all open lines if no watermark is set.

    Only changed lines are ranked, so a change can overwrite existing terms that would have outranked it.
    """
    since = run.store.mark(SYNC)
    selection, touched = (
        (selected_quotes(run), None)
        if since is None
        else _select_changed_quotes(run, since)
    )
    selection = selection.sharing(shared, run.rules.quote_types)
    _store_quotes(run, selection, run.stamp(resolve_quotes(selection)), touched)
    run.store.set_mark(SYNC, run.time)


@job
def sync_dummy_quotes(run: Run, shared: SharedInputs | None = None) -> DataFrame:
    """Upsert the default price list and return the written rows. The merge key excludes the ship-to."""
    since = run.store.mark(DUMMY_SYNC)
    selection = select_dummy_quotes(
        run.erp, run.store.table("product"), run.today, since, run.rules
    )
    selection = selection.sharing(shared, run.rules.dummy_quote_types)
    written, _ = run.together(
        lambda: run.store.merge(
            "dummy_quote_price", run.stamp(resolve_quotes(selection)), QUOTE_ITEM_KEY
        ),
        lambda: run.store.set_aside(
            "dummy_quote_line", find_fractional_quantity_lines(selection.side_lines)
        ),
    )
    run.store.set_mark(DUMMY_SYNC, run.time)
    return written


@job
def catch_up_daily_syncs(run: Run) -> None:
    """Update the quotes as if a sync had run daily at this time of day since the watermark.

    The missed syncs are resolved in a single pass. Each line is assigned to the sync that would have processed
    it, and for each key the latest sync with a winner determines the terms and ``updated_date``. If exports
    have run in the meantime, rewind the export watermark, or the backdated rows will not be exported.
    """
    since = _require_watermark(run)
    start_times = get_daily_start_times(since, run.time)
    if not start_times:
        return
    changed, touched = _select_changed_quotes(run, since)
    changed, assignments = materialize_scope(changed)
    selection = replace(changed, lines=_assign_to_syncs(changed.lines, start_times))
    winners = apply_quote_precedence(
        select_tier_winners(selection, within=["sync_number"])
    )
    terms = decode_terms(top_row_per_group(winners, TERM_KEY, [highest("sync_number")]))
    backdated = run.stamp(terms).withColumn(
        "updated_date",
        F.expr(f"array({comma_separated(map(literal, start_times))})[sync_number]"),
    )
    _store_quotes(run, selection, expand_to_ship_tos(backdated, assignments), touched)
    run.store.set_mark(SYNC, start_times[-1])


@job
def resync_changed_quotes(run: Run) -> None:
    """Fully resolve and replace every quote that has a changed line.

    Unlike in the incremental sync, a lower-ranked change cannot win, and withdrawn terms are deleted.
    """
    lines = run.erp.lines.filter(is_line_changed(_require_watermark(run), run.today))
    changed_keys = scratch_table(lines.select(*QUOTE_HEADER_KEY).distinct())
    selection = selected_quotes(run).limited_to(changed_keys)
    rejected = restrict_to_keys(
        find_fractional_quantity_lines(selection.lines),
        changed_keys,
        QUOTE_HEADER_KEY,
        unique=True,
    )
    run.together(
        lambda: run.store.replace(
            "quote_price",
            changed_keys,
            QUOTE_HEADER_KEY,
            run.stamp(resolve_quotes(selection)),
        ),
        lambda: run.store.set_aside("quote_line", rejected),
    )
    run.store.set_mark(SYNC, run.time)


@job
def backfill_new_scope(run: Run, since: datetime | None = None) -> DataFrame:
    """Backfill quotes for ship-tos and products written since the watermark and return the inserted rows.

    The incremental sync misses these quotes because none of their lines changed. Existing rows are not modified.
    """
    since = since or _require_watermark(run)
    products = filter_updated_since(run.store.table("product"), since)
    new_skus = select_products(products, ["product AS sku"], product_type=SKU)
    new_lines = select_products(products, ["product AS ppl"], product_type=PRODUCT_LINE)
    new_ship_tos = filter_updated_since(run.store.table("ship_to"), since)

    selection, assignments = materialize_scope(selected_quotes(run))
    terms = flag_matching_keys(winning_terms(selection), new_skus, ["sku"], "new_sku")
    terms = flag_matching_keys(terms, new_lines, ["ppl"], "new_line").selectExpr(
        "*", "new_sku OR new_line AS new_terms"
    )
    # Join terms for new products to all assigned ship-tos, and other terms only to the new ship-tos.
    new_assignments = restrict_to_keys(
        assignments, new_ship_tos, ["st"], unique=True
    ).selectExpr("*", "false AS new_terms")
    target_assignments = assignments.selectExpr("*", "true AS new_terms").union(
        new_assignments
    )
    in_new_scope = fan_out_join(
        terms, target_assignments, [*QUOTE_HEADER_KEY, "new_terms"]
    )
    missing = delete_by_keys(
        in_new_scope,
        never_broadcast(run.store.table("quote_price")),
        QUOTE_KEY,
        unique=True,
    )
    return run.store.append("quote_price", run.stamp(missing))


@job
def sync_quote_assignments(run: Run) -> DataFrame:
    """Insert quote prices for newly assigned ship-tos and delete those whose assignment was revoked.

    Regular syncs miss these changes because no quote line is modified. The watermark is not advanced. Returns
    totals of the inserted or deleted rows per quote and ship-to, with ``change`` set to granted or revoked.
    """
    selection = selected_quotes(run)
    existing = run.store.table("quote_price")
    existing_assignments = scratch_table(existing.select(*_ASSIGNMENT_KEY).distinct())
    (scoped_selection, assignments), revoked = run.together(
        lambda: materialize_scope(selection),
        lambda: scratch_table(
            existing_assignments.join(
                count_routes(selection), _ASSIGNMENT_KEY, "left_anti"
            )
        ),
    )
    new_assignments = scratch_table(
        assignments.join(existing_assignments, _ASSIGNMENT_KEY, "left_anti")
    )
    granted = expand_to_ship_tos(
        winning_terms(replace(scoped_selection, quotes=new_assignments)),
        new_assignments,
    )
    inserted = run.store.replace(
        "quote_price", revoked, _ASSIGNMENT_KEY, run.stamp(granted)
    )
    deleted = restrict_to_keys(existing, revoked, _ASSIGNMENT_KEY, unique=True)
    return (
        inserted.selectExpr("*", "'granted' AS change")
        .unionByName(deleted.selectExpr("*", "'revoked' AS change"))
        .groupBy("quote_type", "quote_number", "st", "change")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT sku) AS sku_count"),
            F.expr(
                "CAST(coalesce(sum(fixed_price), 0) AS DECIMAL(38, 4)) AS price_sum"
            ),
            F.expr(
                "CAST(coalesce(sum(discount), 0) AS DECIMAL(38, 5)) AS discount_sum"
            ),
        )
    )


@job
def refresh_quote_status(run: Run) -> DataFrame:
    """Propagate quote header status changes, such as cancellations, to both quote tables.

    Syncs miss these unless a line also changed. Returns the old and new status of each changed ``quote_price`` row.
    """
    headers = run.erp.headers.filter(
        f"{equals('country', run.rules.country)} AND quote_status IS NOT NULL"
    )
    statuses = scratch_table(
        headers.groupBy(*QUOTE_HEADER_KEY).agg(
            F.expr("min(quote_status) AS new_status")
        )
    )
    is_stale = "quote_status != new_status"

    def find_stale_rows(existing: DataFrame) -> DataFrame:
        return skew_aware_join(existing, statuses, QUOTE_HEADER_KEY).filter(is_stale)

    changes = find_stale_rows(run.store.paired_table("quote_price"))
    values = {"quote_status": "new_status", **audit_values(run.time, run.rules)}
    update_status = partial(
        update_matching,
        matches=statuses,
        key=QUOTE_HEADER_KEY,
        values=values,
        condition=is_stale,
    )
    tables = ("quote_price", "dummy_quote_price")
    run.together(
        *[
            partial(run.store.revise, name, find_stale_rows, update_status)
            for name in tables
        ]
    )
    return changes.selectExpr(
        "quote_price_id",
        "quote_type",
        "quote_number",
        "quote_status AS old_status",
        "new_status",
    )


def selected_quotes(run: Run, since: datetime | None = None) -> QuoteSelection:
    """Select the quotes in scope for the run's store: all open quotes, or those changed since a timestamp."""
    return select_quotes(
        run.erp,
        run.store.table("product"),
        run.store.table("ship_to"),
        run.today,
        since,
        run.rules,
    )


def prepare_shared_inputs(
    run: Run, since: datetime | None = None
) -> SharedInputs | None:
    """Materialize the inputs shared by a quote sync from ``since`` and the default price list sync.

    Each sync would otherwise scan all quote lines once for product line references and once for rows to quarantine.
    Returns None if the syncs start from different timestamps, because they then process different lines.
    """
    if since != run.store.mark(DUMMY_SYNC):
        return None
    quote_types = tuple(
        dict.fromkeys([*run.rules.quote_types, *run.rules.dummy_quote_types])
    )
    combined = selected_quotes(
        replace(run, rules=replace(run.rules, quote_types=quote_types)), since
    )
    return SharedInputs(
        *run.together(
            lambda: scratch_table(combined.members),
            lambda: scratch_table(combined.side_lines),
        )
    )


def get_daily_start_times(since: datetime, until: datetime) -> list[datetime]:
    """Return ascending timestamps one day apart, starting after ``since`` and ending at ``until``."""
    num_days = -((since - until) // timedelta(days=1))
    return [until - timedelta(days=offset) for offset in reversed(range(num_days))]


def _assign_to_syncs(lines: DataFrame, start_times: Sequence[datetime]) -> DataFrame:
    """Add ``sync_number``, the index of the first sync after each line's update, and drop lines without one."""
    when_clauses = " ".join(
        f"WHEN NOT {updated_since('raw_update_day', 'raw_update_clock', start_time)} THEN {sync_number}"
        for sync_number, start_time in enumerate(start_times)
    )
    numbered = lines.filter("raw_update_clock IS NOT NULL").selectExpr(
        "*", f"CASE {when_clauses} END AS sync_number"
    )
    return numbered.filter("sync_number IS NOT NULL")


def _select_changed_quotes(
    run: Run, since: datetime
) -> tuple[QuoteSelection, DataFrame]:
    """Return the selection of changed lines and their quote keys. Only these quotes are routed to ship-tos."""
    selection = selected_quotes(run, since)
    touched = scratch_table(selection.lines.select(*QUOTE_HEADER_KEY).distinct())
    return selection.limited_to(touched, unique=True), touched


def _store_quotes(
    run: Run, selection: QuoteSelection, changes: DataFrame, touched: DataFrame | None
) -> DataFrame:
    written, _ = run.together(
        lambda: run.store.merge("quote_price", changes, QUOTE_KEY, within=touched),
        lambda: run.store.set_aside(
            "quote_line", find_fractional_quantity_lines(selection.side_lines)
        ),
    )
    return written


def _require_watermark(run: Run) -> datetime:
    watermark = run.store.mark(SYNC)
    if watermark is None:
        raise ValueError(
            "the store has no sync mark; run a sync first or set the marks"
        )
    return watermark
