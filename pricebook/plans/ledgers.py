"""Audit tables that persist across runs: the price change journal and the status of rejected quote lines."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from pricebook.functions.erp_values import julian_date_prefilter
from pricebook.functions.sql import comma_separated, literal
from pricebook.operators.joins import restrict_to_keys, union_all
from pricebook.operators.mutations import highest_id, is_existing_row, update_matching
from pricebook.operators.validation import QUOTE_LINE_CHECKS, validate
from pricebook.plans.quote_sync import (
    prepare_shared_inputs,
    sync_dummy_quotes,
    sync_quotes_full,
)
from pricebook.plans.run import Run, job
from pricebook.plans.sync import sync_list_prices
from pricebook.runtime import eager_shuffle_cleanup
from pricebook.sources.schemas import AUDIT, LEDGERS, PRICE_TABLES
from pricebook.sources.tables import scratch_table

REJECTED_LINES = "rejected_lines"

# Join key that matches a correction to a rejected line. The struct makes the comparison null-safe.
_SUBJECT = (
    "struct(quote_number, quote_type, sku, ppl, country, min_order_quantity) AS subject"
)


@job
def journal_price_changes(run: Run) -> DataFrame:
    """Sync the three price tables and append a change record for each written row to ``price_journal``.

    A sync updates the audit columns of every row it writes, so only the journal distinguishes real changes
    from no-op updates. Returns this run's entries.
    """
    before = run.store.price_tables()
    max_ids = {name: run.store.highest_id(name) for name in before}
    with eager_shuffle_cleanup(run.store.spark):
        written = _sync_price_tables(run)
        entries = [
            _build_journal_entries(
                name, written[name], before[name], run.time, max_ids[name]
            )
            for name in written
        ]
        return run.store.append("price_journal", union_all(entries))


@job
def track_rejected_lines(run: Run) -> None:
    """Append invalid quote lines changed since the last run to the ``rejected_line`` table.

    An earlier entry is marked as corrected once a run finds a valid line for the same quote, item, country
    and quantity, or any quantity if the entry's is null. The first run also includes lines without a valid
    update timestamp. The job has its own watermark and is a no-op if the run starts at or before it.
    """
    since = run.store.mark(REJECTED_LINES)
    if since is not None and run.time <= since:
        return
    validated = validate(run.erp.raw("quote_line"), QUOTE_LINE_CHECKS).filter(
        _changed_between_sql(since, run.time)
    )
    corrections = scratch_table(
        validated.filter(f"problem IS NULL AND {literal(since is not None)}")
        .selectExpr(
            "* EXCEPT (min_order_quantity)",
            "explode(array(min_order_quantity, NULL)) AS min_order_quantity",
        )
        .selectExpr(_SUBJECT)
        .distinct()
    )
    is_open = "corrected_at IS NULL"
    now = literal(run.time)

    def find_corrected(entries: DataFrame) -> DataFrame:
        return restrict_to_keys(
            entries.filter(is_open).selectExpr("*", _SUBJECT),
            corrections,
            ["subject"],
            unique=True,
        )

    def mark_corrected(entries: DataFrame) -> DataFrame:
        with_join_key = entries.selectExpr("*", _SUBJECT)
        return update_matching(
            with_join_key, corrections, ["subject"], {"corrected_at": now}, is_open
        )

    rejected = (
        validated.filter("problem IS NOT NULL")
        .selectExpr("*", f"{now} AS rejected_at")
        .to(LEDGERS["rejected_line"])
    )
    run.store.revise("rejected_line", find_corrected, mark_corrected, adding=rejected)
    run.store.set_mark(REJECTED_LINES, run.time)


def _sync_price_tables(run: Run) -> dict[str, DataFrame]:
    """Sync the three price tables in parallel and return the written rows by table name."""
    shared = prepare_shared_inputs(run)
    sync_jobs = {
        "list_price": sync_list_prices,
        "quote_price": partial(sync_quotes_full, shared=shared),
        "dummy_quote_price": partial(sync_dummy_quotes, shared=shared),
    }
    return dict(zip(sync_jobs, run.steps(*sync_jobs.values())))


def _build_journal_entries(
    name: str,
    written: DataFrame,
    existing: DataFrame,
    moment: datetime,
    max_id: int | None = None,
) -> DataFrame:
    """Build a journal entry for each written row. ``max_id`` defaults to the highest ID in ``existing``."""
    id_column = PRICE_TABLES[name]
    payload = f"struct({comma_separated(column for column in existing.columns if column not in AUDIT.names)})"
    amount_columns = (
        {"price": "list_price"}
        if name == "list_price"
        else {"price": "fixed_price", "discount": "discount"}
    )
    # Inserted rows have no previous version, so they skip the join and avoid a shuffle.
    is_existing = is_existing_row(
        id_column, highest_id(existing, id_column) if max_id is None else max_id
    )
    updates = written.filter(is_existing).join(
        existing.selectExpr(id_column, f"{payload} AS old"), id_column, "left"
    )
    entries = updates.unionByName(
        written.filter(~is_existing), allowMissingColumns=True
    ).selectExpr(
        "*",
        f"{literal(name)} AS table_name",
        f"{id_column} AS row_id",
        f"old.{id_column} AS kept_id",
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN old = {payload} THEN 'unchanged' ELSE 'updated' END AS change",
        *[f"{column} AS new_{alias}" for alias, column in amount_columns.items()],
        *[f"old.{column} AS old_{alias}" for alias, column in amount_columns.items()],
        f"{literal(moment)} AS synced_at",
    )
    return entries.to(LEDGERS["price_journal"])


def _changed_between_sql(since: datetime | None, until: datetime) -> str:
    if since is None:
        return f"e1_updated_date IS NULL OR e1_updated_date < {literal(until)}"
    in_period = (
        f"e1_updated_date >= {literal(since)} AND e1_updated_date < {literal(until)}"
    )
    return f"{julian_date_prefilter('raw.q5upmj', since)} AND {in_period}"
