"""Reconstruct the history of winning versions for each quote term, which the store overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.ranking import sort_key
from pricebook.functions.sql import comma_separated
from pricebook.operators.groups import top_row_per_group, drop_repeated_rows
from pricebook.operators.normalize import (
    normalize_erp_amounts,
    normalize_erp_codes,
    normalize_erp_dates,
)
from pricebook.operators.quote_resolution import (
    LATEST_EXPIRY,
    QUOTE_RANKING,
    RAW_TERM_COLUMNS,
    decode_terms,
)
from pricebook.operators.quote_selection import is_in_scope
from pricebook.operators.sequences import filter_running_minima, with_lag_and_lead
from pricebook.operators.validation import QUOTE_LINE_CHECKS, validate
from pricebook.rules import DEFAULT_RULES, Rules
from pricebook.sources.erp import Erp
from pricebook.sources.tables import scratch_table

VERSIONS_PER_WINDOW = 200_000

_PREFERENCE = (*QUOTE_RANKING, LATEST_EXPIRY)
_TERM_KEY = ["quote_number", "quote_type", "sku", "ppl", "min_order_quantity"]
_BUCKET = f"pmod(xxhash64({comma_separated(_TERM_KEY)}), 32768)"
_EPOCH_SECONDS = (
    "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', e1_updated_date) AS second"
)


def build_term_history(
    erp: Erp,
    rules: Rules = DEFAULT_RULES,
    versions_per_window: int = VERSIONS_PER_WINDOW,
) -> DataFrame:
    """Return each term version that outranked all versions known at the time, with the period it ranked first.

    A term is keyed by quote, SKU or product line, and minimum quantity. Only valid lines are used, including
    expired and future-dated ones. As in a sync, all copies of a duplicate version are dropped.

    To detect skew, lines are first counted in a fixed number of hash buckets by term. A bucket that exceeds
    ``versions_per_window`` may contain a term too large for one task, so its terms are split into time blocks.
    Both paths produce the same result.
    """
    erp = erp.narrowed(rules)
    bucket_counts = (
        normalize_erp_amounts(erp.lines).groupBy(F.expr(f"{_BUCKET} AS bucket")).count()
    )
    skewed_buckets = [
        row.bucket
        for row in bucket_counts.filter(f"count > {versions_per_window}").collect()
    ]
    is_skewed = F.expr(_BUCKET).isin(skewed_buckets)

    validated = validate(erp.raw("quote_line"), QUOTE_LINE_CHECKS)
    valid_lines = normalize_erp_codes(
        validated.filter(f"problem IS NULL AND {is_in_scope(rules)}").select("raw.*"),
        "quote_line",
    )
    versions = normalize_erp_amounts(valid_lines).selectExpr(
        *_TERM_KEY, *RAW_TERM_COLUMNS
    )
    winners = _find_winners_in_one_shuffle(versions.filter(~is_skewed))
    if skewed_buckets:
        winners = winners.unionByName(
            _find_winners_in_blocks(versions.filter(is_skewed))
        )
    return decode_terms(winners).selectExpr(
        "quote_type",
        "quote_number",
        "sku",
        "ppl",
        "min_order_quantity",
        "int(position) AS version_no",
        "e1_updated_date AS known_from",
        "known_until",
        "discount",
        "fixed_price",
        "effective_date",
        "expiration_date",
    )


def _find_winners_in_one_shuffle(versions: DataFrame) -> DataFrame:
    timestamped = _add_update_timestamps(
        drop_repeated_rows(versions.repartition(*_TERM_KEY))
    )
    # The default RANGE frame includes all versions from the same second, so only the top-ranked one can win.
    term_window = f"OVER (PARTITION BY {comma_separated(_TERM_KEY)} ORDER BY second)"
    ranking_key = sort_key(_PREFERENCE)
    winners = timestamped.selectExpr(
        "*", f"min({ranking_key}) {term_window} AS record"
    ).filter(f"{ranking_key} = record")
    return winners.selectExpr(
        *versions.columns,
        f"row_number() {term_window} AS position",
        f"lead(e1_updated_date) {term_window} AS known_until",
    )


def _find_winners_in_blocks(versions: DataFrame) -> DataFrame:
    # Pack the key into a struct so that null fields compare equal.
    timestamped = _add_update_timestamps(
        drop_repeated_rows(
            versions.selectExpr(
                f"struct({comma_separated(_TERM_KEY)}) AS term", *RAW_TERM_COLUMNS
            )
        )
    )
    candidates = scratch_table(
        top_row_per_group(timestamped, ["second", "term"], _PREFERENCE)
    )
    winners = scratch_table(
        filter_running_minima(candidates, ["term"], "second", sort_key(_PREFERENCE))
    )
    return with_lag_and_lead(
        winners, ["term"], "second", ["e1_updated_date"]
    ).selectExpr(
        "term.*", *RAW_TERM_COLUMNS, "position", "after.e1_updated_date AS known_until"
    )


def _add_update_timestamps(versions: DataFrame) -> DataFrame:
    return normalize_erp_dates(versions).selectExpr(
        *versions.columns, "e1_updated_date", _EPOCH_SECONDS
    )
