"""Window calculations over groups that may be too large for one task.

A plain window sorts each group in a single task. These functions split the ordering range into
consecutive blocks. Each block is one window partition, and a second window over per-block aggregates
carries values across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import comma_separated
from pricebook.operators.joins import restrict_to_keys

_STEPS_PER_BLOCK = 1 << 16


def magnitude_block(column: str) -> str:
    """Return SQL that buckets positive 64-bit integers into at most 4,033 order-preserving, log-scale blocks."""
    return f"floor(log2({column}) * 64)"


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    block_expr: str,
    amount_columns: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total ``<amount>_so_far`` and a group total ``<amount>_overall`` per amount column.

    ``order_by`` must be unique within a group, and ``block_expr`` must be non-decreasing in that order.
    Both must be non-null, as must the key.
    """
    with_blocks = df.selectExpr("*", f"{block_expr} AS _block").filter(
        "_block IS NOT NULL"
    )
    block_key = [*key, "_block"]
    partition_clause = f"PARTITION BY {comma_separated(key)}" if key else ""
    block_sums = with_blocks.groupBy(*block_key).agg(
        *[F.expr(f"sum({amount}) AS {amount}") for amount in amount_columns]
    )
    block_offsets = block_sums.selectExpr(
        *block_key,
        *[
            f"sum({amount}) OVER ({partition_clause} ORDER BY _block) - {amount} AS _{amount}"
            for amount in amount_columns
        ],
        *[
            f"sum({amount}) OVER ({partition_clause}) AS {amount}_overall"
            for amount in amount_columns
        ],
    )
    running_window = f"OVER (PARTITION BY {comma_separated(block_key)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return with_blocks.join(block_offsets, block_key).selectExpr(
        *df.columns,
        *[
            f"_{amount} + sum({amount}) {running_window} AS {amount}_so_far"
            for amount in amount_columns
        ],
        *[f"{amount}_overall" for amount in amount_columns],
    )


def with_lag_and_lead(
    df: DataFrame, key: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``position``, and the lag and lead of ``columns`` as structs ``before`` and ``after``.

    ``order_by`` must be an integer column that is unique within a group. It and the key must be non-null.
    """
    with_blocks = df.selectExpr(
        "*",
        f"{order_by} DIV {_STEPS_PER_BLOCK} AS _block",
        f"struct({comma_separated(columns)}) AS _shown",
    )
    block_key = [*key, "_block"]
    nonzero_block_rows = df.filter(
        f"{order_by} >= {_STEPS_PER_BLOCK} OR {order_by} <= -{_STEPS_PER_BLOCK}"
    )
    block_summaries = (
        restrict_to_keys(with_blocks, nonzero_block_rows, key)
        .groupBy(*block_key)
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"min_by(_shown, {order_by}) AS head"),
            F.expr(f"max_by(_shown, {order_by}) AS tail"),
        )
    )
    cross_block_window = f"OVER (PARTITION BY {comma_separated(key)} ORDER BY _block)"
    block_boundaries = block_summaries.selectExpr(
        *block_key,
        f"sum(size) {cross_block_window} - size AS _passed",
        f"lag(tail) {cross_block_window} AS _before",
        f"lead(head) {cross_block_window} AS _after",
    )
    block_window = (
        f"OVER (PARTITION BY {comma_separated(block_key)} ORDER BY {order_by})"
    )
    return with_blocks.join(block_boundaries, block_key, "left").selectExpr(
        *df.columns,
        f"coalesce(_passed, 0) + row_number() {block_window} AS position",
        f"coalesce(lag(_shown) {block_window}, _before) AS before",
        f"coalesce(lead(_shown) {block_window}, _after) AS after",
    )


def filter_running_minima(
    df: DataFrame, key: Sequence[str], order_by: str, value_expr: str
) -> DataFrame:
    """Return the rows where ``value_expr`` equals its running minimum within the group.

    ``order_by`` must be an integer column that is unique within a group. It, the key and the value must be non-null.
    """
    with_blocks = df.selectExpr(
        "*", f"{order_by} DIV {_STEPS_PER_BLOCK} AS _block", f"{value_expr} AS _value"
    )
    block_key = ["_block", *key]
    preceding_window = f"OVER (PARTITION BY {comma_separated(key)} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    block_minima = with_blocks.groupBy(*block_key).agg(F.expr("min(_value) AS _low"))
    preceding_minima = block_minima.selectExpr(
        *block_key, f"min(_low) {preceding_window} AS _before"
    )
    running_window = f"OVER (PARTITION BY {comma_separated(block_key)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    with_running_min = with_blocks.join(preceding_minima, block_key).selectExpr(
        "*", f"least(_before, min(_value) {running_window}) AS _record"
    )
    return with_running_min.filter("_value = _record").select(*df.columns)


def cumulative_period_counts(
    periods: DataFrame, key: Sequence[str], moments: DataFrame | None = None
) -> DataFrame:
    """Count the periods ``started`` at or before, and ``ended`` strictly before, each period boundary ``moment``.

    Periods run from ``effective_date`` to ``expiration_date`` inclusive and must not be reversed. ``moments``
    supplies additional timestamps to evaluate. The number of periods overlapping an interval is the number
    started by its end minus the number ended before its start, which avoids a pairwise join.
    """
    events = periods.selectExpr(
        *key,
        "stack(2, effective_date, 1, 0, expiration_date, 0, 1) AS (moment, starts, ends)",
    )
    if moments is not None:
        events = events.unionByName(
            moments.selectExpr(*key, "moment", "0 AS starts", "0 AS ends")
        )
    event_counts = events.groupBy(*key, "moment").agg(
        F.expr("sum(starts) AS starts"), F.expr("sum(ends) AS ends")
    )
    totals = with_running_totals(
        event_counts, key, "moment", "CAST(moment AS DATE)", ["starts", "ends"]
    )
    return totals.selectExpr(
        *key,
        "moment",
        "starts_so_far AS started",
        "ends_so_far - ends AS ended",
        "starts_overall AS periods",
    )
