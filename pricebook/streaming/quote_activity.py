"""Streaming metrics for quote edits: hourly change counts and edit sessions per quote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.erp_values import (
    DISCOUNT_SCALE,
    decode_amount,
    decode_time,
    decode_timestamp,
)
from pricebook.functions.sql import comma_separated
from pricebook.operators.joins import restrict_to_keys
from pricebook.operators.normalize import normalize_erp_codes
from pricebook.sources.schemas import LONG, TIMESTAMP, QUOTE_HEADER_KEY, STRING, schema
from pricebook.streaming.running import (
    Stream,
    get_pinned_partition_count,
    maintain_aggregate,
    start,
)
from pricebook.streaming.targets import Buckets, KeyedTable

SESSIONS = schema(
    quote_type=STRING,
    quote_number=LONG,
    session_start=TIMESTAMP,
    last_edit=TIMESTAMP,
    line_count=LONG,
)


def stream_quote_change_counts(
    raw_lines: DataFrame, stream_dir: str, trigger_interval: str | None = None
) -> Stream:
    """Maintain the changed-line count and maximum discount per clock hour and quote type."""
    counts = (
        _extract_edits(raw_lines, slot_seconds=3600)
        .groupBy(F.expr("slot AS hour_start"), "quote_type")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count(ppl) AS line_level_count"),
            F.expr(
                f"{decode_amount('max(raw_discount)', DISCOUNT_SCALE)} AS max_discount"
            ),
        )
    )
    return maintain_aggregate(
        counts, ["hour_start", "quote_type"], stream_dir, trigger_interval
    )


def stream_quote_edit_sessions(
    raw_lines: DataFrame,
    stream_dir: str,
    trigger_interval: str | None = None,
    gap_minutes: int = 30,
) -> Stream:
    """Sessionize each quote's edits, grouping consecutive edits that are at most ``gap_minutes`` apart.

    Spark's session windows need a watermark to close. Each micro-batch is merged with the stored
    sessions instead, so an arbitrarily late edit can still merge two sessions. A batch reads the buckets
    containing its quotes, and sorts and writes only those quotes' sessions near the edited dates.
    """
    spark = raw_lines.sparkSession
    buckets = Buckets(QUOTE_HEADER_KEY, get_pinned_partition_count(spark, stream_dir))
    target = KeyedTable(
        spark,
        f"{stream_dir}/table",
        SESSIONS,
        [*QUOTE_HEADER_KEY, "session_start"],
        buckets,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Edits in the same time slot always share a session. Pre-aggregating limits the window
        # function's input to one row per quote and slot, even for hot keys.
        slot_sessions = batch_df.groupBy(*QUOTE_HEADER_KEY, "slot").agg(
            F.expr("min(edited_at) AS session_start"),
            F.expr("max(edited_at) AS last_edit"),
            F.expr("count(*) AS line_count"),
        )
        existing = _find_nearby_sessions(
            target.read(only=batch_df), batch_df, gap_minutes
        )
        target.upsert(
            merge_sessions(
                existing.unionByName(slot_sessions.drop("slot")), gap_minutes
            ),
            batch_id,
            existing,
        )

    edits = _extract_edits(raw_lines, slot_seconds=gap_minutes * 60).filter(
        "quote_number IS NOT NULL"
    )
    writer = edits.select(
        *QUOTE_HEADER_KEY, "slot", "edited_at"
    ).writeStream.foreachBatch(merge_batch)
    return Stream([start(spark, writer, stream_dir, trigger_interval)], target.read)


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge sessions of the same quote that overlap or are at most ``gap_minutes`` apart."""
    window_spec = (
        f"PARTITION BY {comma_separated(QUOTE_HEADER_KEY)} ORDER BY session_start"
    )
    previous_end = f"max(last_edit) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions.selectExpr(
            "*",
            f"session_start > {previous_end} + INTERVAL {gap_minutes} MINUTES AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS session")
        .groupBy(*QUOTE_HEADER_KEY, "session")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(last_edit) AS last_edit"),
            F.expr("sum(line_count) AS line_count"),
        )
        .drop("session")
    )


def _find_nearby_sessions(
    sessions: DataFrame, edits: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return sessions within ``gap_minutes`` of any day on which the same quote appears in ``edits``."""
    gap = f"INTERVAL {gap_minutes} MINUTES"
    session_days = sessions.selectExpr(
        "*",
        f"explode(sequence(date(session_start - {gap}), date(last_edit + {gap}))) AS day",
    )
    edit_days = edits.selectExpr(*QUOTE_HEADER_KEY, "date(edited_at) AS day")
    return (
        restrict_to_keys(session_days, edit_days, [*QUOTE_HEADER_KEY, "day"])
        .drop("day")
        .distinct()
    )


def _extract_edits(raw_lines: DataFrame, slot_seconds: int) -> DataFrame:
    """Return lines that have a quote type and a valid edit timestamp.

    Adds ``edited_at`` and ``slot``, the start of the edit's time bucket within the day.
    """
    seconds = decode_time("raw_update_clock")
    edits = normalize_erp_codes(raw_lines, "quote_line").selectExpr(
        "*",
        f"{decode_timestamp('raw_update_day', seconds)} AS edited_at",
        f"{decode_timestamp('raw_update_day', f'{seconds} DIV {slot_seconds} * {slot_seconds}')} AS slot",
    )
    return edits.filter("quote_type != '' AND edited_at IS NOT NULL")
