"""Mix corpus sources according to target weights, with exact word budgets."""

import re
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.sql import comma_separated, literal
from pricebook.llm.corpus import DOCUMENT_KEY, WORD_PATTERN, to_keyed_rows
from pricebook.llm.workers import apply_text_udf
from pricebook.operators.joins import skew_aware_join
from pricebook.operators.sequences import with_running_totals
from pricebook.sources.tables import scratch_table

# Null-safe join and sort key for a source. Sorts by code point, nulls last.
_SOURCE_KEY = "struct(source IS NULL AS is_missing, source) AS origin"


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``weight_cycle`` in code point order, nulls last."""
    sources = docs.select("source").distinct().selectExpr(_SOURCE_KEY, "1 AS sources")
    weight_expr = f"array({comma_separated(map(literal, weight_cycle))})[int((sources_so_far - 1) % {len(weight_cycle)})] AS weight"
    return _prefix_sums(sources, [], "origin", ["sources"]).selectExpr(
        "origin.source", weight_expr
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute ``taken``, the number of words to sample from each row across all epochs.

    The total budget is ``share`` of the corpus word count, allocated to sources by ``weight``. Each source is capped
    at ``max_epochs`` times its size, and any excess is redistributed to the others. A source's documents are shuffled
    by hash and read in that order every epoch until its rounded ``target`` is reached, possibly mid-document.

    Returns one row per row of ``docs``, duplicates included, with ``key``, ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``. Null text counts as zero words, a null source is treated as its own
    source, and sources without a positive weight contribute nothing. The result is deterministic for the same rows
    and seed, regardless of partitioning.
    """
    size_expr = (
        f"bigint(coalesce(regexp_count(text, {literal(WORD_PATTERN)}), 0)) AS size"
    )
    # The serial only breaks ties between duplicate rows, so they can be spread across range partitions.
    doc_sizes = scratch_table(
        docs.selectExpr(
            DOCUMENT_KEY,
            _SOURCE_KEY,
            size_expr,
            "monotonically_increasing_id() AS serial",
        )
    )
    targets = _compute_source_targets(doc_sizes, weights, share, max_epochs)

    shuffled = doc_sizes.selectExpr(
        "*", f"struct(xxhash64({int(seed)}L, key) AS draw, key, serial) AS place"
    )
    running_totals = _prefix_sums(shuffled, ["origin"], "place", ["size"])
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    partial_epoch_words = (
        f"greatest(0, least(size, {budget} % {epoch_size} - (size_so_far - size)))"
    )
    return skew_aware_join(running_totals, targets, ["origin"]).selectExpr(
        "key",
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        f"{budget} DIV {epoch_size} * size + {partial_epoch_words} AS taken",
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, copies_per_block: int = 4_096
) -> DataFrame:
    """Replicate and truncate documents according to a ``plan_mix`` plan, preserving all columns.

    A document is emitted once per epoch that includes it in full, plus one truncated copy if the word budget ends
    inside it. Documents with no words are dropped. Rows with the same id, text and source are deduplicated before
    replication. Copies beyond the first ``copies_per_block`` are generated in blocks of that size across tasks.
    """
    copy_counts = scratch_table(
        plan.filter("taken > 0")
        .selectExpr("struct(key.*, source) AS document", "size", "taken")
        .groupBy("document")
        .agg(
            F.expr("sum(taken DIV size) AS whole"), F.expr("sum(taken % size) AS rest")
        )
        .selectExpr("*", "whole + int(rest > 0) AS epochs")
    )
    keyed_docs = to_keyed_rows(docs).selectExpr(
        "struct(key.*, row.source) AS document", "row"
    )
    unique_docs = keyed_docs.selectExpr(
        "*", "row_number() OVER (PARTITION BY document ORDER BY document) AS copy"
    ).filter("copy = 1")
    blocks = unique_docs.join(copy_counts.selectExpr("*", "0L AS made"), "document")
    hot_docs = copy_counts.filter(f"epochs > {copies_per_block}")
    if not hot_docs.isEmpty():
        offset_expr = f"explode(sequence({copies_per_block}L, epochs - 1, {copies_per_block}L)) AS made"
        # An explicit partition count stops Spark from coalescing the blocks, which are small until exploded.
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        extra_blocks = (
            unique_docs.join(hot_docs, "document")
            .selectExpr("*", offset_expr)
            .repartition(num_partitions, "document", "made")
        )
        blocks = blocks.unionByName(extra_blocks)
    epoch_expr = f"explode(sequence(made + 1, least(made + {copies_per_block}, epochs))) AS epoch"
    copies = blocks.selectExpr("row", "whole", "rest", epoch_expr)
    is_truncated = F.expr("epoch > whole")
    truncated_text = apply_text_udf(
        _truncate_to_words, "binary", F.when(is_truncated, F.col("row.text")), "rest"
    ).cast("string")
    text = F.when(is_truncated, truncated_text).otherwise(F.col("row.text"))
    return copies.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common scale factor, up to its cap.

    Sources saturate in ascending order of cap / weight. Assuming all preceding sources are saturated, each source
    yields a candidate scale of remaining budget / remaining weight. The correct scale is the largest candidate.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(F.expr(_SOURCE_KEY))
        .agg(F.expr("double(max(weight)) AS weight"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.expr("sum(size) AS source_size"))
    sources = scratch_table(
        source_sizes.join(source_weights, "origin", "left").selectExpr(
            "*", f"source_size * {int(max_epochs)} AS most"
        )
    )
    total_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = sources.filter("weight IS NOT NULL").selectExpr(
        "most", "weight", "struct(most / weight, origin) AS turn"
    )
    candidate_scale = (F.lit(total_budget) - F.expr("most_so_far - most")) / F.expr(
        "weight_overall - weight_so_far + weight"
    )
    scale = (
        _prefix_sums(active_sources, [], "turn", ["most", "weight"])
        .agg(F.max(candidate_scale))
        .first()[0]
        or 0.0
    )
    target = F.least(
        F.col("most").cast("double"), F.expr("coalesce(weight, 0)") * scale
    )
    return sources.select("origin", "source_size", target.alias("target"))


def _prefix_sums(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Compute running totals over evenly sized range partitions, so a large group spans many partitions.

    Spark picks range boundaries by sampling. The partitioned rows are materialized so that both passes, and any
    retry, see the same boundaries.
    """
    partitioned = scratch_table(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "range", F.spark_partition_id()
        )
    )
    return with_running_totals(partitioned, group_cols, order_col, "range", value_cols)


def _truncate_to_words(text: bytes, count: int) -> bytes:
    word_ends = (
        match.end() for match in islice(re.finditer(WORD_PATTERN.encode(), text), count)
    )
    return text[: max(word_ends, default=0)]
