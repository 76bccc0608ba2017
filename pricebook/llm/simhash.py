"""Near-duplicate detection with SimHash: find documents whose 64-bit fingerprints differ in only a few bits.

Fingerprints within Hamming distance d are found as in Zhang et al., "HmSearch" (2013). They are split into d // 2 + 1
segments, at least one of which must differ by at most one bit. Masking that bit with a wildcard allows an equi-join.

Joins against a side with rows for every fingerprint use a sort-merge hint. Spark estimates the size of exploded rows
from their source file, and would otherwise collect millions of them on the driver for a broadcast join.
"""

from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricebook.functions.sql import comma_separated
from pricebook.llm.corpus import DOCUMENT_KEY, to_keyed_rows
from pricebook.llm.workers import apply_text_udf
from pricebook.operators.graphs import connected_components
from pricebook.operators.joins import skew_aware_join
from pricebook.sources.tables import scratch_table

FINGERPRINT_BITS = 64
PAIRS_PER_MATCH = 4_096

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def text_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer, with each bit set if over half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased. A text shorter than a shingle forms one shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view("<i8")[0]
    )


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. ``component_id`` is null only if every
    id in the component is null.
    """
    fingerprints, members = _compute_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.expr("min(lowest_id) AS component_id")
    )
    assignments = skew_aware_join(
        members.select("fingerprint", "component"),
        component_ids.hint("merge"),
        ["component"],
    ).hint("merge")
    return skew_aware_join(fingerprints, assignments, ["fingerprint"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate by keeping the full row with the smallest id (nulls first) in each of the ``simhash_components``."""
    _, members = _compute_components(docs, shingle_words, max_distance)
    canonical_keys = members.groupBy("component").agg(F.expr("min(lowest_key) AS key"))
    ranked = to_keyed_rows(docs).selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY key) AS copy"
    )
    return (
        ranked.filter("copy = 1")
        .join(canonical_keys.hint("merge"), "key", "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, pairs_per_match: int = PAIRS_PER_MATCH
) -> DataFrame:
    """Return enough (``high``, ``low``) edges within ``max_distance`` to connect every pair within that distance.

    ``fingerprints`` must be unique on ``fingerprint``. Fingerprints with matching segment values are compared pairwise.
    If a match would need more than ``pairs_per_match`` comparisons, as in a large cluster of near duplicates, they are
    linked through their midpoints instead, which is still exact and scales linearly.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(f"expected a distance from 0 to 4 bits, got {max_distance}")
    segments = _split_into_segments(fingerprints, max_distance // 2 + 1)
    matches = scratch_table(_match_segment_values(segments))

    small_matches = matches.filter(f"size * other_size <= {pairs_per_match}")
    right_segments = segments.selectExpr(
        "first_bit", "value AS other_value", "fingerprint AS other"
    )
    left_candidates = skew_aware_join(
        small_matches, segments.hint("merge"), ["first_bit", "value"]
    )
    candidate_pairs = skew_aware_join(
        left_candidates, right_segments.hint("merge"), ["first_bit", "other_value"]
    )
    edges = candidate_pairs.filter(
        f"bit_count(fingerprint ^ other) <= {max_distance}"
    ).select("fingerprint", "other")

    hot_keys = matches.filter(f"size * other_size > {pairs_per_match}").selectExpr(
        "first_bit", "explode(array(value, other_value)) AS value"
    )
    hot_segments = skew_aware_join(
        segments, hot_keys.distinct(), ["first_bit", "value"], "left_semi"
    )
    edges = edges.union(
        _link_through_midpoints(
            hot_segments.select("fingerprint").distinct(), max_distance
        )
    )
    normalized_edges = edges.selectExpr(
        "greatest(fingerprint, other) AS high", "least(fingerprint, other) AS low"
    )
    return normalized_edges.filter("high != low").distinct()


def _compute_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each distinct fingerprint's component and smallest key and id."""
    fingerprint = apply_text_udf(
        partial(text_simhash, shingle_words=shingle_words), "long", "text"
    )
    fingerprints = scratch_table(
        docs.select(F.expr(DOCUMENT_KEY), fingerprint.alias("fingerprint"))
    )
    distinct_fingerprints = scratch_table(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(key) AS lowest_key"), F.expr("min(key.doc_id) AS lowest_id")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return fingerprints, members.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _split_into_segments(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Split each fingerprint into one row per segment, with its ``first_bit``, ``width`` and ``value``."""
    bounds = pairwise(
        FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    )
    segment_exprs = comma_separated(
        f"{start}, {end - start}, shiftrightunsigned(shiftleft(fingerprint, {FINGERPRINT_BITS - end}), {FINGERPRINT_BITS - end + start})"
        for start, end in bounds
    )
    return fingerprints.selectExpr(
        "fingerprint",
        f"stack({num_segments}, {segment_exprs}) AS (first_bit, width, value)",
    )


def _match_segment_values(segments: DataFrame) -> DataFrame:
    """Return pairs of segment values that differ by at most one bit, with the fingerprint count for each value.

    Variants are generated from distinct values. At most two values share a variant (wildcard bit 0 and 1), so the
    join has no hot keys regardless of skew in the corpus.
    """
    value_counts = segments.groupBy("first_bit", "width", "value").agg(
        F.expr("double(count(*)) AS size")
    )
    variants = value_counts.selectExpr(
        "*", "explode(sequence(0, width - 1)) AS wildcard"
    ).selectExpr(
        "first_bit",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "getbit(value, wildcard) AS bit",
        "size",
    )
    with_zero = variants.filter("bit = 0").drop("bit")
    with_one = (
        variants.filter("bit = 1").drop("bit").withColumnRenamed("size", "other_size")
    )
    one_bit_matches = with_zero.join(
        with_one.hint("merge"), ["variant", "wildcard", "first_bit"]
    ).selectExpr(
        "first_bit",
        "variant AS value",
        "variant | shiftleft(1L, wildcard) AS other_value",
        "size",
        "other_size",
    )
    exact_matches = value_counts.selectExpr(
        "first_bit", "value", "value AS other_value", "size", "size AS other_size"
    )
    return one_bit_matches.unionByName(exact_matches.filter("size > 1"))


def _link_through_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to the smallest fingerprint at each of its midpoints, connecting all that share one.

    Two fingerprints are within ``max_distance`` if and only if some value (a midpoint) is within half that distance of
    both, rounded down for one and up for the other.
    """

    def generate_midpoints(max_flips: int) -> DataFrame:
        midpoints = fingerprints.selectExpr("fingerprint", "fingerprint AS midpoint")
        for _ in range(max_flips):
            midpoints = midpoints.selectExpr(
                "*", f"explode(sequence(-1, {FINGERPRINT_BITS - 1})) AS flipped"
            ).selectExpr(
                "fingerprint",
                "IF(flipped < 0, midpoint, midpoint ^ shiftleft(1L, flipped)) AS midpoint",
            )
        return midpoints

    min_fingerprints = (
        generate_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.expr("min(fingerprint) AS other"))
        .hint("merge")
    )
    return (
        generate_midpoints(max_distance - max_distance // 2)
        .join(min_fingerprints, "midpoint")
        .select("fingerprint", "other")
    )
