"""Whole-text similarity digests, based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013).

Byte triplets from a sliding window are hashed into buckets. The digest encodes the quartile of each bucket's count,
so small edits barely change it. Its layout, in lowercase hex digits, is a checksum (2), the logarithm of the
length (2), the Q1/Q3 and Q2/Q3 quartile ratios scaled to 0-15 (1 each), and two bits per bucket (128).
"""

import math
import zlib
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.workers import apply_text_udf

BUCKETS = 256
# Independent digests have an average distance of 1.625 per bucket, so distances above this cap are not informative.
MAX_DIGEST_DISTANCE = 2 * BUCKETS

_WINDOW = 5
_HEADER_DIGITS = 6
_LENGTH_STEP = 1.5
_HEADER_STEP_PENALTY = 12
_WINDOW_BATCH_SIZE = 1 << 13
# Each triplet consists of the last byte of the window and two of the four preceding bytes.
_TRIPLET_MASKS = np.array(
    [
        [sum(0xFF << 8 * position for position in (*pair, _WINDOW - 1))]
        for pair in combinations(range(_WINDOW - 1), 2)
    ],
    np.uint64,
)
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_digests(
    docs: DataFrame, text: str = "text", digest_col: str = "fingerprint"
) -> DataFrame:
    """Add a column with the digest of each row's text, replacing any existing column of that name.

    Digests are deterministic and defined for texts of any length. Null text is treated as empty.
    """
    return docs.withColumn(digest_col, apply_text_udf(text_digest, "string", text))


def text_digest(text: bytes) -> str:
    """Compute the similarity digest of a single text."""
    counts = _bucket_counts(text)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : BUCKETS - 1 : BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts)
    body = (codes.reshape(-1, 4) @ (64, 16, 4, 1)).astype(np.uint8)
    q1_ratio, q2_ratio = (15 * quartiles[:2] // max(quartiles[2], 1)).tolist()
    log_length = int(math.log(len(text) + 1, _LENGTH_STEP))
    return f"{zlib.crc32(text) & 0xFF:02x}{log_length:02x}{q1_ratio:x}{q2_ratio:x}{body.tobytes().hex()}"


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the distance between two digests, from 0 (identical) to ``MAX_DIGEST_DISTANCE``; null if either is null.

    Each bucket adds the difference between its quartile codes, or 6 if they are at opposite extremes. The length and
    quartile ratios each add 1 for the first step of difference and 12 per further step. A checksum mismatch adds 1.
    """

    def parse_fields(start: Column | int, digits: int) -> list[Column]:
        return [
            F.conv(F.substring(digest, start + 1, digits), 16, 10).cast("long")
            for digest in (left, right)
        ]

    def abs_diff(start: int, digits: int) -> Column:
        left_value, right_value = parse_fields(start, digits)
        return F.abs(left_value - right_value)

    def header_penalty(start: int, digits: int) -> Column:
        return F.greatest(
            F.lit(0), 1 + _HEADER_STEP_PENALTY * (abs_diff(start, digits) - 1)
        )

    word_pairs = F.transform(
        F.lit(list(range(_HEADER_DIGITS, _HEADER_DIGITS + BUCKETS // 2, 8))),
        lambda pos: F.array(*parse_fields(pos, 8)),
    )
    body = F.aggregate(
        word_pairs, F.lit(0), lambda acc, pair: acc + _bucket_distance(pair[0], pair[1])
    )
    total = (
        (abs_diff(0, 2) > 0).cast("int")
        + header_penalty(2, 2)
        + header_penalty(4, 1)
        + header_penalty(5, 1)
        + body
    )
    return F.when(
        F.isnotnull(left) & F.isnotnull(right),
        F.least(total, F.lit(MAX_DIGEST_DISTANCE)),
    )


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert the distance between two digests to a similarity score from 0 (unrelated) to 1 (identical)."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def _bucket_counts(text: bytes) -> np.ndarray:
    """Count triplet hashes per bucket. Zero-padding gives every byte a full window, even in very short texts."""
    padded = bytes(_WINDOW - 1) + text + bytes(8 - _WINDOW)
    windows = np.ndarray(len(text), "<u8", padded, strides=1)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _WINDOW_BATCH_SIZE):
        hashes = windows[start : start + _WINDOW_BATCH_SIZE].copy() & _TRIPLET_MASKS
        hashes *= _MULTIPLIER
        hashes >>= np.uint64(56)
        counts += np.bincount(hashes.view(np.int64).ravel(), minlength=BUCKETS)
    return counts


def _bucket_distance(left: Column, right: Column) -> Column:
    """Sum the distances between sixteen pairs of packed two-bit codes using bitwise operations."""
    low_differs = left.bitwiseXOR(right).bitwiseAND(0x55555555)
    high_differs = F.shiftright(left.bitwiseXOR(right), 1).bitwiseAND(0x55555555)
    is_outer_quartile = F.bitwise_not(left.bitwiseXOR(F.shiftright(left, 1)))
    differs_by_two = high_differs.bitwiseAND(F.bitwise_not(low_differs))
    differs_by_three = high_differs.bitwiseAND(low_differs).bitwiseAND(
        is_outer_quartile
    )
    return (
        F.bit_count(low_differs)
        + 2 * F.bit_count(differs_by_two)
        + 5 * F.bit_count(differs_by_three)
    )
