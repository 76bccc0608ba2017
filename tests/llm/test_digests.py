"""Test digests and digest distance against naive triplet-counting and per-bucket reference implementations."""

import math
import random
from itertools import combinations, product

import pytest

from pricebook.llm.digests import (
    MAX_DIGEST_DISTANCE,
    digest_distance,
    digest_similarity,
    text_digest,
    with_digests,
)
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

TEXTS = [
    "",
    "a",
    "é😀",
    "aaaa" * 50,
    *[generate_text(random.Random(size), size) for size in (5, 60, 61, 900, 3000)],
]


def decode_digest(digest):
    return [int(digit, 16) >> shift & 3 for digit in digest[6:] for shift in (2, 0)]


def reference_difference(left, right):
    distance = int(left[:2] != right[:2]) + sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(decode_digest(left), decode_digest(right))
    )
    for field in (slice(2, 4), 4, 5):
        delta = abs(int(left[field], 16) - int(right[field], 16))
        distance += delta and 1 + 12 * (delta - 1)
    return min(distance, MAX_DIGEST_DISTANCE)


@pytest.mark.parametrize("text", TEXTS, ids=len)
def test_digest_encodes_bucket_quartiles_and_length(text):
    data, counts = bytes(4) + text.encode(), [0] * 256
    for start, pair in product(range(len(data) - 4), combinations(range(4), 2)):
        triplet = sum(data[start + offset] << 8 * offset for offset in (*pair, 4))
        counts[triplet * 0x9E3779B97F4A7C15 % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    digest = text_digest(text.encode())
    assert decode_digest(digest) == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]
    assert int(digest[2:4], 16) == math.floor(math.log(len(data) - 3, 1.5))


def test_distance_matches_reference(spark):
    digests = [*(text_digest(text.encode()) for text in TEXTS), "f" * 134, None]
    pairs = list(product(digests, repeat=2))
    distances = make_df(spark, "a string, b string", pairs).select(
        "a", "b", digest_distance("a", "b")
    )
    assert to_multiset(distances) == to_multiset(
        (a, b, a and b and reference_difference(a, b)) for a, b in pairs
    )


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(random.Random(1), 300)
    replacement = generate_text(random.Random(2), 300)
    variants = [
        text[: len(text) - size] + replacement[:size]
        for size in (0, 20, 400, len(text))
    ]
    pairs = [
        (text_digest(text.encode()), text_digest(variant.encode()))
        for variant in variants
    ]
    scores = [
        row[0]
        for row in make_df(spark, "a string, b string", pairs)
        .select(digest_similarity("a", "b"))
        .collect()
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] >= 0


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(3), 1000) * 400
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, "x"),
        (3, "x"),
        (4, long_text),
        (5, long_text + "zq" * 50_000),
    ]
    actual = with_digests(
        with_conflicting_columns(documents(spark, rows)).selectExpr(
            "*", "0 AS fingerprint"
        )
    ).collect()
    expected = [(doc_id, text_digest((text or "").encode())) for doc_id, text in rows]
    assert to_multiset((row.doc_id, row.fingerprint) for row in actual) == to_multiset(
        expected
    )
    assert decode_digest(expected[-1][1]) != decode_digest(expected[-2][1])
    assert_conflicting_columns_preserved(actual)
    assert with_digests(documents(spark, [])).collect() == []
