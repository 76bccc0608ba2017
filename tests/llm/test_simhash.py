"""Test SimHash fingerprints against a bitwise reference, and grouping against an all-pairs comparison."""

import math
import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from pricebook.llm import simhash
from pricebook.llm.queries import near_duplicate_groups
from pricebook.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_components,
    text_simhash,
)
from pricebook.sources.tables import scratch_table
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, get_physical_plan


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def flip_bits(value, bits):
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "É a\u00a0b",
        "a\x0bb\x1cc d",
        "A b c d",
        "x y z " * 9 + "w",
        generate_text(random.Random(1), 34_000),
    ],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert text_simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "pairs_per_match"),
    [(2, 10**9), (2, 6), (2, 0), (1, 10**9), (3, 20)],
)
def test_connected_components_match_brute_force(spark, max_distance, pairs_per_match):
    rng = random.Random(2)
    fingerprints = [0, -1, *[rng.randrange(-(2**63), 2**63) for _ in range(20)]]
    for _ in range(400):
        fingerprints.append(
            flip_bits(
                rng.choice(fingerprints), rng.sample(range(64), rng.randint(1, 5))
            )
        )
    fingerprints = set(fingerprints)
    edges = link_fingerprints(
        make_df(spark, "fingerprint long", zip(fingerprints)),
        max_distance,
        pairs_per_match,
    ).collect()
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert all(0 < distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs
    )


def test_links_large_near_duplicate_cluster_without_enumerating_all_pairs(spark):
    cluster = range(4096)
    edges = link_fingerprints(
        make_df(spark, "fingerprint long", zip(cluster)), 2
    ).collect()
    assert {edge.high for edge in edges} == set(cluster[1:])
    close_pair_count = len(cluster) * (12 + math.comb(12, 2)) // 2
    assert len(edges) < close_pair_count / 2


def test_component_id_is_minimum_connected_doc_id(spark, tmp_path):
    rng = random.Random(3)
    originals = [generate_text(rng, 500) for _ in range(6)]
    texts = [
        None,
        "",
        *[
            f"{rng.choice(originals)} {generate_text(rng, rng.randrange(9))}"
            for _ in range(60)
        ],
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    components = find_connected_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    assert 7 < len(set(components.values())) < len(set(fingerprints))
    assert to_multiset(near_duplicate_groups(spark, str(tmp_path))) == to_multiset(
        (n, f"{fingerprints[n]:016x}", min(components[n])) for n in ids
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (2, None),
        (1, " "),
        (3, "a b"),
        (3, "a b"),
        (3, "c d"),
        (4, "A  B"),
        (None, "e f"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS fingerprint"
    )
    assert to_multiset(
        simhash_components(docs_df), "doc_id", "component_id"
    ) == to_multiset([(2, 1), (1, 1), (3, 3), (3, 3), (3, 3), (4, 3), (None, None)])
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert to_multiset((row.doc_id, row.text) for row in deduplicated) == to_multiset(
        [(1, " "), (3, "a b"), (3, "c d"), (None, "e f")]
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert simhash_components(documents(spark, [])).collect() == []


def test_variants_and_midpoints_are_not_broadcast_for_small_input(spark, monkeypatch):
    plans = []

    def scratch_table_spy(df):
        plans.append(get_physical_plan(df))
        return scratch_table(df)

    monkeypatch.setattr(simhash, "scratch_table", scratch_table_spy)
    edges_df = link_fingerprints(
        scratch_table(spark.range(100).selectExpr("xxhash64(id) AS fingerprint")), 2
    )
    assert not re.search(
        "BroadcastHashJoin.*Inner", "".join([*plans, get_physical_plan(edges_df)])
    )


def test_component_labeling_does_not_broadcast_corpus_sized_tables(spark):
    components_df = simhash_components(documents(spark, [(1, "a b"), (2, "c d")]))
    assert not re.search("BroadcastHashJoin.*Inner", get_physical_plan(components_df))
