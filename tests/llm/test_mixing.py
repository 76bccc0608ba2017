"""Tests for source mixing: target sizes, exact word budgets and epoch counts."""

import random
from collections import Counter

import pytest

from pricebook.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from pricebook.runtime import session_settings
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

DOCUMENTS_BY_SOURCE = {"B": 2, "a": 300, "a10": 40, "a2": 25, "é": 9, None: 30}
WEIGHTS = dict(zip(DOCUMENTS_BY_SOURCE, (5, 2, 1, 5, 2, 1)))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [
        source for source, count in DOCUMENTS_BY_SOURCE.items() for _ in range(count)
    ]
    return documents(
        spark,
        [
            (n, generate_text(rng, rng.randrange(1, 60)), source)
            for n, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))


def weights(spark, weights_by_source):
    return make_df(spark, "source string, weight double", weights_by_source.items())


def reference_target_sizes(sizes):
    targets, uncapped = {}, dict(WEIGHTS)
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        over_cap = [
            source
            for source, weight in uncapped.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * words_per_weight for source, weight in uncapped.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped[source]


def test_each_source_meets_exact_budget_with_balanced_epochs(docs, plan):
    sizes, rows = Counter(), plan.collect()
    for doc in docs.collect():
        sizes[doc.source] += len(doc.text.split())
    targets = reference_target_sizes(sizes)
    assert (
        1 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert len(source_rows) == DOCUMENTS_BY_SOURCE[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == round(target)
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
        epochs = [row.taken / row.size for row in source_rows]
        assert max(epochs) <= min(3, min(epochs) + 1)


def test_plan_depends_on_seed_but_not_partitioning(spark, docs, plan):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        repartitioned_rows = to_multiset(
            plan_mix(docs.repartition(5), weights(spark, WEIGHTS)), "doc_id", "taken"
        )
    reseeded_plan = plan_mix(docs, weights(spark, WEIGHTS), seed=1)
    assert (
        repartitioned_rows
        == to_multiset(plan, "doc_id", "taken")
        != to_multiset(reseeded_plan, "doc_id", "taken")
    )


def test_mixed_word_counts_match_plan(docs, plan):
    texts = {doc.doc_id: doc.text for doc in docs.collect()}
    word_counts = Counter()
    for row in apply_mix(docs, plan).collect():
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == Counter({row.doc_id: row.taken for row in plan.collect()})


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, " \t", "blank"),
        (3, "a\u00a0b\x0bc", "twice"),
        (3, "a\u00a0b\x0bc", "twice"),
    ]
    rows += [(None, "w " * 200_000, None), (4, "left out", "unweighted")]
    docs = with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(docs, weights(spark, {"blank": 1, "twice": 1, None: 1}))
    assert to_multiset(plan, "doc_id", "size", "taken") == to_multiset(
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 2, 6),
            (3, 2, 6),
            (None, 200_000, 199_994),
            (4, 2, 0),
        ]
    )
    mixed = apply_mix(docs, plan).collect()
    assert to_multiset((row.doc_id, len(row.text)) for row in mixed) == to_multiset(
        [(3, 5)] * 6 + [(None, 2 * 199_994 - 1)]
    )
    assert_conflicting_columns_preserved(mixed)


def test_plan_and_mix_spread_hot_key_across_partitions(spark):
    def max_partition_share(df):
        sizes = Counter(
            partition_id
            for partition_id, in df.selectExpr("spark_partition_id()").collect()
        )
        return max(sizes.values()) / sizes.total()

    docs = documents(
        spark, [(1, "a b c", "hot")] * 2000 + [(n, "d", "cold") for n in range(2, 2002)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = plan_mix(docs, weights(spark, {"hot": 1, "cold": 1}))
        assert max_partition_share(plan.filter("source = 'hot' AND taken >= 0")) < 0.7
    mixed = apply_mix(docs, plan, copies_per_block=16)
    assert Counter(row.text for row in mixed.collect()) == {
        "a b c": 1333,
        "a": 1,
        "d": 4000,
    }
    assert max_partition_share(mixed.filter("source = 'hot'")) < 0.3


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1,)))
    assert plan.collect() == apply_mix(docs, plan).collect() == []
