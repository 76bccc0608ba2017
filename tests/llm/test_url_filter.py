"""Tests for URL filter rules, lexical features and boosted trees. All URLs are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from pricebook.llm.boosting import BoostingTrainer
from pricebook.llm.url_filter import (
    UrlRule,
    classify_urls,
    train_url_model,
    url_features,
)
from pricebook.runtime import session_settings
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, make_df, get_physical_plan

LABELLED_URL_SCHEMA = "url string, label int"
RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
]


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        domain, page = words(rng, 2)
        yield f"https://www.{domain}.example/{page}/{rng.randrange(99)}{rng.choice(['', '?page=2'])}", 0
        random_domain = rng.randbytes(9).hex()
        yield rng.choice(
            [
                f"http://{random_domain}.example/{page}",
                f"https://www.{domain}.example/?a=1&b=2&c={page}&d",
            ]
        ), 1
        yield f"https://www.{domain}.invalid/{page}/{rng.randrange(99)}", 1


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [(None, 1), ("http://a.example/", None)]
    return train_url_model(
        with_conflicting_columns(
            make_df(
                spark,
                LABELLED_URL_SCHEMA,
                [*generate_labelled_urls(1, 300), *rows_with_nulls],
            )
        ),
        max_rows=600,
    )


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(1).random((900, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostingTrainer().fit(features[:600], labels[:600].astype(int))
    margins = trees.margins(features[600:])
    assert ((margins > 0) == labels[600:]).mean() >= 0.95
    sql_margins_df = make_df(
        spark, "a double, b double, c double", features[600:].tolist()
    ).selectExpr(trees.margin_sql("abc"))
    assert [row[0] for row in sql_margins_df.collect()] == pytest.approx(margins)


def test_classifies_unseen_urls_accurately_without_python_udfs_or_shuffle(spark, model):
    classified_df = classify_urls(
        make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 100)), model
    )
    assert (
        np.mean(
            [(row.verdict == "block") == row.label for row in classified_df.collect()]
        )
        >= 0.98
    )
    for operator in ("Python", "Pandas", "Arrow", "hashpartitioning"):
        assert operator not in get_physical_plan(classified_df)


def test_extracts_url_features(spark, model):
    url = "https://a-1.B.invalid:80/x/y%20z?p=1&q#r"
    features = url_features(make_df(spark, "url string", [(url,)]), model).first()
    assert (
        features.url_length,
        features.host_depth,
        features.path_depth,
        features.parameters,
        features.escapes,
    ) == (40, 3, 2, 2, 1)
    assert features.url_entropy == pytest.approx(
        -sum(n / 40 * math.log2(n / 40) for n in Counter(url).values())
    )
    assert (features.url_digit_ratio, features.suffix_length) == (6 / 40, 7)
    assert (features.suffix_frequency, features.suffix_risk) == pytest.approx(
        (1 / 3, 0.3), abs=0.06
    )


def test_suffix_statistics_include_unsampled_and_unlabelled_urls(spark):
    rows = [(f"http://a.s{n}/", n % 2) for n in range(40)] + [
        ("http://b.s1/", None),
        ("http://a.other/", 7),
    ]
    trained_model = train_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, rows + rows[:3]), max_rows=5
    )
    features_by_url = {
        row.url: row
        for row in url_features(
            make_df(spark, LABELLED_URL_SCHEMA, rows), trained_model
        ).collect()
    }
    for url, label in rows:
        risk = {0: -0.5 / 21, 7: 0}.get(label, 0.5 / 21)
        expected = (2 if url.endswith(".s1/") else 1) / 42, risk
        assert (
            features_by_url[url].suffix_frequency,
            features_by_url[url].suffix_risk,
        ) == pytest.approx(expected)


def test_suffix_statistics_join_does_not_force_broadcast(spark, model):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(
            url_features(
                make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(2, 3)), model
            )
        )


def test_applies_longest_matching_rule_and_classifies_edge_case_rows(spark):
    cases = [
        (
            "http://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?x/en/", "example.net", "", None, "allow"),
        (
            "x/y://example.com/de/://org/",
            "example.com",
            "/de/://org/",
            "example.com/de/",
            "block",
        ),
        ("http://É.example.com/de", "É.example.com", "/de", None, "allow"),
        ("http://a\n.net/\nb", "a\n.net", "/\nb", "net/", "block"),
        (
            "http://a.example/" + "x" * 200_000,
            "a.example",
            "/" + "x" * 200_000,
            None,
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.net/")],
    ]
    urls_df = with_conflicting_columns(make_df(spark, "url string", cases)).selectExpr(
        "*", "1 AS host", "1 AS verdict"
    )
    untrained_model = train_url_model(make_df(spark, LABELLED_URL_SCHEMA, []))
    actual = classify_urls(urls_df, untrained_model, RULES).collect()
    assert to_multiset(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ) == to_multiset(cases)
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input_and_rejects_unknown_verdicts(spark, model):
    empty_df = make_df(spark, "url string", [])
    assert classify_urls(empty_df, model, RULES).collect() == []
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(empty_df, model, [UrlRule("maybe", "net")])
