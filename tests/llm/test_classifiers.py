"""Tests for the quality and toxicity classifiers on unseen data. Low-quality and toxic examples are synthetic."""

import math
import random
from pathlib import Path

import numpy as np
import pytest

from pricebook.llm import queries
from pricebook.llm.corpus import sample_labelled_documents, read_corpus_table
from pricebook.llm.quality import (
    NUM_FEATURES,
    FtrlOptimizer,
    ngram_features,
    train_quality_model,
)
from pricebook.llm.toxicity import Calibration, train_toxicity_model
from pricebook.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    dense_features,
    lexicon_terms,
)
from tests.llm.made_up import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset, make_df

LABEL_SCHEMA = "doc_id long, label int"
QUERIES = {
    "quality": (queries.quality_scores, queries.QUALITY_HOLDOUT_FILTER),
    "toxic": (queries.toxicity_scores, queries.TOXICITY_HOLDOUT_FILTER),
}


def score_texts(spark, model, texts):
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    return [
        score for _, score in sorted(docs.select("doc_id", model.score()).collect())
    ]


def features(text, lexicon=Lexicon()):
    return dict(zip(FEATURES, dense_features(text.encode(), lexicon), strict=True))


@pytest.mark.parametrize(("label", "least_recall"), [("quality", 0.99), ("toxic", 0.9)])
def test_holdout_recall_meets_threshold_for_both_classes(
    spark, medium_dir, label, least_recall
):
    data_dir = str(Path(medium_dir).with_name("sf0.1"))
    query, _ = QUERIES[label]
    scored = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    recalls = (
        scored.selectExpr(label, f"int(predicted = {label}) AS right")
        .groupBy(label)
        .avg("right")
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= least_recall


@pytest.mark.parametrize("label", QUERIES)
def test_scores_are_independent_of_holdout_labels_extra_columns_and_partitioning(
    spark, small_dir, tmp_path, label
):
    query, holdout_filter = QUERIES[label]
    docs, labels = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", f"IF({holdout_filter}, 1 - {label}, {label}) AS {label}"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(query(spark, small_dir).collect()) == sorted(
        query(spark, str(tmp_path)).collect()
    )


def test_sample_respects_limit_and_deduplicates_labelled_documents(spark):
    docs = documents(
        spark, [(1, None), (2, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = make_df(
        spark, LABEL_SCHEMA, [(1, 0), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)]
    )
    assert to_multiset(
        sample_labelled_documents(docs, labels, 9), "text", "label"
    ) == to_multiset([("", 0), ("b", 1)])
    assert sample_labelled_documents(docs, labels, 1).count() == 1


def test_ftrl_matches_per_coordinate_reference():
    ftrl = FtrlOptimizer(alpha=0.5, beta=1, l1=0.4, l2=0.1)
    rng = random.Random(1)
    state = np.zeros((2, 9))
    z = [0.0] * 9
    n = [0.0] * 9

    def weight(i):
        return (
            0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for _ in range(50):
        x, label = {i: rng.random() for i in rng.sample(range(9), 3)}, rng.randrange(2)
        ftrl.learn(state, np.array(list(x)), np.array(list(x.values())), label)
        error = 1 / (1 + math.exp(-sum(weight(i) * x[i] for i in x))) - label
        for i in x:
            gradient = error * x[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * weight(i)
            n[i] += gradient**2
    assert ftrl.weights(state) == pytest.approx([weight(i) for i in range(9)])
    assert 0 in ftrl.weights(state)


def test_ngram_features_have_unit_norm_and_depend_on_word_order():
    (indices, values), (reversed_indices, _) = ngram_features(
        b"one two three"
    ), ngram_features(b"three two one")
    assert (indices[-1], values[-1], np.linalg.norm(values[:-1])) == (
        NUM_FEATURES - 1,
        1,
        pytest.approx(1),
    )
    assert len(set(indices) - set(reversed_indices)) == 2


def test_quality_model_learns_word_and_shape_features_across_shards(spark):
    rng = random.Random(2)

    def make_examples():
        return [
            generate_text(rng, 60),
            f"{generate_text(rng, 30)} {'buy now win ' * 9}",
            generate_text(rng, 40),
            f"{generate_text(rng, 1)[:-1]} " * 50,
        ]

    texts = [text for _ in range(60) for text in make_examples()]
    labels = make_df(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(len(texts))])
    model = train_quality_model(
        with_conflicting_columns(documents(spark, enumerate(texts))),
        labels,
        rows_per_shard=80,
    )
    *scores, null_score, empty_score = score_texts(
        spark,
        model,
        [*make_examples(), generate_text(rng, 100_000), "zork " * 99, None, ""],
    )
    assert [round(score) for score in scores] == [1, 0, 1, 0, 1, 0]
    assert 0 < null_score == empty_score < 1


def test_toxicity_model_detects_known_obfuscated_and_learned_terms(spark):
    rng = random.Random(3)
    phrases = ["", "you stupid idiot", "", "grobnik vlarmest"]
    texts = [
        f"{generate_text(rng, 30)} {phrases[n % 4]} {generate_text(rng, rng.randrange(40))}"
        for n in range(240)
    ]
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(len(texts))])
    model = train_toxicity_model(
        with_conflicting_columns(documents(spark, enumerate(texts))), labels
    )
    suffixes = ["", "You st*pid 1d10t!", "you are kind", "Grobnik, vlarmest."]
    unseen_texts = [
        *[f"{generate_text(rng, 40)} {suffix}" for suffix in suffixes],
        generate_text(rng, 100_000),
        None,
        "",
    ]
    assert [round(score) for score in score_texts(spark, model, unseen_texts)] == [
        0,
        1,
        0,
        1,
        0,
        0,
        0,
    ]
    assert "grobnik" in model.lexicon.words and "vlarm" in model.lexicon.stems


def test_lexicon_learns_stems_from_distinct_forms_not_repeated_words(spark):
    rng = random.Random(4)
    toxic_phrases = {
        0: "grobnika grobnikem grobnikov",
        1: "grobniki grobniku grobnikach",
    }
    texts = [
        (
            f"{generate_text(rng, 30)} {toxic_phrases[n]} {'harmless ' * 9}"
            if n in toxic_phrases
            else generate_text(rng, 30)
        )
        for n in range(20)
    ]
    labels = make_df(
        spark, LABEL_SCHEMA, [(n, int(n in toxic_phrases)) for n in range(len(texts))]
    )
    lexicon = train_toxicity_model(documents(spark, enumerate(texts)), labels).lexicon
    assert features("grobnikami", lexicon)["learned_stems"] > 0.9
    assert features("harmless", lexicon)["abusive_words"] < 0.2


def test_stems_count_distinct_forms_and_words_use_max_stem_weight():
    terms = dict(lexicon_terms(b"Grobs grobs groban grob"))
    assert terms == {"grobs": 1, "groban": 1, "grob": 1, "grob-": 2, "groba-": 1}
    lexicon = Lexicon(stems={"grob": 0.25, "grobn": 0.75, "grobni": 0.5})
    assert features("grobnik grobs grob", lexicon)["learned_stems"] == 1


@pytest.mark.parametrize(
    ("train", "expected"), [(train_quality_model, 0.5), (train_toxicity_model, 0)]
)
def test_empty_training_set_gives_constant_scores(spark, train, expected):
    model = train(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert score_texts(spark, model, ["some text", None]) == [expected] * 2
    assert score_texts(spark, model, []) == []


def test_dense_features_for_single_sentence():
    actual = features(
        "YOU are a m0r0n, “grobniks”!!",
        Lexicon(words={"are": 0.25}, stems={"grobn": 0.5}),
    )
    assert actual["abusive_words"] == 1.75
    assert (
        actual["insult_density"]
        == actual["obfuscation_rate"]
        == actual["second_person_density"]
        == 1 / 5
    )
    assert actual["second_person_proximity"] == 1 / 3
    assert (actual["capital_rate"], actual["exclamation_rate"]) == pytest.approx(
        (3 / 33, 2 / 33)
    )
    assert set(features("").values()) == {0}


def test_calibration_pools_adjacent_violators_and_is_monotonic():
    calibration = Calibration.fit(
        np.array([5.0, 1, 2, 3, 3, 4]), np.array([1, 0, 1, 0, 0, 1])
    )
    assert calibration(np.array([-9, 1, 2, 3, 3.5, 4, 9])) == pytest.approx(
        [0, 0, 1 / 3, 1 / 3, 2 / 3, 1, 1]
    )
