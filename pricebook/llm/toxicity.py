"""A toxicity classifier: boosted trees over dense features, calibrated by isotonic regression."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.sql import comma_separated
from pricebook.llm.boosting import BoostedTrees, BoostingTrainer
from pricebook.llm.corpus import sample_labelled_documents
from pricebook.llm.toxicity_features import (
    FEATURES,
    STEM_MARKER,
    Lexicon,
    dense_features,
    lexicon_terms,
)
from pricebook.llm.workers import apply_batch_udf, apply_text_udf

FOLDS = 5

# A term is either neutral or a toxicity marker. These are the prior probability that a term is a marker, the fraction
# of documents with a marker that are toxic, and the minimum posterior probability for a term to enter the lexicon.
_MARKER_PRIOR = 0.002
_MARKER_PRECISION = 0.95
_MIN_PROBABILITY = 0.1


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: tuple[float, ...]
    probabilities: tuple[float, ...]

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit an isotonic regression by pooling adjacent violators (PAVA). With empty input, every probability is 0."""
        unique_margins, group_indices, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for margin, positives, count in zip(
            unique_margins.tolist(),
            np.bincount(group_indices, labels).tolist(),
            counts.tolist(),
        ):
            lower_bound = margin
            while pools and pools[-1][2] / pools[-1][3] >= positives / count:
                lower_bound, _, pooled_positives, pooled_count = pools.pop()
                positives, count = positives + pooled_positives, count + pooled_count
            pools.append((lower_bound, margin, positives, count))
        points = {
            bound: positives / count
            for *bounds, positives, count in pools
            for bound in bounds
        } or {0.0: 0.0}
        return cls(tuple(points), tuple(points.values()))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: the lexicon, the trees fitted on its features, and the calibration of their margins."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity probability column, based only on the full text. Null texts are treated as empty."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return apply_batch_udf(
            lambda texts: broadcast_model.value.probabilities(texts), "double", text
        )

    def probabilities(self, texts: Iterator[bytes]) -> np.ndarray:
        """Return the calibrated toxicity probability of each text."""
        features = np.fromiter(
            (dense_features(text, self.lexicon) for text in texts),
            (float, len(FEATURES)),
        )
        return self.calibration(self.trees.margins(features))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_terms: int = 50_000,
    boosting: BoostingTrainer = BoostingTrainer(),
) -> ToxicityModel:
    """Train a model to predict each ``doc_id``'s ``label`` from its ``text``, sampling at most ``max_rows`` documents.

    The lexicon keeps the ``max_terms`` most likely markers. To avoid target leakage, the trees are trained on features
    from out-of-fold lexicons, and the calibration is fitted on out-of-fold margins. Identical texts are deduplicated.
    See ``sample_labelled_documents`` for how nulls and duplicates are handled. With no labelled rows, every text
    scores 0.
    """
    sample = (
        sample_labelled_documents(docs, labels, max_rows)
        .groupBy("text")
        .agg(F.expr("max(label) AS label"))
        .selectExpr("*", f"pmod(xxhash64(text), {FOLDS}) AS fold")
    )
    *out_of_fold_lexicons, full_lexicon = _learn_lexicons(sample, max_terms)
    broadcast_lexicons = docs.sparkSession.sparkContext.broadcast(out_of_fold_lexicons)
    features_col = apply_text_udf(
        lambda text, fold: dense_features(text, broadcast_lexicons.value[fold]),
        "array<double>",
        "text",
        "fold",
    )
    examples = sorted(
        (fold, label, *row)
        for fold, label, row in sample.select("fold", "label", features_col).collect()
    )
    matrix = np.array(examples, float).reshape(-1, 2 + len(FEATURES))
    folds = matrix[:, 0]
    targets = matrix[:, 1]
    features = matrix[:, 2:]

    out_of_fold_margins = np.zeros(len(features))
    for fold in range(FOLDS):
        held_out = folds == fold
        out_of_fold_margins[held_out] = boosting.fit(
            features[~held_out], targets[~held_out]
        ).margins(features[held_out])
    return ToxicityModel(
        full_lexicon,
        boosting.fit(features, targets),
        Calibration.fit(out_of_fold_margins, targets),
    )


def _learn_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon for the full sample.

    A document contributes evidence for a stem once per distinct word form it contains, so a few labelled documents are
    enough to learn an inflected word. Repeats of the same form add no evidence.
    """
    toxic_rate = sample.selectExpr(
        "(count_if(label = 1) + 1) / (count(*) + 2)"
    ).first()[0]
    log_likelihood_ratio = F.when(
        F.col("label") == 1, math.log(_MARKER_PRECISION / toxic_rate)
    ).otherwise(math.log((1 - _MARKER_PRECISION) / (1 - toxic_rate)))
    # Sum the evidence as integer thousandths so that the result does not depend on row order.
    terms = sample.select(
        "fold",
        F.round(log_likelihood_ratio * 1000).cast("long").alias("evidence"),
        F.inline(
            apply_text_udf(
                lexicon_terms, "array<struct<term: string, forms: int>>", "text"
            )
        ),
    )
    odds_against = (
        f"{1 / _MARKER_PRIOR - 1} * exp(-sum(IF(fold = {fold}, 0, forms * evidence)) / 1000)"
        for fold in range(FOLDS + 1)
    )
    markers = (
        terms.groupBy("term")
        .agg(
            F.expr(
                f"array({comma_separated(f'1 / (1 + {odds})' for odds in odds_against)}) AS probabilities"
            )
        )
        .filter(F.array_max("probabilities") >= _MIN_PROBABILITY)
        .orderBy(F.array_max("probabilities").desc(), "term")
        .limit(max_terms)
    )
    words, stems = ([{} for _ in range(FOLDS + 1)] for _ in range(2))
    for term, probabilities in markers.collect():
        for entries, probability in zip(
            stems if term.endswith(STEM_MARKER) else words, probabilities
        ):
            if probability >= _MIN_PROBABILITY:
                entries[term.removesuffix(STEM_MARKER)] = probability
    return list(map(Lexicon, words, stems))
