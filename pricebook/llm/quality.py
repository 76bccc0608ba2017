"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013), for the update rule, and McDonald, Hall and
Mann, "Distributed Training Strategies for the Structured Perceptron" (2010), for averaging state across shards.
"""

import math
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from pricebook.llm.corpus import sample_labelled_documents
from pricebook.llm.workers import apply_text_udf, prepare_workers

HASH_BITS = 18
# The last feature is the bias term.
NUM_FEATURES = (1 << HASH_BITS) + 1

_MAX_NGRAM_SIZE = 2
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LOWERCASE_BYTES + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)
_REPEATED_WORD_HASH = zlib.crc32(b"the same word again")
# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B9)


def ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse feature indices and values for a text's word unigrams and bigrams, plus the bias term.

    Each word is hashed both in lowercase and by word shape: "Hello!!" has the shape "Aa!", and a word that repeats
    the previous one gets a special marker. Shapes generalise to words unseen in training. Each value is the square
    root of the n-gram's relative frequency, so the L2 norm does not depend on text length.
    """
    word_hashes = _word_hashes(text.lower())
    char_classes = np.frombuffer(b" " + text.translate(_WORD_SHAPE_TABLE), np.uint8)
    shape_hashes = ~_word_hashes(
        char_classes[1:].compress(char_classes[1:] != char_classes[:-1]).tobytes()
    )
    shape_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED_WORD_HASH
    ngrams = []
    for hashes in (word_hashes, shape_hashes):
        ngrams.append(hashes * _MULTIPLIER)
        for offset in range(1, _MAX_NGRAM_SIZE):
            ngrams.append((ngrams[-1][:-1] + hashes[offset:]) * _MULTIPLIER)
    buckets = np.concatenate(ngrams) >> np.uint32(32 - HASH_BITS)
    indices, counts = np.unique(buckets, return_counts=True)
    return np.append(indices, NUM_FEATURES - 1), np.append(
        np.sqrt(counts / max(len(buckets), 1)), 1.0
    )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal. The state has two rows: per-feature sums of adjusted gradients (z) and squared gradients (n)."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. Most are exactly zero."""
        z, n = state
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the state in place with one example."""
        z, n = active_state = state.take(indices, axis=1)
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, indices] = new_n


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with ``NUM_FEATURES`` weights."""

    weights: np.ndarray

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability of label 1, based only on the full text. Null or empty text is scored by the bias."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def predict_probability(text: bytes) -> float:
            indices, values = ngram_features(text)
            return _sigmoid(broadcast_weights.value[indices] @ values)

        return apply_text_udf(predict_probability, "double", text_col)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    rows_per_shard: int = 2_500,
    cycles: int = 2,
    passes: int = 2,
    ftrl: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a model to predict each ``doc_id``'s ``label`` from its ``text``, sampling at most ``max_rows`` documents.

    In each cycle, every shard starts from the shared state and makes ``passes`` passes over its rows, then the states
    are averaged. Sharding and row order are derived from the ids, so training is deterministic. See
    ``sample_labelled_documents`` for null and duplicate handling. With no labelled rows, every text scores 0.5.
    """
    prepare_workers(docs.sparkSession)
    sample = sample_labelled_documents(docs, labels, max_rows)
    num_shards = math.ceil(sample.count() / rows_per_shard)
    state = np.zeros((2, NUM_FEATURES))
    for _ in range(cycles if num_shards else 0):
        state = _train_cycle(
            sample.selectExpr("*", f"pmod(draw, {num_shards}) AS shard"),
            state,
            passes,
            ftrl,
        )
    return QualityModel(ftrl.weights(state))


def _train_cycle(
    sample: DataFrame, initial_state: np.ndarray, passes: int, ftrl: FtrlOptimizer
) -> np.ndarray:
    broadcast_state = sample.sparkSession.sparkContext.broadcast(initial_state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        features = [
            ngram_features(text.as_py()) for text in shard["text"].cast(pa.binary())
        ]
        state = broadcast_state.value.copy()
        for _ in range(passes):
            for (indices, values), label in zip(features, shard["label"].to_pylist()):
                ftrl.learn(state, indices, values, label)
        return pa.table(
            {"shard": shard["shard"][:1], "state": [state.astype(np.float32).tobytes()]}
        )

    shard_results = sorted(
        sample.groupBy("shard")
        .applyInArrow(train_shard, "shard long, state binary")
        .collect()
    )
    states = (
        np.frombuffer(row.state, np.float32).reshape(initial_state.shape)
        for row in shard_results
    )
    return sum(states, np.zeros_like(initial_state)) / len(shard_results)


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, text.split()), np.uint32)


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
