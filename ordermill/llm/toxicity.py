"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The weights are fitted with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). Per-coordinate learning rates let the weights of rare words converge quickly, and L1 regularization keeps
nearly all weights at exactly zero. Only the nonzero weights are broadcast.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from ordermill.llm.sampling import sample_training_data
from ordermill.llm.workers import ColumnFunction, make_row_udf

WORD = re.compile(r"\w+")
STEM_LETTERS = 5

# Unigrams and word pairs use separate halves of the hash space, so the many rare pairs cannot collide with a toxic word.
HALF_BITS = 22
NUM_BUCKETS = 2 << HALF_BITS

# Distances between paired words: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
PAIR_VALUE = 0.25
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Above roughly this many words, feature values scale with the inverse square root of the text length.
SHORT_TEXT_WORDS = 100

Features = tuple[np.ndarray, np.ndarray]


def _hash_words(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)


def extract_features(text: str) -> Features:
    """Return the sorted hash buckets and feature values for a text's unigrams, stems, bigrams and skip-grams."""
    words = WORD.findall(text.lower())
    unigrams = _hash_words(words)
    stems = _hash_words(
        [f"{word[:STEM_LETTERS]}-" for word in words if len(word) > STEM_LETTERS]
    )
    pairs = [
        unigrams[:-distance] * np.uint64(pow(HASH_MULTIPLIER, distance, 2**64))
        + unigrams[distance:]
        for distance in PAIR_DISTANCES
    ]
    hashed = (
        np.concatenate([unigrams, stems, *pairs]) >> np.uint64(64 - HALF_BITS)
    ).astype(np.int32)
    hashed[len(unigrams) + len(stems) :] += NUM_BUCKETS // 2
    buckets, counts = np.unique(hashed, return_counts=True)
    values = np.sqrt(counts / (1 + len(words) / SHORT_TEXT_WORDS)) * np.where(
        buckets < NUM_BUCKETS // 2, 1, PAIR_VALUE
    )
    return buckets, values.astype(np.float16)


def _sigmoid(margin: float) -> float:
    return math.exp(-np.logaddexp(0.0, -float(margin)))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model with at most ``NUM_BUCKETS`` nonzero weights, sorted by bucket."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Return the probability that the text as a whole is toxic. Null and empty texts are scored on the bias alone."""
        return _sigmoid(self.margin(extract_features(text or "")))

    def margin(self, example: Features) -> float:
        buckets, values = example
        indices = np.searchsorted(self.buckets, buckets)
        has_weight = indices != np.searchsorted(self.buckets, buckets, side="right")
        return float(self.bias + self.weights[indices[has_weight]] @ values[has_weight])

    def scorer(self, spark: SparkSession) -> ColumnFunction:
        """Broadcast the model and return a UDF that applies ``score`` to a text column."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def toxicity(text: str | None) -> float:
            return broadcast_model.value.score(text)

        return make_row_udf(spark, toxicity, "double")


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. Each weight's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    The defaults were tuned with ``validation_loss`` on training data.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    steps: int = 24_000

    def _weights(self, grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (np.clip(grad_sum, -self.l1, self.l1) - grad_sum) / (
            (self.beta + grad_norm) / self.alpha + self.l2
        )

    def fit(self, examples: list[Features], labels: list[int]) -> ToxicityModel:
        """Fit a model with ``steps`` single-example updates, cycling through the examples."""
        # Adjusted gradient sum and L2 norm of the gradients for each bucket. The last slot is for the bias.
        grad_sums, grad_norms = np.zeros((2, NUM_BUCKETS + 1), np.float32)
        for step in range(self.steps if examples else 0):
            buckets, values = examples[step % len(examples)]
            buckets = np.append(buckets, NUM_BUCKETS)
            values = np.append(values, np.float32(1))
            grad_sum = grad_sums[buckets]
            grad_norm = grad_norms[buckets]
            weights = self._weights(grad_sum, grad_norm)
            gradient = (
                _sigmoid(weights @ values) - labels[step % len(examples)]
            ) * values
            grad_norms[buckets] = new_norm = np.sqrt(grad_norm**2 + gradient**2)
            grad_sums[buckets] = (
                grad_sum + gradient - (new_norm - grad_norm) / self.alpha * weights
            )
        active_buckets = np.flatnonzero(
            np.abs(grad_sums[:NUM_BUCKETS]) > self.l1
        ).astype(np.int32)
        bias = float(self._weights(grad_sums[NUM_BUCKETS], grad_norms[NUM_BUCKETS]))
        return ToxicityModel(
            active_buckets,
            self._weights(grad_sums[active_buckets], grad_norms[active_buckets]),
            bias,
        )

    def validation_loss(
        self, examples: list[Features], labels: list[int], num_folds: int = 3
    ) -> float:
        """Return the total out-of-fold log loss from k-fold cross-validation."""
        fold_ids = np.arange(len(examples)) * num_folds // max(len(examples), 1)
        loss = 0.0
        for fold in range(num_folds):
            train_rows = np.flatnonzero(fold_ids != fold)
            model = self.fit(
                [examples[row] for row in train_rows],
                [labels[row] for row in train_rows],
            )
            error_logits = [
                model.margin(examples[row]) * (1 - 2 * labels[row])
                for row in np.flatnonzero(fold_ids == fold)
            ]
            loss += np.logaddexp(0, error_logits).sum()
        return loss


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 32 * 2**20,
    optimiser: FtrlConfig | Iterable[FtrlConfig] = FtrlConfig(),
) -> ToxicityModel:
    """Train a model on ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``, where toxic is 0 or 1.

    The training sample has at most ``max_rows`` untruncated texts and ``max_bytes`` in total, with half of each
    limit reserved for each class. When toxic texts are rare, the model therefore favors recall. Rows with
    a null id or label are ignored, and duplicate rows count once. Without labels, every text scores 0.5.

    If several optimisers are given, the one with the lowest ``validation_loss`` on the same sample is used.
    """
    sample = sample_training_data(
        docs, labels.selectExpr("doc_id", "int(toxic) AS label"), max_rows, max_bytes
    )
    examples = [extract_features(text) for text in sample.texts]
    if not isinstance(optimiser, FtrlConfig):
        optimiser = min(
            optimiser,
            key=lambda config: config.validation_loss(examples, sample.labels),
        )
    return optimiser.fit(examples, sample.labels)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row of ``docs(doc_id, text)``, including duplicates. Other columns are ignored."""
    return docs.select("doc_id", model.scorer(docs.sparkSession)("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    return docs.filter(model.scorer(docs.sparkSession)("text") < threshold)
