"""Language identification with averaged subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Its
probabilities are calibrated on held-out examples, so a text can be rejected when its top prediction is
more likely wrong than right.

A softmax only chooses among known languages and is overconfident on out-of-distribution input such as a hex dump.
The model therefore also stores each language's common subwords, and lowers the score of a text whose share of them
(its "familiarity") is well below that of the held-out examples.
"""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.sampling import sample_training_data
from ordermill.llm.workers import ColumnFunction, make_row_udf

UNDETERMINED = "und"
# Digits adjacent to letters are part of the word, which distinguishes codes and dumps from prose.
WORD = regex.compile(r"(?<!\p{N})\p{N}*+\p{L}[\p{L}\p{M}\p{N}]*")
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
WORDS_AT_ONCE = 50_000

EMBEDDING_RATE, OUTPUT_RATE = 0.5, 0.002
MIN_SUBWORDS = 8
CALIBRATE_EVERY = 8

# A subword is common in a language if it occurs in more than this fraction of the language's texts.
COMMON_BUCKET_SHARE = 0.01
# The familiarity threshold is a low quantile of the language's familiarity values, minus the margin. Scores are
# scaled by a sigmoid that equals 0.5 at the threshold and falls off over a few multiples of FAMILIARITY_BLUR.
STRANGEST_SHARE = 0.02
FAMILIARITY_MARGIN = 0.15
FAMILIARITY_BLUR = 0.015

Bag = tuple[np.ndarray, np.ndarray]
"""A text's distinct subword hash buckets and their counts."""


def subword_bag(text: str) -> Bag:
    """Count the hashed character n-grams (n = 1 to 4) of a text's words, each padded with a space on both sides."""
    words = WORD.findall(text.lower())
    if len(words) <= WORDS_AT_ONCE:
        buckets, counts = np.unique(_hash_subwords(words), return_counts=True)
        return buckets, counts.astype(np.int32)
    chunks = (
        words[start : start + WORDS_AT_ONCE]
        for start in range(0, len(words), WORDS_AT_ONCE)
    )
    counts = sum(
        np.bincount(_hash_subwords(chunk), minlength=2**BUCKET_BITS) for chunk in chunks
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_subwords(words: list[str]) -> np.ndarray:
    code_points = np.frombuffer(
        " ".join(["", *words, ""]).encode("utf-32-le"), np.uint32
    )
    is_word_char = code_points != ord(" ")
    hashes = code_points * HASH_MULTIPLIER
    within_word = np.ones(len(code_points) - 1, bool)
    ngram_hashes = [hashes[is_word_char]]
    for offset in range(1, MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * HASH_MULTIPLIER
        ngram_hashes.append(hashes[within_word])
        within_word = (within_word & is_word_char[offset:])[:-1]
    return np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)


def _subsample_bag(bag: Bag, rng: np.random.Generator) -> Bag:
    """Subsample a bag to a log-uniform random size, simulating the short texts that training samples lack."""
    buckets, counts = bag
    cum_counts = np.cumsum(counts)
    size = round(MIN_SUBWORDS * (len(counts) / MIN_SUBWORDS) ** rng.random())
    indices, counts = np.unique(
        np.searchsorted(cum_counts, rng.integers(cum_counts[-1], size=size), "right"),
        return_counts=True,
    )
    return buckets[indices], counts


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Subword bucket embeddings, plus an output vector and a bitmap of common buckets (``usual``) per language.

    Logits are scaled by ``sharpness * n / (n + doubt)`` for a text of n subwords, because an average
    over few subwords is less reliable than the same average over many.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    outputs: np.ndarray
    usual: np.ndarray
    least_familiarity: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0

    def logits(self, bag: Bag) -> np.ndarray:
        buckets, counts = bag
        return (
            (counts / counts.sum()).astype(np.float32)
            @ self.embeddings.take(buckets, axis=0)
            @ self.outputs
        )

    def calibrated(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Convert logits to calibrated log-probabilities, given each text's subword count."""
        return _log_softmax(
            logits.astype(float)
            * self.sharpness
            * n_subwords
            / (n_subwords + self.doubt)
        )

    def familiarity(self, bag: Bag, lang_id: int) -> float:
        """Return the fraction of a text's subwords that are common in the given language."""
        buckets, counts = bag
        return float(
            (self.usual[lang_id, buckets >> 3] >> (buckets & 7) & 1)
            @ counts
            / counts.sum()
        )

    def predict(
        self, text: str | None, min_score: float = 0.5
    ) -> tuple[str, float, bool]:
        """Return ``(language, probability, rejected)`` for the full text, rejecting at or below ``min_score``.

        The probability falls to 0 for a text with low familiarity even in the predicted language, such as junk or
        a language not seen in training.

        Ties go to the language that sorts first. A text that is null or has no letters returns ``und`` and is
        rejected. A model with no languages also returns ``und``, but never rejects a text that contains a letter.
        """
        bag = subword_bag(text or "")
        n_subwords = bag[1].sum()
        if not n_subwords or not self.languages:
            return UNDETERMINED, 0.0, not n_subwords
        probs = np.exp(self.calibrated(self.logits(bag), n_subwords))
        lang_id = probs.argmax()
        shortfall = (
            self.least_familiarity[lang_id] - self.familiarity(bag, lang_id)
        ) / FAMILIARITY_BLUR
        score = float(probs[lang_id] / (1 + np.exp(shortfall)))
        return self.languages[lang_id], score, score <= min_score

    def predictor(self, spark: SparkSession, min_score: float = 0.5) -> ColumnFunction:
        """Wrap ``predict`` in a UDF that maps a text column to ``struct(lang_pred, score, rejected)``."""
        model_bc = spark.sparkContext.broadcast(self)

        def predict_language(text: str | None) -> tuple[str, float, bool]:
            return model_bc.value.predict(text, min_score)

        return make_row_udf(
            spark, predict_language, "lang_pred string, score double, rejected boolean"
        )


def _train_sgd(
    languages: tuple[str, ...], examples: list[tuple[Bag, int]], width: int, steps: int
) -> LanguageModel:
    """Train on full and subsampled examples using SGD with linear learning rate decay."""
    rng = np.random.default_rng(0)
    # Initialize embeddings to zero so that unseen subwords do not favour any language.
    embeddings = np.zeros((2**BUCKET_BITS, width), np.float32)
    # Start output vectors at unit norm. Otherwise, with many languages, those with small norms could never rank first.
    outputs = rng.standard_normal((width, len(languages)), np.float32)
    outputs /= np.linalg.norm(outputs, axis=0)
    for step, (bag, lang_id) in zip(range(steps), itertools.cycle(examples)):
        buckets, counts = bag if rng.random() < 0.25 else _subsample_bag(bag, rng)
        weights = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        error = np.exp(_log_softmax(hidden @ outputs))
        error[lang_id] -= 1
        error *= 1 - step / steps
        # Scale the update so that the mean embedding moves equally far for long and short texts.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), EMBEDDING_RATE * outputs @ error
        )
        outputs -= OUTPUT_RATE * np.outer(hidden, error)
    bitmaps = np.array(
        [
            _build_common_bucket_bitmap(bags)
            for bags in _group_by_language(examples, len(languages))
        ]
    )
    return LanguageModel(
        languages, embeddings, outputs, bitmaps, np.zeros(len(languages))
    )


def _group_by_language(
    examples: list[tuple[Bag, int]], n_languages: int
) -> list[list[Bag]]:
    bags = [[] for _ in range(n_languages)]
    for bag, lang_id in examples:
        bags[lang_id].append(bag)
    return bags


def _build_common_bucket_bitmap(bags: list[Bag]) -> np.ndarray:
    doc_frequencies = np.bincount(
        np.concatenate([buckets for buckets, _ in bags]), minlength=2**BUCKET_BITS
    )
    return np.packbits(
        doc_frequencies > COMMON_BUCKET_SHARE * len(bags), bitorder="little"
    )


def _calibrate(model: LanguageModel, examples: list[tuple[Bag, int]]) -> LanguageModel:
    """Set each language's familiarity threshold and grid-search the maximum-likelihood logit scaling."""
    if not examples:
        return model
    grouped = enumerate(_group_by_language(examples, len(model.languages)))
    familiarities = (
        [model.familiarity(bag, lang_id) for bag in bags] or [0]
        for lang_id, bags in grouped
    )
    quantiles = np.array(
        [np.quantile(values, STRANGEST_SHARE) for values in familiarities]
    )
    model = replace(
        model,
        least_familiarity=np.maximum(quantiles - FAMILIARITY_MARGIN, quantiles / 2),
    )
    rng = np.random.default_rng(1)
    bags, labels = zip(
        *examples, *((_subsample_bag(bag, rng), lang_id) for bag, lang_id in examples)
    )
    logits = np.array([model.logits(bag) for bag in bags])
    n_subwords = np.array([[bag[1].sum()] for bag in bags])
    param_grid = itertools.product(2 ** np.arange(-1, 3.1, 0.25), (0, 4, 16, 64, 256))
    return max(
        (
            replace(model, sharpness=scale, doubt=smoothing)
            for scale, smoothing in param_grid
        ),
        key=lambda candidate: candidate.calibrated(logits, n_subwords)[
            np.arange(len(labels)), labels
        ].sum(),
    )


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 32 * 2**20,
    width: int = 16,
    steps: int = 24_000,
) -> LanguageModel:
    """Train a language classifier on ``docs(doc_id, text, lang)`` with ``width``-dimensional embeddings.

    Any number of languages is supported, but distinguishing hundreds of them requires a larger ``width``.

    Training uses at most ``max_rows`` full texts and ``max_bytes`` in total, with an equal budget per language
    (see ``sample_training_data``). Every eighth text of a language is held out for calibration, so a language
    with fewer than eight rejects only completely unfamiliar text. Rows with a null id, a null language or no
    letters are ignored, and duplicate rows count once.
    """
    sample = sample_training_data(
        docs, docs.selectExpr("doc_id", "lang AS label"), max_rows, max_bytes
    )
    examples = [
        (bag, label)
        for bag, label in zip(map(subword_bag, sample.texts), sample.labels)
        if len(bag[0])
    ]
    languages = tuple(sorted({label for _, label in examples}))
    train, holdout, label_counts = [], [], Counter()
    for bag, label in examples:
        label_counts[label] += 1
        (train if label_counts[label] % CALIBRATE_EVERY else holdout).append(
            (bag, languages.index(label))
        )
    return _calibrate(_train_sgd(languages, train, width, steps), holdout)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, rejected)`` for each row of ``docs(doc_id, text)``, including duplicates.

    Other columns are ignored. See ``LanguageModel.predict`` for texts without letters.
    """
    predict_udf = model.predictor(docs.sparkSession, min_score)
    return docs.select("doc_id", predict_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter out the rows of ``docs`` that the model rejects, preserving all columns."""
    return docs.filter(
        ~model.predictor(docs.sparkSession, min_score)("text")["rejected"]
    )
