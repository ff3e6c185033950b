"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted texts are the positives, and the unlabelled corpus is a mixture of positives and negatives.
Given the class prior (the fraction of positives), the risk on negatives equals the risk on the
mixture minus the prior-weighted risk on positives. The true difference cannot be negative, so
constraining its estimate to be non-negative prevents overfitting (nnPU; Kiryo et al., 2017). The
prior comes from best bin estimation on the scores of an initial classifier (Garg et al., 2021).
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.profiles import TextProfile
from flightmart.llm.tasks import (
    hash_sample,
    materialise_and_clean_shuffle,
    text_bytes,
    with_computed_columns,
)

Features = Mapping[str, Callable[[TextProfile], float]]

# Added to ratio denominators so that very short texts don't produce extreme feature values.
_SMOOTHING = 5

# Structural features, independent of topic and language. Each lies in [0, 1].
SHAPE_FEATURES: Features = {
    "symbols": lambda t: min(1, t.n_symbols / (t.n_words + _SMOOTHING)) ** 0.5,
    "punctuation": lambda t: t.n_punctuation / (t.word_chars + _SMOOTHING**2),
    "capitals": lambda t: t.n_capitals / (t.word_chars + _SMOOTHING**2),
    "digits": lambda t: t.n_digits / (t.word_chars + _SMOOTHING**2),
    "unlettered_words": lambda t: (t.n_words - t.n_lettered_words)
    / (t.n_words + _SMOOTHING),
    "word_length": lambda t: min(
        1, (t.word_chars + _SMOOTHING**2) / (t.n_words + _SMOOTHING) / 20
    ),
    "top_word": lambda t: max(0, t.n_top_word - 1) / (t.n_words + _SMOOTHING),
    "sameness": lambda t: (t.n_words - len(t.word_counts)) ** 2
    / (t.n_words + _SMOOTHING) ** 2,
    "repeated_phrases": lambda t: t.n_repeat_words / (t.n_words + _SMOOTHING),
    "repeated_lines": lambda t: t.n_dup_lines / (len(t.lines) + _SMOOTHING),
    "open_lines": lambda t: (len(t.lines) - t.n_sentence_lines)
    / (len(t.lines) + _SMOOTHING),
    "brevity": lambda t: 1 / (1 + t.n_words),
}

_SCORE_BINS = 1000
_STEPS = 600
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `features`, with the class prior used to fit it."""

    features: Features
    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` in [0, 1] for each full `text`; higher means closer to the trusted texts.

        Null texts and texts with no words score 0. All rows are returned, identical texts get the
        same score, and an existing `score` column is overwritten.
        """

        def score_batch(texts: pa.Array) -> list:
            has_word = [bool(text.strip()) for text in texts.to_pylist()]
            margins = (_extract_features(texts, self.features) * self.weights).sum(
                axis=1
            ) + self.bias
            return [_sigmoid(margins) * has_word]

        return with_computed_columns(docs, text_bytes(), score_batch, "score double")


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    features: Features = SHAPE_FEATURES,
    sample_rows: int = 20_000,
) -> QualityModel:
    """Fit a model on `docs`, using rows whose `doc_id` is in `trusted_ids` as positives.

    The trusted texts should be an unbiased sample of the positive class. Weights are fitted on up
    to `sample_rows` texts each from the trusted set and the corpus; the prior is estimated over all
    texts. Texts with no words are excluded. If there are no trusted texts, the classes cannot be
    separated and the model scores every non-blank text as positive.
    """
    texts = docs.select("doc_id", "text").where(F.col("text").rlike(r"\S"))
    features_df = with_computed_columns(
        texts,
        text_bytes(),
        lambda batch: [_extract_features(batch, features).tolist()],
        "features array<double>",
    )
    key = F.xxhash64("doc_id", "text").alias("key")
    corpus = materialise_and_clean_shuffle(
        features_df.select("doc_id", key, "features"), "features"
    )
    trusted = materialise_and_clean_shuffle(
        corpus.join(trusted_ids.select("doc_id"), "doc_id", "semi"), "trusted"
    )
    positive = _sample_features(trusted, sample_rows)
    mixed = _sample_features(corpus, sample_rows)
    if not len(positive) or not len(mixed):
        return QualityModel(features, (0.0,) * len(features), math.inf, 1.0)

    initial_model = _minimise(_logistic_loss_gradients, positive, mixed)
    prior = _estimate_class_prior(
        _score_histogram(trusted, *initial_model),
        _score_histogram(corpus, *initial_model),
    )
    weights, bias = _minimise(
        lambda *scores: _nnpu_risk_gradients(*scores, prior), positive, mixed
    )
    return QualityModel(features, tuple(weights.tolist()), bias, prior)


def _extract_features(texts: pa.Array, features: Features) -> np.ndarray:
    profiles = map(TextProfile, texts.to_pylist())
    rows = [[feature(profile) for feature in features.values()] for profile in profiles]
    return np.array(rows, float).reshape(-1, len(features))


def _sample_features(features_df: DataFrame, size: int) -> np.ndarray:
    sample = hash_sample(
        features_df.select("key", "features"), F.col("key"), size, features_df.count()
    )
    return np.array([row.features for row in sorted(sample.collect())])


def _logistic_loss_gradients(
    positive: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-sample logistic loss gradients for classifying trusted vs. unlabelled texts."""
    return (positive - 1) / len(positive), mixed / len(mixed)


def _nnpu_risk_gradients(
    positive: np.ndarray, mixed: np.ndarray, prior: float
) -> tuple[np.ndarray, ...]:
    """Return per-sample gradients of the non-negative PU risk with sigmoid loss, given the scores.

    risk = prior * mean(1 - positive) + max(0, mean(mixed) - prior * mean(positive))

    If the difference in the second term is negative, the gradients push it back up instead.
    """
    positive_grad = prior * positive * (1 - positive) / len(positive)
    mixed_grad = mixed * (1 - mixed) / len(mixed)
    if mixed.mean() - prior * positive.mean() < 0:
        return positive_grad, -mixed_grad
    return -2 * positive_grad, mixed_grad


def _minimise(
    gradient_fn: Callable, positive: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise a loss with Adam on standardised features and return the weights and bias."""
    mean = mixed.mean(axis=0)
    scale = mixed.std(axis=0) + 0.05
    samples = [
        np.c_[(rows - mean) / scale, np.ones(len(rows))] for rows in (positive, mixed)
    ]
    theta, first_moment, second_moment = np.zeros((3, len(mean) + 1))
    for step in range(1, _STEPS + 1):
        sample_grads = gradient_fn(*(_sigmoid(rows @ theta) for rows in samples))
        gradient = sum(grad @ rows for grad, rows in zip(sample_grads, samples))
        gradient[:-1] += _WEIGHT_DECAY * theta[:-1]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        theta = theta - _LEARNING_RATE * first_moment / (1 - 0.9**step) / rms
    weights = theta[:-1] / scale
    return weights, float(theta[-1] - weights @ mean)


def _score_histogram(
    features_df: DataFrame, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Count the texts in each score bin, over the full DataFrame."""
    margin = sum(
        F.col("features")[i] * weight for i, weight in enumerate(weights.tolist())
    )
    score_bin = F.floor(_SCORE_BINS / (1 + F.exp(-margin - bias))).alias("bin")
    counts = np.zeros(_SCORE_BINS + 1)
    for bin_idx, count in features_df.groupBy(score_bin).count().collect():
        counts[bin_idx] = count
    return counts


def _estimate_class_prior(positive: np.ndarray, mixed: np.ndarray) -> float:
    """Estimate the class prior from the score histograms of the trusted texts and the corpus.

    Above a threshold that only positives reach, the corpus's tail fraction divided by that of the
    trusted texts equals the prior. Use the threshold that minimises this ratio's upper confidence
    bound.
    """
    positive_tail, mixed_tail = (
        np.cumsum(h[::-1]) / h.sum() for h in (positive, mixed)
    )
    positive_tail, mixed_tail = (
        positive_tail[positive_tail > 0],
        mixed_tail[positive_tail > 0],
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * h.sum())) for h in (positive, mixed)
    )
    best_bin = np.argmin((mixed_tail + error_bound) / positive_tail)
    return float(min(1, mixed_tail[best_bin] / positive_tail[best_bin]))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
