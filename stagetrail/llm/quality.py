"""A text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over document-level features. Its covariance is shrunk towards
the pooled covariance and a scaled identity matrix, then factored once. The score is the posterior
probability of the good class, computed from the difference of the two log densities.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
)

from stagetrail.llm.batches import map_rows
from stagetrail.llm.expressions import or_empty
from stagetrail.operators.joins import fits_broadcast

POOLING = 0.6
SHRINKAGE = 0.02

# Uppercase letters, digits, punctuation, exclamation and question marks, separators, other symbols.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)
_IS_IN_CLASS = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    int,
)
# Smoothing terms added to every denominator, so very short texts do not produce extreme ratios.
_PADDING_WORDS = 8
_PADDING_BYTES = 48
# Features are integer multiples of 1/_FIXED_POINT_SCALE, so their sums are exact in any order.
_FIXED_POINT_SCALE = 4096


def extract_features(text: bytes) -> np.ndarray:
    """Return fixed-point features: log sizes and square-rooted ratios, both closer to Gaussian."""
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    n_words = len(words) + _PADDING_WORDS
    n_bytes = len(text) + _PADDING_BYTES
    n_trigrams = max(len(words) - 2, 0)
    byte_stats = [
        *_IS_IN_CLASS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
        sum(map(len, lines)) - sum(map(len, set(lines))),
    ]
    word_stats = [
        len(lines),
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        n_trigrams - len(set(zip(words, words[1:], words[2:], strict=False))),
        sum(
            count
            for word, count in word_counts.items()
            if len(word) <= 3 and word.isalpha()
        ),
    ]
    ratios = [count / n_bytes for count in byte_stats] + [
        count / n_words for count in word_stats
    ]
    features = [math.log(n_words), math.log(n_bytes / n_words), *map(math.sqrt, ratios)]
    return np.rint(np.array(features) * _FIXED_POINT_SCALE).astype(np.int64)


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density that stores its covariance's inverse Cholesky factor for scoring."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each feature vector, up to a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self.whitener, features - self.mean)
        return np.log(np.diag(self.whitener)).sum() - (whitened**2).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of the good class and, if both classes were seen, their densities."""

    prior_log_odds: float
    bad: Gaussian | None = None
    good: Gaussian | None = None

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good quality. Null is scored as an empty string."""

        @arrow_udf("double")
        def posterior(texts: pa.Array) -> pa.Array:
            log_odds = np.full(len(texts), self.prior_log_odds)
            if self.good and len(texts):
                features = np.array([extract_features(text.as_py()) for text in texts])
                log_odds += self.good.log_density(features) - self.bad.log_density(
                    features
                )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return posterior(or_empty(text).cast("binary"))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit a model on all `documents` (`doc_id`, `text`) that have `labels` (`doc_id`, `quality`).

    Labels other than 0 and 1, labels with a null id and conflicting labels are ignored; duplicates
    count once. Unless both classes are present, every text's score is the smoothed fraction of good
    examples, which is 0.5 for an empty training set.

    Args:
        pooling: The weight of the pooled covariance in each class covariance; 1 makes the decision
            boundary linear.
        shrinkage: The weight of the scaled identity matrix after pooling, on standardised features.
    """
    moments = _compute_moments(_build_training_examples(documents, labels))
    class_counts = [moments[label][0, 0] if label in moments else 0 for label in (0, 1)]
    prior = math.log((class_counts[1] + 1) / (class_counts[0] + 1))
    if not all(class_counts):
        return QualityModel(prior)

    means, covariances = zip(
        *(_mean_and_covariance(moments[label]) for label in (0, 1))
    )
    pooled = np.average(covariances, axis=0, weights=class_counts)
    variances = (
        np.diag(_mean_and_covariance(moments[0] + moments[1])[1])
        + (_FIXED_POINT_SCALE / 100) ** 2
    )

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        ridge = shrinkage * np.mean(np.diag(blended) / variances) + 1e-6
        return (1 - shrinkage) * blended + ridge * np.diag(variances)

    return QualityModel(prior, *map(Gaussian.of, means, map(regularise, covariances)))


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to their documents' feature vectors without shuffling the texts."""

    def featurise(rows: Iterator[tuple]) -> Iterable[tuple]:
        return ((doc_id, extract_features(text)) for doc_id, text in rows)

    labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .where("label = highest")
        .select("doc_id", "label")
    )
    texts = documents.select("doc_id", or_empty("text").cast("binary").alias("text"))
    if fits_broadcast(labels):
        texts = texts.join(broadcast(labels), "doc_id", "left_semi")
    features = map_rows(texts, featurise, "doc_id long, point array<long>")
    return features.join(labels, "doc_id").select("label", "point")


def _compute_moments(examples: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products of (1, features) per label, giving the count, sums and cross products."""
    augmented_features = array_prepend("point", lit(1))
    matrix_entries = (
        examples.select("*", posexplode(augmented_features).alias("row", "first"))
        .select(
            "label",
            "row",
            "first",
            posexplode(augmented_features).alias("column", "second"),
        )
        .groupBy("label", "row", "column")
        .agg(expr("sum(cast(first * second as decimal(28, 0)))"))
    )
    sums: dict[int, list[float]] = {}
    for label, *_, value in sorted(matrix_entries.collect()):
        sums.setdefault(label, []).append(float(value))
    return {
        label: np.reshape(flat, (math.isqrt(len(flat)), -1))
        for label, flat in sums.items()
    }


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
