"""A quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over transformed text statistics. Spark aggregates the class means and covariances over all
labelled rows, the covariances are shrunk and factored once, and a score is the difference of the two Mahalanobis
log-densities. High-quality text forms one tight cluster surrounded by low-quality text, so the classes are not
linearly separable.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement
from math import log, log1p, sqrt
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, exp, expr, lit

from starmart.llm.batches import iter_rows
from starmart.llm.frames import to_utf8
from starmart.operators.combine import join_skewed
from starmart.sources.folders import materialize

FEATURES = (
    "words",
    "word_length",
    "line_length",
    "stops",
    "capitals",
    "digits",
    "symbols",
    "repeated_words",
    "repeated_windows",
    "repeated_lines",
)

_STOPS = ".,"
_CHARACTER_CLASSES = (_STOPS, ascii_uppercase, digits, set(punctuation) - set(_STOPS))
# Smoothing term added to denominators, so that very short texts cannot produce extreme ratios.
_DAMPING_WORDS = 10


def text_features(text: Column | str) -> Column:
    """Compute `FEATURES` over the full text, taking logs of sizes and square roots of ratios to stabilise variance."""
    class_masks = np.array(
        [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES],
        np.int64,
    )

    def duplicate_ratio(items: list) -> float:
        return (len(items) - len(set(items))) / (len(items) + _DAMPING_WORDS)

    def extract_features(content: bytes) -> list[float]:
        words = content.split()
        lines = [line for line in content.split(b"\n") if line.strip()]
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        smoothed_size = len(words) + _DAMPING_WORDS
        char_counts = class_masks @ np.bincount(
            np.frombuffer(content, np.uint8), minlength=256
        )
        return [
            log1p(len(words)),
            log((len(content) + 6 * _DAMPING_WORDS) / smoothed_size),
            log(smoothed_size / (len(lines) + 1)),
            *(sqrt(count / smoothed_size) for count in char_counts.tolist()),
            *(sqrt(duplicate_ratio(items)) for items in (words, trigrams, lines)),
        ]

    @arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_features(content) for (content,) in iter_rows(texts)],
            pa.list_(pa.float64()),
        )

    return features(to_utf8(text))


@dataclass(frozen=True)
class Gaussian:
    """The example count, feature mean and feature covariance of one class."""

    size: int
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features_col: str) -> Column:
        """Return the log-density up to an additive constant.

        The inverse Cholesky factor is inlined in the query plan, so each row costs one triangular matrix product.
        """
        whitening = np.linalg.inv(self.cholesky)
        squared_terms = []
        whitened_mean = (whitening @ self.mean).tolist()
        for axis, weights in enumerate(whitening.tolist()):
            whitened = " + ".join(
                f"{weights[index]!r}D * {features_col}[{index}]"
                for index in range(axis + 1)
            )
            squared_terms.append(f"pow({whitened} - ({whitened_mean[axis]!r}D), 2)")
        return -0.5 * expr(" + ".join(squared_terms)) - float(
            np.log(np.diag(self.cholesky)).sum()
        )


@dataclass(frozen=True)
class Discriminant:
    """The Gaussians for label 0 and label 1. Each is None if its class had no training examples."""

    bad: Gaussian | None
    good: Gaussian | None

    def probability(self, features_col: str) -> Column:
        """Return the probability of label 1, falling back to its smoothed prior if either class had no examples."""
        n_bad, n_good = (
            gaussian.size if gaussian else 0 for gaussian in (self.bad, self.good)
        )
        log_odds = lit(log((n_good + 1) / (n_bad + 1)))
        if n_bad and n_good:
            log_odds += self.good.log_density(features_col) - self.bad.log_density(
                features_col
            )
        return 1 / (1 + exp(-log_odds))


def _fit_class_gaussians(examples: DataFrame, n_features: int) -> dict[int, Gaussian]:
    index_pairs = list(combinations_with_replacement(range(n_features), 2))
    means = ", ".join(f"avg(features[{index}])" for index in range(n_features))
    products = ", ".join(f"avg(features[{i}] * features[{j}])" for i, j in index_pairs)

    def to_gaussian(row: Row) -> Gaussian:
        mean = np.array(row.means)
        upper = np.zeros((n_features, n_features))
        upper[np.triu_indices(n_features)] = row.products
        return Gaussian(
            row.size, mean, upper + np.triu(upper, 1).T - np.outer(mean, mean)
        )

    moments = [
        "count(*) as size",
        f"array({means}) as means",
        f"array({products}) as products",
    ]
    class_moments = (
        examples.where("label in (0, 1)").groupBy("label").agg(*map(expr, moments))
    )
    return {row.label: to_gaussian(row) for row in class_moments.collect()}


def fit_discriminant(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit the classifier on the `features` of all rows whose `label` is 0 or 1.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, or more if the class has few examples.
    It is then shrunk towards the pooled variances by `shrinkage`, so that it stays invertible with constant or
    collinear features.
    """
    gaussians = _fit_class_gaussians(examples, len(features))
    n_examples = sum(gaussian.size for gaussian in gaussians.values())
    pooled = sum(
        gaussian.covariance * gaussian.size / n_examples
        for gaussian in gaussians.values()
    )

    def regularize(gaussian: Gaussian) -> Gaussian:
        pooled_weight = max(pooling, len(features) / (len(features) + gaussian.size))
        covariance = (1 - pooled_weight) * gaussian.covariance + pooled_weight * pooled
        return Gaussian(
            gaussian.size,
            gaussian.mean,
            (1 - shrinkage) * covariance + np.diag(shrinkage * np.diag(pooled) + 1e-6),
        )

    return Discriminant(
        *(
            regularize(gaussians[label]) if label in gaussians else None
            for label in (0, 1)
        )
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on `labels` (`doc_id`, `label`) and return each row's `doc_id` and `score`, the probability of label 1.

    A score depends only on the full text, so identical texts score the same, and a null text scores as an empty one.
    Null ids and labels are excluded from training. Duplicate labels count once, while duplicate documents each count.
    Other columns are ignored, and empty input produces empty output.
    """
    doc_features = materialize(
        docs.select("doc_id", text_features("text").alias("features"))
    )
    model = fit_discriminant(
        join_skewed(
            doc_features,
            labels.select("doc_id", "label").distinct(),
            ["doc_id"],
            "inner",
        )
    )
    return doc_features.select("doc_id", model.probability("features").alias("score"))
