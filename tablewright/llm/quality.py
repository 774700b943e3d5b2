"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of document statistics.

Each class is a Gaussian with its own covariance. Prose forms one tight cluster with low-quality text scattered around
it in many directions, so the classes can be separated by a quadratic decision boundary but not by a linear one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit

from tablewright.llm.corpus import text_bytes
from tablewright.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tablewright.operators.joins import lookup_join

ACCEPT_THRESHOLD = 0.7

# Keeps the variance positive for features that are constant in the training data.
_VARIANCE_FLOOR = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """One class's log prior, mean and covariance Cholesky factor, computed once at fit time."""

    log_weight: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the prior-weighted density for each row, omitting the constant shared by all classes."""
        whitened = np.zeros_like(features)
        for axis, row in enumerate(self.cholesky):
            whitened[:, axis] = (
                features[:, axis] - self.mean[axis] - (whitened * row).sum(axis=1)
            ) / row[axis]
        return (
            self.log_weight
            - np.log(self.cholesky.diagonal()).sum()
            - np.square(whitened).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Class distributions for rejected and accepted texts. A class with no training examples is None."""

    rejected: Gaussian | None
    accepted: Gaussian | None

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is of good quality. Null is scored as an empty string.

        A model trained without rejected examples scores every text 1; one trained only on rejected examples scores 0.
        """
        if self.rejected is None or self.accepted is None:
            return lit(float(self.rejected is None))

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            features = _compute_features(texts)
            log_odds = self.accepted.log_density(features) - self.rejected.log_density(
                features
            )
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return quality(text_bytes(text))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the classifier on every document whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, and then by ``shrinkage`` towards the
    diagonal of overall variances. Moments are summed on the executors, and only the sums are collected to the driver.

    Labels that are null, have no id or conflict are ignored, and duplicate labels count once. Duplicate documents
    count each time, null texts are treated as empty, and other columns are ignored. Empty input produces a model
    with no classes.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1].")
    labels_by_doc = labels.filter(col("quality").cast("double").isin(0, 1)).groupBy(
        "doc_id"
    )
    consistent_labels = labels_by_doc.agg(
        avg(col("quality").cast("double")).alias("label")
    ).filter("label IN (0, 1)")
    examples = lookup_join(
        documents.select("doc_id", text_bytes(col("text")).alias("text")),
        consistent_labels,
        "doc_id",
    )
    partial_moments = examples.select("label", "text").mapInArrow(
        _compute_class_moments, "cell int, total double"
    )
    moments = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
    for flat_index, total in partial_moments.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total

    def compute_scatter(sums: np.ndarray) -> np.ndarray:
        return sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)

    n_examples = max(moments[:, 0, 0].sum(), 1)
    pooled = sum(map(compute_scatter, moments)) / n_examples
    variances = np.diag(
        compute_scatter(moments.sum(axis=0)).diagonal() / n_examples + _VARIANCE_FLOOR
    )

    def fit_gaussian(sums: np.ndarray) -> Gaussian:
        n = sums[0, 0]
        covariance = (1 - shrinkage) * (
            (1 - pooling) * compute_scatter(sums) / n + pooling * pooled
        ) + shrinkage * variances
        return Gaussian(
            math.log(n / n_examples), sums[0, 1:] / n, np.linalg.cholesky(covariance)
        )

    return QualityModel(
        *(fit_gaussian(sums) if sums[0, 0] else None for sums in moments)
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    return np.reshape(
        [text_statistics(text.as_py()) for text in texts], (-1, len(STATISTIC_NAMES))
    )


def _compute_class_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, features) per class, giving its count, feature sums and sums of products."""
    moments = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
    for batch in batches:
        features = np.insert(_compute_features(batch["text"]), 0, 1, axis=1)
        for label, sums in enumerate(moments):
            class_features = features[batch["label"].to_numpy() == label]
            sums += class_features.T @ class_features
    flat_indices = np.flatnonzero(moments)
    yield pa.record_batch(
        {"cell": flat_indices.astype(np.int32), "total": moments.ravel()[flat_indices]}
    )
