"""A quality classifier: regularised quadratic discriminant analysis (Friedman 1989).

Each class is a Gaussian over the features from ``compute_text_statistics``. Fitting needs only a
Gram matrix per class, aggregated across tasks, so the model has the same few hundred parameters at
any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import list_array_to_matrix

# Prevents a singular covariance matrix when a feature is constant in the training data.
_VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """A fitted model: prior log odds of label 1, plus class densities if both labels were seen."""

    prior: float
    classes: tuple[Gaussian, ...] = ()

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior)
        if self.classes:
            log_odds += self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> Discriminant:
    """Fit a model on the ``statistics`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Each class covariance is shrunk towards the pooled one by ``pooling``, then towards the diagonal
    of the overall variances by ``shrinkage``. Null ids and other labels are ignored, and labels are
    deduplicated. If a class has no examples, the model uses only the smoothed prior.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    examples = statistics.select("doc_id", "statistics").join(valid_labels, "doc_id")
    partial_sums = examples.mapInArrow(
        _accumulate_gram_matrices, "label int, cell long, total double"
    )
    cells = (
        partial_sums.groupBy("label", "cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    if not len(cells):
        return Discriminant(0.0)
    totals = cells.sort_by([("label", "ascending"), ("cell", "ascending")])[
        "total"
    ].to_numpy()
    dim = round(np.sqrt(len(totals) / 2))
    return _fit_from_gram_matrices(totals.reshape(2, dim, dim), pooling, shrinkage)


def score(
    statistics: DataFrame, model: Discriminant, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` for each row.

    A score equal to ``threshold`` predicts 1. Null, empty and very long texts are scored like any
    other. Null ids and duplicate rows pass through, other columns are ignored, and empty input
    produces empty output.
    """
    features = statistics.select("doc_id", "statistics")
    scores = features.mapInArrow(
        partial(_score_batches, model), "doc_id long, score double"
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _accumulate_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate ``Z'Z`` per label for ``Z = [1, statistics]``: count, sums and cross-products."""
    totals = None
    for batch in filter(len, batches):
        design_matrix = np.column_stack(
            [np.ones(len(batch)), list_array_to_matrix(batch["statistics"])]
        )
        by_label = [
            design_matrix[batch["label"].to_numpy() == label] for label in (0, 1)
        ]
        products = np.array([(rows.T @ rows).ravel() for rows in by_label])
        totals = products if totals is None else totals + products
    if totals is not None:
        label, cell = np.indices(totals.shape).reshape(2, -1)
        yield pa.record_batch(
            {"label": label.astype("i4"), "cell": cell, "total": totals.ravel()}
        )


def _compute_moments(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = products[0, 1:] / products[0, 0]
    return mean, products[1:, 1:] / products[0, 0] - np.outer(mean, mean)


def _fit_from_gram_matrices(
    products: np.ndarray, pooling: float, shrinkage: float
) -> Discriminant:
    counts = products[:, 0, 0]
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return Discriminant(prior)
    means, covariances = map(np.array, zip(*map(_compute_moments, products)))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(_compute_moments(products.sum(axis=0))[1])
    blended = (1 - pooling) * covariances + pooling * pooled
    regularised = (1 - shrinkage) * blended + np.diag(
        shrinkage * variances + _VARIANCE_FLOOR
    )
    return Discriminant(prior, tuple(map(Gaussian.of, means, regularised)))


def _score_batches(
    model: Discriminant, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        probability = model.probability(list_array_to_matrix(batch["statistics"]))
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": probability})
