"""Linear models fitted with Spark aggregations, saved as JSON and scored as column expressions.

Fits are regularised towards a prior model whose influence shrinks as the training set grows, so
the same procedure works for both very small and very large datasets.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.sources.files import Folder

_MODEL_FILE = "model.json"

# Variance of the Gaussian prior on each coefficient.
_PRIOR_VARIANCE = 0.1
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column; ``rows`` is the number of training examples."""

    intercept: float
    weights: Mapping[str, float]
    rows: int = 0

    def fit_least_squares(self, examples: DataFrame) -> LinearModel:
        """Fit a ridge regression of ``label`` with this model as the prior.

        The prior's mean squared error is used as the estimate of the noise variance.
        """
        row_count, mse, neg_gradient, hessian = self._sums(
            examples, self.score(), F.lit(1.0)
        )
        regularized_hessian = hessian + mse / _PRIOR_VARIANCE * np.eye(
            len(neg_gradient)
        )
        return self._moved(
            np.linalg.lstsq(regularized_hessian, neg_gradient)[0], row_count
        )

    def fit_logistic(self, examples: DataFrame) -> LinearModel:
        """Fit a logistic regression of ``label`` by damped Newton steps, with this model as prior."""
        delta = np.zeros(len(self.weights) + 1)
        while True:
            prob = self._moved(delta, 0).probability()
            row_count, _, neg_gradient, hessian = self._sums(
                examples, prob, prob * (1 - prob)
            )
            regularized_hessian = hessian + np.eye(len(neg_gradient)) / _PRIOR_VARIANCE
            step = np.linalg.solve(
                regularized_hessian, neg_gradient - delta / _PRIOR_VARIANCE
            )
            step_norm = np.linalg.norm(step)
            delta += step / max(step_norm, 1)
            if not step_norm > _TOLERANCE:
                return self._moved(delta, row_count)

    def score(self) -> Column:
        terms = (weight * F.col(feature) for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).create_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))

    def _sums(
        self, examples: DataFrame, predicted: Column, weight: Column
    ) -> tuple[int, float, np.ndarray, np.ndarray]:
        """Return the row count, mean squared error, and the loss's negative gradient and Hessian."""
        terms = ["1", *self.weights]
        summands = [f"error * {a}" for a in terms]
        summands += [f"weight * {a} * {b}" for a in terms for b in terms]
        scored = examples.withColumns(
            {"error": F.col("label") - predicted, "weight": weight}
        )
        totals = scored.selectExpr(
            "count(*)", "avg(error * error)", *(f"sum({x})" for x in summands)
        )
        row_count, mse, *derivatives = (total or 0 for total in totals.first())
        neg_gradient, *hessian = np.reshape(derivatives, (-1, len(terms)))
        return row_count, mse, neg_gradient, np.array(hessian)

    def _moved(self, delta: np.ndarray, row_count: int) -> LinearModel:
        intercept, *weights = (
            delta + [self.intercept, *self.weights.values()]
        ).tolist()
        return LinearModel(intercept, dict(zip(self.weights, weights)), row_count)
