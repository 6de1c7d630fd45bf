"""Ridge regression computed from a single aggregation.

Means and covariances are sufficient statistics for both fitting and scoring a linear model, so any
number of models and their test sets need only one pass over the data, with partial aggregation.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.runtime import collect_small

_MAX_GROUPS = 1_000


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: list[float]

    def predict(self, features: list[str]) -> Column:
        return sum(
            (F.col(f) * w for f, w in zip(features, self.weights)),
            F.lit(self.intercept),
        )


@dataclass(frozen=True)
class Moments:
    """The count, means and population covariances of the features and target (ordered last)."""

    count: int
    means: np.ndarray
    covariances: np.ndarray

    def fit(self, penalty: float) -> LinearModel:
        """Fit a model minimising the squared errors plus ``penalty`` times the squared weights."""
        scatter = self.count * self.covariances
        penalised_scatter = scatter[:-1, :-1] + penalty * np.eye(len(scatter) - 1)
        weights = np.linalg.lstsq(penalised_scatter, scatter[:-1, -1], rcond=None)[0]
        return LinearModel(
            float(self.means[-1] - weights @ self.means[:-1]), weights.tolist()
        )

    def rmse(self, model: LinearModel) -> float:
        """Return the model's root mean squared error on the summarised examples."""
        coeffs = np.array([*model.weights, -1.0])
        bias = model.intercept + coeffs @ self.means
        return float(np.sqrt(max(coeffs @ self.covariances @ coeffs, 0.0) + bias**2))


def compute_moments_by_group(
    examples: DataFrame, keys: list[str], features: list[str], target: str
) -> dict[tuple, Moments]:
    """Compute the moments of each group. Expects a small number of groups and no missing values."""
    columns = [f"double(`{name}`)" for name in [*features, target]]
    # Plain sums keep whole-stage codegen, which the same number of covariance aggregates would not.
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(columns, 2)]
    summary = examples.groupBy(*keys).agg(
        F.count("*").alias("examples"),
        F.array(*(F.expr(f"sum({column})") for column in columns)).alias("sums"),
        F.array(*(F.expr(f"sum({product})") for product in products)).alias("products"),
    )
    moments = {}
    for row in collect_small(
        summary.filter(F.col("examples") > 0), _MAX_GROUPS, "models"
    ):
        means = np.array(row.sums) / row.examples
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices(len(columns))] = np.array(row.products) / row.examples
        covariances = upper + np.triu(upper, 1).T - np.outer(means, means)
        moments[row[: len(keys)]] = Moments(row.examples, means, covariances)
    return moments
