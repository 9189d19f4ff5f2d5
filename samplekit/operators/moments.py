"""Means and covariances of many columns in one pass.

These are sufficient statistics for linear models and Mahalanobis distances, and their size depends
only on the number of columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from samplekit.functions.sql import literal, named_columns
from samplekit.operators.rows import collect_summary


@dataclass(frozen=True)
class Moments:
    """Gram matrix (sums of cross-products) of the constant 1 followed by the named variables."""

    names: tuple[str, ...]
    products: np.ndarray

    @property
    def n(self) -> float:
        """The number of rows, or their total weight."""
        return float(self.products[0, 0])

    def plus(self, other: "Moments", weight: float = 1.0) -> "Moments":
        """Return the combined moments, weighting each row of ``other`` by ``weight``."""
        return Moments(self.names, self.products + weight * other.products)

    def means(self, names: Sequence[str]) -> np.ndarray:
        """Return the means of the given variables."""
        return self.products[0, self._positions(names)] / self.n

    def covariances(self, names: Sequence[str]) -> np.ndarray:
        """Return the population covariance matrix of the given variables."""
        indices = self._positions(names)
        means = self.means(names)
        return self.products[np.ix_(indices, indices)] / self.n - np.outer(means, means)

    def _positions(self, names: Sequence[str]) -> list[int]:
        return [1 + self.names.index(name) for name in names]


def compute_moments(df: DataFrame, variables: Mapping[str, str]) -> Moments:
    """Compute the moments of named, non-null SQL expressions.

    The sums are not centred, so values should be of moderate magnitude (e.g. log-scaled). Grouping
    by matrix row keeps the aggregate narrow enough for Spark code generation.
    """
    dim = len(variables) + 1
    vector_expr = (
        "array(1D, " + ", ".join(f"double({expr})" for expr in variables.values()) + ")"
    )
    matrix_row_expr = (
        "array(" + ", ".join(f"sum(factor * vector[{j}])" for j in range(dim)) + ")"
    )
    product_sums = (
        df.selectExpr(f"{vector_expr} AS vector")
        .selectExpr("vector", "posexplode(vector) AS (position, factor)")
        .groupBy("position")
        .agg(*named_columns(products=matrix_row_expr))
    )
    products = np.zeros((dim, dim))
    for row in collect_summary(product_sums):
        products[row["position"]] = row["products"]
    return Moments(tuple(variables), products)


def weighted_sum(
    terms: Sequence[str], weights: Sequence[float], constant: float = 0.0
) -> str:
    """Build the SQL expression ``constant + weight * term + ...``."""
    products = (
        f"{literal(float(weight))} * ({term})" for term, weight in zip(terms, weights)
    )
    return "(" + " + ".join([literal(float(constant)), *products]) + ")"
