"""Closed-form ridge regression of log income, computed from a single aggregation.

MLlib scales its penalty by the row count and the label's standard deviation. Solving from moments
leaves the penalty unscaled, and one pass over the data is enough to fit any subset of the inputs.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from samplekit.models.inputs import LOG_INCOME
from samplekit.operators.moments import Moments, compute_moments, weighted_sum

_TARGET = "log_income"


@dataclass(frozen=True)
class LinearFit:
    """An intercept and one coefficient per input. A fit on no rows has neither and predicts null."""

    inputs: Mapping[str, str]
    intercept: float | None
    slopes: Mapping[str, float]

    @property
    def prediction(self) -> str:
        """The predicted log income as a SQL expression over the feature columns."""
        if self.intercept is None:
            return "double(NULL)"
        terms = [self.inputs[name] for name in self.slopes]
        return weighted_sum(terms, list(self.slopes.values()), self.intercept)


def income_moments(
    df: DataFrame, inputs: Mapping[str, str], target: str = LOG_INCOME
) -> Moments:
    """Compute the sufficient statistics for :func:`fit_ridge`."""
    return compute_moments(df, {**inputs, _TARGET: target})


def fit_ridge(
    moments: Moments, inputs: Mapping[str, str], penalty: float = 1.0
) -> LinearFit:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared coefficients."""
    if not moments.n:
        return LinearFit(inputs, None, {})
    names = [*inputs, _TARGET]
    scatter = moments.n * moments.covariances(names)
    means = moments.means(names)
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(len(inputs)), scatter[:-1, -1]
    )
    intercept = float(means[-1] - means[:-1] @ slopes)
    return LinearFit(inputs, intercept, dict(zip(inputs, slopes.tolist())))


def rmse(prediction: str, condition: str = "true") -> str:
    """Return a SQL aggregate for the root mean squared error of a log income prediction."""
    return f"sqrt(avg(pow({LOG_INCOME} - {prediction}, 2)) FILTER (WHERE {condition}))"
