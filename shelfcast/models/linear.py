"""Ridge, lasso and elastic net, solved exactly from moments that Spark aggregates in one pass.

The intercept is never penalised, and features are not rescaled.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.base import FEATURES, RegressionModel, Regressor, TrainingSet
from shelfcast.models.moments import Moments, get_subset_moments

_TOLERANCE = 1e-11
_DAMPING = 1e-10
_MAX_SWEEPS = 1000


@dataclass
class LinearModel(RegressionModel):
    """An intercept plus one coefficient per feature. Scoring runs entirely in the JVM."""

    intercept: float
    coefficients: list[float]

    def add_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, _weighted_sum(*self._parameters()))

    @classmethod
    def add_chosen_prediction(
        cls, df: DataFrame, output_col: str, models: Sequence[Self], index_col: str
    ) -> DataFrame:
        param_values = zip(*(model._parameters() for model in models))
        param_exprs = (
            f"get(array({', '.join(values)}), {index_col})" for values in param_values
        )
        return df.withColumn(output_col, _weighted_sum(*param_exprs))

    def _parameters(self) -> list[str]:
        return [f"double('{value}')" for value in (self.intercept, *self.coefficients)]


def _weighted_sum(intercept: str, *weights: str) -> Column:
    """Build an unrolled weighted sum, adding terms pairwise to keep the expression tree shallow.

    Whole-stage code generation would put all terms into one method, too long for the JVM to
    compile. Wrapping the intercept in a higher-order function disables it for this projection,
    and Spark then generates the sum as several short methods.
    """
    terms = [f"get(transform(array({intercept}), value -> value), 0)"]
    terms += [f"get({FEATURES}, {i}) * {weight}" for i, weight in enumerate(weights)]
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in batched(terms, 2)]
    return F.expr(terms[0])


class LinearRegressor(Regressor):
    """Minimises half the mean squared error + l1 * sum(|w|) + l2 / 2 * sum(w^2)."""

    @abstractmethod
    def penalties(self, num_rows: int) -> tuple[float, float]:
        """Return the L1 and L2 penalty weights for a fit on ``num_rows`` rows."""

    def fit_subsets(
        self, data: TrainingSet, subsets: Sequence[str]
    ) -> list[LinearModel]:
        return [self.solve(get_subset_moments(data, name)) for name in subsets]

    def solve(self, moments: Moments) -> LinearModel:
        """Return the model that minimises the objective for the given ``moments``."""
        if not moments.rows:
            raise ValueError("there are no rows to fit")
        if not np.isfinite(moments.products).all():
            raise ValueError("features and labels must all be finite")
        l1, l2 = self.penalties(moments.rows)
        if min(l1, l2) < 0:
            raise ValueError(f"{self!r} has a negative penalty")
        covariances = moments.covariances
        cov_xy = covariances[:-1, -1]
        hessian = covariances[:-1, :-1] + l2 * np.eye(len(cov_xy))
        if l1:
            weights = _minimise_with_l1(hessian, cov_xy, l1, covariances[-1, -1])
        elif l2:
            weights = np.linalg.solve(hessian, cov_xy)
        else:
            weights = np.linalg.lstsq(hessian, cov_xy)[0]
        intercept = moments.means[-1] - moments.means[:-1] @ weights
        return LinearModel(float(intercept), weights.tolist())


@dataclass
class Ridge(LinearRegressor):
    """Minimises the *sum* of squared errors plus ``alpha`` times the weights' squared L2 norm."""

    alpha: float = 0.5

    def penalties(self, num_rows: int) -> tuple[float, float]:
        return 0.0, self.alpha / num_rows


@dataclass
class Lasso(LinearRegressor):
    """Minimises half the *mean* squared error plus ``alpha`` times the weights' L1 norm."""

    alpha: float = 0.001

    def penalties(self, num_rows: int) -> tuple[float, float]:
        return self.alpha, 0.0


@dataclass
class ElasticNet(LinearRegressor):
    """Like ``Lasso``, with the fraction ``l1_ratio`` of ``alpha`` on L1 and the rest on L2."""

    alpha: float = 0.001
    l1_ratio: float = 0.5

    def penalties(self, num_rows: int) -> tuple[float, float]:
        return self.alpha * self.l1_ratio, self.alpha * (1 - self.l1_ratio)


def _minimise_with_l1(
    hessian: np.ndarray, cov_xy: np.ndarray, l1: float, label_variance: float
) -> np.ndarray:
    """Select the active set by coordinate descent, then solve for it exactly with Newton steps.

    Coordinate descent alone converges slowly on highly correlated features, such as a price, its
    logarithm and its deciles.
    """
    weights = np.zeros(len(cov_xy))
    diagonal = hessian.diagonal()
    tolerance = _TOLERANCE * np.sqrt(diagonal * label_variance)
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero(diagonal):
            residual_cov = cov_xy[j] - hessian[j] @ weights + diagonal[j] * weights[j]
            weights[j] = (
                np.sign(residual_cov) * max(abs(residual_cov) - l1, 0.0) / diagonal[j]
            )
        while _newton_step_drops_feature(weights, hessian, cov_xy, l1):
            continue
        neg_grad = cov_xy - hessian @ weights
        kkt_error = np.where(
            weights == 0, abs(neg_grad) - l1, abs(neg_grad - l1 * np.sign(weights))
        )
        if (kkt_error <= tolerance).all():
            return weights
    raise ArithmeticError("the penalised fit did not converge")


def _newton_step_drops_feature(
    weights: np.ndarray, hessian: np.ndarray, cov_xy: np.ndarray, l1: float
) -> bool:
    """Apply a Newton step to ``weights`` in place, holding their signs fixed.

    If a weight reaches 0, truncate the step there and return True.
    """
    active = np.flatnonzero(weights)
    current = weights[active]
    block = hessian[np.ix_(active, active)]
    neg_grad = cov_xy[active] - block @ current - l1 * np.sign(current)
    step = np.linalg.solve(block + _DAMPING * np.diag(block.diagonal()), neg_grad)
    overshoot = -step / current
    if overshoot.max(initial=0) < 1:
        weights[active] += step
        return False
    weights[active] += step / overshoot.max()
    weights[active[overshoot.argmax()]] = 0.0
    return True
