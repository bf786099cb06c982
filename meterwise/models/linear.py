"""Ordinary least squares, non-negative least squares, ridge and lasso regression.

Column sums and cross-products are sufficient statistics for these models. A single Spark
aggregation computes them per fold, which gives the exact fit and validation error for any number of
penalties and model variants without another pass over the data.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.models.base import (
    ColumnEstimator,
    ColumnModel,
    CrossValidationData,
    param,
)
from meterwise.operators.moments import cross_products, estimate_column_centers

# On a matrix with unit diagonal, anything smaller than this is rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    coefficients: np.ndarray


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics of the features and label (last column), relative to ``origin``."""

    origin: np.ndarray
    n: int
    sums: np.ndarray
    products: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.origin,
            self.n + other.n,
            self.sums + other.sums,
            self.products + other.products,
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
        )

    @cached_property
    def mean(self) -> np.ndarray:
        return self.origin + np.clip(self.sums / self.n, self.least, self.greatest)

    @cached_property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix. Entries for constant columns are exactly 0."""
        is_nonconstant = self.least < self.greatest
        scatter = self.products - np.outer(self.sums, self.sums) / self.n
        return scatter / self.n * np.outer(is_nonconstant, is_nonconstant)

    def mse(self, fit: LinearFit) -> float:
        """Return the mean squared error of ``fit`` on the rows these moments summarise."""
        weights = np.append(fit.coefficients, -1.0)
        bias = fit.intercept + weights @ self.mean
        return float(max(weights @ self.covariance @ weights, 0.0) + bias**2)


def compute_group_moments(
    df: DataFrame, features: Sequence[str], label: str, group_col: Column
) -> dict[object, Moments]:
    """Compute and collect the moments per group. Intended for a few groups, such as folds."""
    columns = [*features, label]
    origin = estimate_column_centers(df, columns)
    return {
        key: Moments(np.array(origin), n, *map(np.array, arrays))
        for key, n, *arrays in cross_products(df, columns, origin, group_col).collect()
    }


def compute_moments(
    df: DataFrame, features: Sequence[str], label: str = "label"
) -> Moments | None:
    """Return the moments of the whole DataFrame, or ``None`` if it is empty."""
    return compute_group_moments(df, features, label, F.lit("all")).get("all")


def compute_fold_moments(data: CrossValidationData) -> list[tuple[Moments, Moments]]:
    """Return (training, validation) moments per fold, or an empty list if any fold is empty."""
    moments_by_fold = compute_group_moments(
        data.rows, data.features, data.label, F.col("fold")
    )
    if len(moments_by_fold) < data.n_folds:
        return []
    moments = [moments_by_fold[fold] for fold in sorted(moments_by_fold)]
    return [
        (reduce(operator.add, moments[:i] + moments[i + 1 :]), held_out)
        for i, held_out in enumerate(moments)
    ]


class LinearModel(ColumnModel):
    """Predicts ``intercept`` plus the dot product of ``coefficients`` and ``inputCols``."""

    intercept = param("intercept", "the prediction where all features are 0")
    coefficients = param("coefficients", "one weight per input column")

    def linear_term(self) -> Column:
        terms = zip(self.getInputCols(), self.getOrDefault("coefficients"))
        intercept_col = F.lit(self.getOrDefault("intercept"))
        return sum((F.col(name) * weight for name, weight in terms), intercept_col)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.linear_term())


class MomentRegressor(ColumnEstimator):
    """Base class for linear regressors fitted from :class:`Moments`."""

    fitIntercept = param("fitIntercept", "whether the intercept is free rather than 0")

    def solve(self, moments: Moments) -> LinearFit:
        center = moments.mean * self.getOrDefault("fitIntercept")
        offset = moments.mean - center
        second_moments = moments.covariance + np.outer(offset, offset)
        coefficients = (
            self._coefficients(
                second_moments[:-1, :-1], second_moments[:-1, -1], moments.n
            )
            + 0.0
        )
        return LinearFit(
            float(center[-1] - center[:-1] @ coefficients) + 0.0, coefficients
        )

    def _coefficients(
        self, gram: np.ndarray, target: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Minimise ``w @ gram @ w / 2 - target @ w`` under the model's penalty or bounds."""
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> LinearModel:
        moments = compute_moments(dataset, self.getInputCols(), self.getLabelCol())
        if moments is None:
            raise ValueError("cannot fit a regression without rows")
        fit = self.solve(moments)
        return LinearModel(
            inputCols=self.getInputCols(),
            intercept=fit.intercept,
            coefficients=fit.coefficients.tolist(),
        )


class LeastSquares(MomentRegressor):
    """Minimises the squared error, choosing the minimum-norm solution if there are several."""

    nonnegative = param("nonnegative", "whether the coefficients must be at least 0")
    defaults = {"fitIntercept": True, "nonnegative": False}

    def _coefficients(
        self, gram: np.ndarray, target: np.ndarray, n_rows: int
    ) -> np.ndarray:
        solver = _solve_nnls if self.getOrDefault("nonnegative") else _solve_min_norm
        return solver(gram, target)


class Ridge(MomentRegressor):
    """Minimises the sum of squared errors plus ``alpha`` times the squared L2 coefficient norm."""

    alpha = param("alpha", "the weight of the penalty")
    defaults = {"fitIntercept": True, "alpha": 1.0}

    def _coefficients(
        self, gram: np.ndarray, target: np.ndarray, n_rows: int
    ) -> np.ndarray:
        return _solve_min_norm(
            gram + np.eye(len(gram)) * self.getOrDefault("alpha") / n_rows, target
        )


class Lasso(MomentRegressor):
    """Minimises half the mean squared error plus ``alpha`` times the L1 coefficient norm."""

    alpha = param("alpha", "the weight of the penalty")
    defaults = {"fitIntercept": True, "alpha": 1.0}

    def _coefficients(
        self, gram: np.ndarray, target: np.ndarray, n_rows: int
    ) -> np.ndarray:
        # Splitting each coefficient into positive and negative parts makes the L1 penalty linear.
        pos_neg_parts = _solve_nnls(
            np.block([[gram, -gram], [-gram, gram]]),
            np.append(target, -target) - self.getOrDefault("alpha"),
        )
        return np.subtract(*np.split(pos_neg_parts, 2))


class MomentCrossValidator:
    """Computes exact cross-validation errors for linear regressors in one pass over the data."""

    def __init__(self, data: CrossValidationData, param_grid: Mapping[str, Sequence]):
        self._folds = compute_fold_moments(data)

    def fold_errors(self, candidates: Sequence[MomentRegressor]) -> list[list[float]]:
        return [
            [held_out.mse(candidate.solve(train)) for train, held_out in self._folds]
            for candidate in candidates
        ]


def _scale_to_unit_diagonal(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    return gram / np.outer(scale, scale), scale


def _solve_min_norm(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of ``gram @ w = target``, with a scale-invariant rank test."""
    scaled_gram, scale = _scale_to_unit_diagonal(gram)
    eigvals, eigvecs = np.linalg.eigh(scaled_gram)
    is_nonzero = eigvals > _EPSILON
    solution = (
        eigvecs[:, is_nonzero]
        @ (target / scale @ eigvecs[:, is_nonzero] / eigvals[is_nonzero])
        / scale
    )
    null_basis, _ = np.linalg.qr(eigvecs[:, ~is_nonzero] / scale[:, None])
    is_uncorrelated = (target == 0) & (np.count_nonzero(gram, axis=0) <= 1)
    return np.where(
        is_uncorrelated, 0.0, solution - null_basis @ (solution @ null_basis)
    )


def _solve_nnls(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS by the Lawson-Hanson (1974) active-set method. Bound coefficients are exactly 0."""
    scaled_gram, scale = _scale_to_unit_diagonal(gram)
    scaled_gram = scaled_gram + np.eye(len(scaled_gram)) * _EPSILON / 100
    target = target / scale
    weights = np.zeros(len(target))
    for _ in range(30 * len(target)):
        neg_gradient = np.where(weights > 0, 0.0, target - scaled_gram @ weights)
        if neg_gradient.max() <= _EPSILON * np.abs(target).max():
            return weights / scale
        is_free = weights > 0
        is_free[neg_gradient.argmax()] = True
        while True:
            trial_weights = np.zeros(len(target))
            trial_weights[is_free] = np.linalg.solve(
                scaled_gram[np.ix_(is_free, is_free)], target[is_free]
            )
            infeasible = np.flatnonzero(trial_weights < 0)
            if not len(infeasible):
                break
            step_sizes = weights[infeasible] / (
                weights[infeasible] - trial_weights[infeasible]
            )
            weights = weights + step_sizes.min() * (trial_weights - weights)
            is_free[infeasible[step_sizes.argmin()]] = False
        weights = trial_weights
    raise ArithmeticError("the constrained least-squares fit did not converge")
