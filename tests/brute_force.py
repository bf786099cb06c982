"""Unoptimised reference implementations of the models, written from their definitions."""

import numpy as np

from meterwise.operators.features import ENERGY_PROFILE
from meterwise.plans.labelling_sql import ENERGY_FEATURES
from tests.support import sql_to_pandas


class Labelled:
    """Time-ordered energy features from a data directory, with the latest 20% as the test set."""

    def __init__(self, data_dir):
        self.rows = sql_to_pandas(ENERGY_FEATURES, data_dir, "ts", "reading_id")
        self.x = self.rows[ENERGY_PROFILE.features].to_numpy(dtype=float)
        self.y = self.rows["label"].to_numpy(dtype=float)
        self.ids = self.rows["reading_id"].to_numpy()
        self.n = len(self.rows)
        self.train = np.arange(self.n) < self.n - self.n // 5
        self.test = ~self.train

    def align(self, result, rows=slice(None)):
        """Assert that ``result`` has exactly the selected rows and return it in dataset order."""
        assert sorted(result["reading_id"]) == sorted(self.ids[rows])
        return result.set_index("reading_id").loc[self.ids[rows]]


def mse(predictions, y) -> float:
    return float(np.mean((np.asarray(predictions) - y) ** 2))


def add_intercept_column(x):
    return np.column_stack([np.ones(len(x)), x])


def probability(weights, x):
    return np.exp(-np.logaddexp(0, -add_intercept_column(x) @ weights))


def logistic_objective(weights, x, y) -> float:
    z = add_intercept_column(x) @ weights
    return np.sum(np.logaddexp(0, z) - y * z) + weights[1:] @ weights[1:] / 2


def logistic(x, y):
    """Return the intercept and coefficients, fitted by damped Newton's method (step size 0.5)."""
    design = add_intercept_column(x)
    weights = np.zeros(x.shape[1] + 1)
    penalty = np.diag([0] + [1] * x.shape[1])
    for _ in range(120):
        p = probability(weights, x)
        hessian = design.T * (p * (1 - p)) @ design + penalty
        weights -= np.linalg.solve(hessian, (p - y) @ design + penalty @ weights) / 2
    return weights


def ridge(x, y, alpha, fit_intercept=True):
    """Return the intercept and coefficients; ``alpha=0`` gives minimum-norm least squares."""
    x_mean = x.mean(axis=0) * fit_intercept
    y_mean = y.mean() * fit_intercept
    design = np.vstack([x - x_mean, np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        design, np.append(y - y_mean, np.zeros(x.shape[1])), rcond=1e-10
    )[0]
    return np.append(y_mean - x_mean @ weights, weights)


def lasso(x, y, alpha, fit_intercept=True, nonnegative=False):
    """Return the intercept and coefficients, fitted by coordinate descent until convergence."""
    x_mean = x.mean(axis=0) * fit_intercept
    y_mean = y.mean() * fit_intercept
    gram = (x - x_mean).T @ (x - x_mean) / len(y)
    xy_cov = (y - y_mean) @ (x - x_mean) / len(y)
    weights = np.zeros(x.shape[1])
    while True:
        prev_weights = weights.copy()
        for j in np.flatnonzero(np.diag(gram) > 1e-20):
            rho = xy_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / gram[j, j]
            weights[j] = max(weights[j], 0) if nonnegative else weights[j]
        if np.abs(weights - prev_weights).max() < 1e-14:
            return np.append(y_mean - x_mean @ weights, weights)


def contiguous_fold_masks(n, n_folds=5):
    """Return a boolean row mask for each contiguous fold."""
    return [
        np.isin(np.arange(n), indices)
        for indices in np.array_split(np.arange(n), n_folds)
    ]


def cross_validated_mse(fit, x, y) -> float:
    """Return the mean validation MSE of a linear ``fit`` over contiguous folds."""
    errors = [
        mse(add_intercept_column(x[mask]) @ fit(x[~mask], y[~mask]), y[mask])
        for mask in contiguous_fold_masks(len(y))
    ]
    return np.mean(errors)


def lasso_path(x, y):
    alpha_max = np.abs((y - y.mean()) @ (x - x.mean(axis=0))).max() / len(y)
    alphas = alpha_max * 10 ** (-3 * np.arange(100) / 99)
    return alphas, [
        cross_validated_mse(
            lambda x_train, y_train: lasso(x_train, y_train, alpha), x, y
        )
        for alpha in alphas
    ]


def predict_greedy_tree(
    x, y, queries, depth=5, min_leaf=4, min_split=2, leaf_penalty=0.0
):
    """Fit a regression tree by exact greedy split search and return predictions for ``queries``."""
    best_gain, best_split = 1e-12, None
    for feature in range(x.shape[1] if depth and len(y) >= min_split else 0):
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        n_left = np.arange(1, len(y))
        left_sum = np.cumsum(y[order])[:-1]
        gains = (
            left_sum**2 / (n_left + leaf_penalty)
            + (y.sum() - left_sum) ** 2 / (len(y) - n_left + leaf_penalty)
            - y.sum() ** 2 / (len(y) + leaf_penalty)
        )
        gains[
            (values[1:] == values[:-1])
            | (np.minimum(n_left, len(y) - n_left) < min_leaf)
        ] = 0
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, values[gains.argmax() :][:2].mean())
    predictions = np.full(len(queries), y.sum() / (len(y) + leaf_penalty))
    if best_split:
        feature, threshold = best_split
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature], threshold)
            query_mask = compare(queries[:, feature], threshold)
            predictions[query_mask] = predict_greedy_tree(
                x[train_mask],
                y[train_mask],
                queries[query_mask],
                depth - 1,
                min_leaf,
                min_split,
                leaf_penalty,
            )
    return predictions


def neighbors(x, ids, queries, k):
    """Yield the indices and squared distances of the ``k`` nearest rows for each query."""
    for query in queries:
        sq_distances = ((x - query) ** 2).sum(axis=1).round(6)
        candidates = np.flatnonzero(
            sq_distances <= np.partition(sq_distances, min(k, len(x)) - 1)[:k].max()
        )
        nearest = candidates[np.lexsort((ids[candidates], sq_distances[candidates]))][
            :k
        ]
        yield nearest, sq_distances[nearest]


def distance_weighted_label(labels, sq_distances):
    return np.average(
        labels, weights=(sq_distances == 0) if 0 in sq_distances else sq_distances**-0.5
    )


def arma_covariances(ar, ma, n):
    """Return the ``n`` x ``n`` autocovariance matrix of an ARMA(2, 2) with unit noise variance."""
    transition = np.array([[ar[0], 1, 0], [ar[1], 0, 1], [0, 0, 0]])
    noise_cov = np.outer([1, *ma], [1, *ma]).ravel()
    state_cov = np.linalg.solve(
        np.eye(9) - np.kron(transition, transition), noise_cov
    ).reshape(3, 3)
    autocovariances = []
    for _ in range(n):
        autocovariances.append(state_cov[0, 0])
        state_cov = transition @ state_cov
    return np.array(autocovariances)[np.abs(np.subtract.outer(range(n), range(n)))]


def arma_deviance(diffs, coefficients) -> float:
    """Return -2 times the Gaussian log-likelihood, up to a constant."""
    cholesky, innovations = _whiten(diffs, coefficients, horizon=0)
    return (
        len(diffs) * np.log(innovations @ innovations)
        + 2 * np.log(np.diag(cholesky)).sum()
    )


def arma_forecast(diffs, coefficients, horizon):
    """Return the conditional mean of the next ``horizon`` values given the observed series."""
    cholesky, innovations = _whiten(diffs, coefficients, horizon)
    return cholesky[len(diffs) :, : len(diffs)] @ innovations


def _whiten(diffs, coefficients, horizon):
    n = len(diffs)
    cholesky = np.linalg.cholesky(
        arma_covariances(coefficients[:2], coefficients[2:], n + horizon)
    )
    innovations = np.zeros(n)
    for t in range(n):
        innovations[t] = (diffs[t] - cholesky[t, :t] @ innovations[:t]) / cholesky[t, t]
    return cholesky, innovations


def largest_root(coefficients) -> float:
    """Return the largest ARMA(2, 2) root modulus; below 1 means stationary and invertible."""
    ar1, ar2, ma1, ma2 = coefficients
    return np.abs([*np.roots([1, -ar1, -ar2]), *np.roots([1, ma1, ma2])]).max()


def holt_winters(values, alpha, beta, gamma, horizon, period=7):
    """Fit the initial state for the given smoothing parameters and return the SSE and forecast."""

    def smooth(initial_state, series):
        level, trend, seasonals, errors = (
            initial_state[0],
            initial_state[1],
            list(initial_state[2:]),
            [],
        )
        for value in series:
            seasonal = seasonals.pop(0)
            errors.append(value - level - trend - seasonal)
            level, prev_level = (
                alpha * (value - seasonal) + (1 - alpha) * (level + trend),
                level,
            )
            trend = beta * (level - prev_level) + (1 - beta) * trend
            seasonals.append(gamma * (value - level) + (1 - gamma) * seasonal)
        forecast = [
            level + trend * (h + 1) + seasonals[h % period] for h in range(horizon)
        ]
        return np.array(errors), forecast

    design = np.column_stack(
        [smooth(basis_vector, values * 0)[0] for basis_vector in np.eye(period + 2)]
    )
    initial_state = np.linalg.lstsq(
        design, -smooth(np.zeros(period + 2), values)[0], rcond=1e-12
    )[0]
    errors, forecast = smooth(initial_state, values)
    return errors @ errors, forecast
