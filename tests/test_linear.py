from functools import partial

import numpy as np
import pandas as pd
import pytest
from meterwise.models.linear import Lasso, LeastSquares, Ridge
from meterwise.operators.features import ENERGY_PROFILE
from meterwise.plans import regression
from meterwise.sources.outputs import get_latest_run
from tests import brute_force
from tests.brute_force import Labelled, mse, add_intercept_column
from tests.support import day, spark_to_pandas, make_raw_reading, write_tables

REFERENCE_FITS = {
    regression.linear_regression: partial(brute_force.ridge, alpha=0),
    regression.ridge_regression: partial(brute_force.ridge, alpha=1),
    regression.lasso_regression: partial(brute_force.lasso, alpha=1),
    regression.nonnegative_regression: partial(
        brute_force.lasso, alpha=0, nonnegative=True
    ),
}


@pytest.fixture(scope="module")
def plane() -> pd.DataFrame:
    x1, x2 = np.random.default_rng(1).normal(size=(2, 200))
    columns = {"x1": x1, "x2": x2, "flat": 0.1, "double_x1": 2 * x1, "far_x1": x1 + 1e7}
    return pd.DataFrame(
        columns | {"label": 4 + 3 * x1 - x2, "fold": np.arange(200) % 5}
    )


def fit_coefficients(spark, train_pdf, estimator):
    model = estimator.fit(spark.createDataFrame(train_pdf))
    return [model.getOrDefault("intercept"), *model.getOrDefault("coefficients")]


@pytest.mark.parametrize("job", REFERENCE_FITS, ids=lambda job: job.__name__)
def test_coefficients_match_reference_fit(spark, any_dir, job):
    data = Labelled(any_dir)
    result = spark_to_pandas(job(spark, any_dir))
    assert len(result) == 18
    for fit_intercept, terms in result.groupby("fit_intercept"):
        expected = REFERENCE_FITS[job](data.x, data.y, fit_intercept=fit_intercept)
        actual = terms.set_index("term").loc[
            ["intercept", *ENERGY_PROFILE.features], "coefficient"
        ]
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-10)
        assert (actual[expected == 0] == 0).all()
        np.testing.assert_allclose(
            terms["train_mse"], mse(add_intercept_column(data.x) @ expected, data.y)
        )


def test_least_squares_returns_minimum_norm_solution(spark, plane):
    coefs = fit_coefficients(
        spark, plane, LeastSquares(inputCols=["x1", "double_x1", "x2", "flat"])
    )
    assert coefs == pytest.approx([4, 0.6, 1.2, -1, 0])
    assert coefs[-1] == 0


def test_large_feature_offset_preserves_precision(spark, plane):
    coefs = fit_coefficients(spark, plane, LeastSquares(inputCols=["far_x1", "x2"]))
    assert coefs[1:] == pytest.approx([3, -1], abs=1e-7)


def test_nonnegative_fit_matches_constrained_optimum(spark, plane):
    coefs = fit_coefficients(
        spark, plane, LeastSquares(inputCols=["x1", "x2"], nonnegative=True)
    )
    assert coefs == pytest.approx([*np.polyfit(plane.x1, plane.label, 1)[::-1], 0])


def test_lasso_selects_collinear_feature_with_lower_penalty(spark, plane):
    columns = ["x1", "double_x1", "x2"]
    coefs = fit_coefficients(spark, plane, Lasso(inputCols=columns, alpha=0.01))
    expected = brute_force.lasso(
        plane[columns].to_numpy(), plane.label.to_numpy(), 0.01
    )
    assert coefs == pytest.approx(expected)
    assert coefs[1] == 0


def test_fit_raises_on_empty_input(spark, plane):
    with pytest.raises(ValueError, match="without rows"):
        Ridge(inputCols=["x1"]).fit(spark.createDataFrame(plane).limit(0))


def test_lasso_path_and_feature_selection_match_reference_cv(spark, any_dir, tmp_path):
    data = Labelled(any_dir)
    alphas, errors = brute_force.lasso_path(data.x, data.y)
    path = spark_to_pandas(regression.lasso_cv(spark, any_dir), "step")
    np.testing.assert_allclose(path["alpha"], alphas, rtol=1e-10)
    np.testing.assert_allclose(path["cv_mse"], errors, rtol=1e-10)
    assert list(path.step[path.chosen]) == [np.argmin(errors)]

    weights = brute_force.lasso(data.x, data.y, alphas[np.argmin(errors)])[1:]
    selection = spark_to_pandas(
        regression.select_features(spark, any_dir, str(tmp_path)), "feature_no"
    )
    np.testing.assert_allclose(selection["coefficient"], weights, rtol=1e-8)
    assert list(selection["selected"]) == list(np.abs(weights) >= 1e-5)
    stored_df = get_latest_run(spark, str(tmp_path)).read("selected_rows")
    assert set(stored_df.columns) & set(ENERGY_PROFILE.features) == set(
        selection.feature[selection.selected]
    )
    assert stored_df.count() == data.n


def test_lasso_path_is_empty_with_fewer_rows_than_folds(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, meter_readings=[make_raw_reading(n, 1, day(n), n) for n in range(4)]
    )
    assert regression.lasso_cv(spark, data_dir).isEmpty()


def test_feature_selection_and_ridge_fit_on_training_rows_only(spark, any_dir):
    data = Labelled(any_dir)
    x, y = data.x[data.train], data.y[data.train]
    alphas, errors = brute_force.lasso_path(x, y)
    selected = np.abs(brute_force.lasso(x, y, alphas[np.argmin(errors)])[1:]) >= 1e-5
    expected = add_intercept_column(data.x[data.test][:, selected]) @ brute_force.ridge(
        x[:, selected], y, 1
    )
    result = data.align(
        spark_to_pandas(regression.predict_regression(spark, any_dir)), data.test
    )
    np.testing.assert_allclose(result["prediction"], expected, atol=1e-9)
    assert set(result["n_features"]) == {selected.sum()}
