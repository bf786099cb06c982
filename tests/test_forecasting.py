from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from meterwise.plans import forecasts
from meterwise.plans.time_series_sql import CHRONOLOGICAL_SPLIT
from meterwise.sources.outputs import get_latest_run
from tests import brute_force
from tests.support import (
    day,
    spark_to_pandas,
    make_raw_reading,
    sql_to_pandas,
    write_tables,
)

WEEKLY_SEASONALITY = np.array([3, 1, 0, -1, -2, -2, 1])
COEFFICIENTS = ["ar1", "ar2", "ma1", "ma2"]


def fitted_meters(result: pd.DataFrame, data_dir):
    """Yield training values and validated forecast rows for each meter with enough data to fit."""
    daily_means = sql_to_pandas(CHRONOLOGICAL_SPLIT, data_dir, "day").query(
        "n_points >= 18"
    )
    assert set(result.meter_id) == set(daily_means.meter_id)
    for meter_id, series in daily_means.groupby("meter_id"):
        rows = result[result.meter_id == meter_id]
        test = series[series.split == "test"]
        assert list(rows.step) == list(range(1, len(test) + 1))
        assert list(rows.day) == list(test.day)
        np.testing.assert_allclose(rows.actual, test.mean_power)
        yield series.mean_power[series.split == "train"].to_numpy(), rows


def test_arima_maximises_likelihood_and_matches_reference_forecast(spark, any_dir):
    result = spark_to_pandas(forecasts.arima_forecast(spark, any_dir), "step")
    for train, rows in fitted_meters(result, any_dir):
        differenced, coefficients = np.diff(train), rows[COEFFICIENTS].to_numpy()[0]
        assert brute_force.largest_root(coefficients) < 1
        expected = brute_force.arma_forecast(differenced, coefficients, len(rows))
        np.testing.assert_allclose(
            rows.forecast, train[-1] + expected.cumsum(), atol=1e-6
        )
        if np.ptp(train) > 1e-9:
            perturbations = np.random.default_rng(0).normal(size=(20, 4)) * 1e-3
            candidates = [
                np.zeros(4),
                *(
                    c
                    for c in coefficients + perturbations
                    if brute_force.largest_root(c) < 1
                ),
            ]
            min_deviance = min(
                brute_force.arma_deviance(differenced, candidate)
                for candidate in candidates
            )
            assert (
                brute_force.arma_deviance(differenced, coefficients)
                <= min_deviance + 1e-4
            )


def test_holt_winters_minimises_one_step_sse(spark, any_dir):
    result = spark_to_pandas(forecasts.holt_winters_forecast(spark, any_dir), "step")
    for train, rows in fitted_meters(result, any_dir):
        smoothing_params = rows[["alpha", "beta", "gamma"]].to_numpy()[0]
        assert ((smoothing_params >= 0) & (smoothing_params <= 1)).all()
        sse, expected = brute_force.holt_winters(train, *smoothing_params, len(rows))
        np.testing.assert_allclose(rows.train_sse, sse, rtol=1e-7, atol=1e-12)
        np.testing.assert_allclose(rows.forecast, expected, atol=1e-6)
        perturbed_params = np.clip(
            smoothing_params + 1e-3 * np.vstack([np.eye(3), -np.eye(3)]), 0, 1
        )
        for candidate in (np.zeros(3), *perturbed_params):
            assert (
                sse
                <= brute_force.holt_winters(train, *candidate, 0)[0] * (1 + 1e-6)
                + 1e-12
            )


def test_backtest_model_selection_and_forecast_match_individual_models(
    spark, any_dir, tmp_path
):
    backtest = spark_to_pandas(
        forecasts.forecast_backtest(spark, any_dir, str(tmp_path)), "meter_id", "day"
    )
    expected = sql_to_pandas(CHRONOLOGICAL_SPLIT, any_dir, "meter_id", "day")
    key_cols = ["meter_id", "day", "seq", "split"]
    pd.testing.assert_frame_equal(backtest[key_cols], expected[key_cols])
    assert list(backtest.status == "ok") == list(expected.n_points >= 18)

    best_models = spark_to_pandas(
        forecasts.forecast_winner(spark, any_dir), "meter_id"
    ).set_index("meter_id")
    stored_errors = spark_to_pandas(
        get_latest_run(spark, str(tmp_path)).read("forecast_errors"), "meter_id"
    )
    fitted = best_models[best_models.status == "ok"]
    assert (
        best_models.drop(fitted.index)
        .filter(regex="rmse|mae|winner")
        .isna()
        .all(axis=None)
    )
    jobs = {
        "arima": forecasts.arima_forecast,
        "holt_winters": forecasts.holt_winters_forecast,
    }
    for model, job in jobs.items():
        model_result = spark_to_pandas(job(spark, any_dir), "meter_id", "day")
        assert list(backtest[model].notna()) == list(
            (backtest.split == "test") & (backtest.status == "ok")
        )
        np.testing.assert_allclose(backtest[model].dropna(), model_result.forecast)
        abs_errors = (model_result.forecast - model_result.actual).abs()
        np.testing.assert_allclose(
            fitted[f"{model}_mae"], abs_errors.groupby(model_result.meter_id).mean()
        )
        mse = (abs_errors**2).groupby(model_result.meter_id).mean()
        np.testing.assert_allclose(fitted[f"{model}_rmse"] ** 2, mse)
        np.testing.assert_allclose(
            stored_errors.rmse[stored_errors.model == model], fitted[f"{model}_rmse"]
        )
    assert list(fitted.winner == "arima") == list(
        fitted.arima_rmse < fitted.holt_winters_rmse
    )

    future = spark_to_pandas(
        forecasts.forecast_ahead(spark, any_dir), "meter_id", "step"
    )
    last_observed = expected.groupby("meter_id").last().loc[future.meter_id]
    assert list(future.model) == list(fitted.winner.repeat(7))
    assert list(future.n_points) == list(last_observed.n_points)
    assert [
        (target - origin).days for target, origin in zip(future.day, last_observed.day)
    ] == list(future.step)
    assert np.isfinite(future.forecast).all()


def test_backtest_supports_custom_measure_at_hourly_frequency(spark, tmp_path):
    rows = [
        make_raw_reading(
            hour, 1, day(0) + timedelta(hours=hour), voltage=str(230 + hour % 24 // 3)
        )
        for hour in range(96)
    ]
    edge_case_rows = [
        make_raw_reading(100, 1, day(1), voltage="?"),
        make_raw_reading(101, 2, day(1)),
    ]
    data_dir = write_tables(tmp_path, meter_readings=rows + edge_case_rows)
    options = {"column": "voltage", "freq": "h", "period": 24, "test_share": 0.25}
    result = spark_to_pandas(
        forecasts.overall_backtest(spark, data_dir, keys=["meter_id"], **options), "seq"
    )
    holdout = result.dropna()
    assert list(holdout.seq) == list(range(73, 97))
    np.testing.assert_allclose(holdout.holt_winters, holdout.actual)
    assert list(result.status[result.meter_id == 2]) == ["too_short"]
