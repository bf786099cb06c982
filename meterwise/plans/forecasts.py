"""Jobs that backtest and forecast every meter's daily mean power."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterwise.columns import POWER
from meterwise.models.forecasters import Arima, HoltWinters
from meterwise.operators import series
from meterwise.operators.forecasting import Backtest
from meterwise.operators.splits import TEST_FRACTION
from meterwise.plans import inputs
from meterwise.sources.outputs import publish
from meterwise.sources.storage import broadcast_if_small
from meterwise.sources.tables import read_table


def arima_forecast(
    spark: SparkSession, data_dir: str, order: tuple[int, int, int] = (2, 1, 2)
) -> DataFrame:
    """Return ARIMA forecasts for each meter's holdout period, with the fitted coefficients."""
    model = Arima(*order)
    return Backtest.run(inputs.read_daily_series(spark, data_dir), [model]).forecasts(
        model
    )


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, period: int = 7
) -> DataFrame:
    """Return Holt-Winters holdout forecasts per meter, with the fitted smoothing parameters."""
    model = HoltWinters(period)
    return Backtest.run(inputs.read_daily_series(spark, data_dir), [model]).forecasts(
        model
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each meter's daily series with both models' forecasts for the holdout period.

    Writes the result as ``backtest``, and RMSE and MAE per meter and model as ``forecast_errors``.
    """
    return _publish_backtest(
        spark, output_dir, Backtest.run(inputs.read_daily_series(spark, data_dir))
    )


def overall_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = POWER,
    freq: str = "D",
    keys: Sequence[str] = ("respondent",),
    order: tuple[int, int, int] = (2, 1, 2),
    period: int = 7,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Backtest like :func:`forecast_backtest`, averaging readings per grid region by default.

    Any measure can be forecast at any ``freq``, with a season of ``period`` buckets. ``keys`` may
    be any columns of the ``meters`` table; unmatched meters are grouped under a null key.
    """
    if not keys:
        raise ValueError(
            "keys must name what tells the series apart, such as ['meter_id']"
        )
    readings = inputs.clean(spark, data_dir)
    if lookup_columns := [key for key in keys if key not in readings.columns]:
        meters = read_table(spark, data_dir, "meters").select(
            "meter_id", *lookup_columns
        )
        readings = readings.join(broadcast_if_small(meters), "meter_id", "left")
    resampled = series.resample(readings, [freq], keys, column)
    models = [Arima(*order), HoltWinters(period)]
    value_col = series.mean_column_name(column)
    backtest = Backtest.run(resampled, models, test_share, keys, "bucket", value_col)
    return _publish_backtest(spark, output_dir, backtest)


def forecast_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' holdout errors per meter, and the model with the lower RMSE."""
    return Backtest.run(inputs.read_daily_series(spark, data_dir)).winners()


def forecast_ahead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 7
) -> DataFrame:
    """Forecast the next ``horizon`` days for each meter using its best backtested model.

    Writes ``forecasts``, which also includes the refitted parameters and the final state.
    """
    forecasts = Backtest.run(inputs.read_daily_series(spark, data_dir)).ahead(horizon)
    with publish(spark, output_dir) as run:
        return run.write("forecasts", forecasts).drop("parameters", "final_state")


def _publish_backtest(
    spark: SparkSession, output_dir: str | None, backtest: Backtest
) -> DataFrame:
    with publish(spark, output_dir) as run:
        tables = run.write_all(
            backtest=backtest.days(), forecast_errors=backtest.errors()
        )
    return tables["backtest"]
