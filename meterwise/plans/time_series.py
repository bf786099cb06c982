"""Jobs that order, forward-fill and resample each meter's readings.

The resampling jobs average ``column`` over readings with a numeric value in all ``measures``.
For exports that are missing some measures, pass only the available ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterwise.columns import MEASURES, METER_KEY, POWER, TIME_ORDER
from meterwise.functions.clock import date_of
from meterwise.operators import ordering, series
from meterwise.operators.splits import TEST_FRACTION
from meterwise.plans import inputs


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in each measure with the meter's last non-null value."""
    readings = inputs.read_dated_readings(spark, data_dir)
    return ordering.forward_fill(
        readings, MEASURES, counted_on=inputs.read_raw_readings(spark, data_dir)
    )


def build_consumption_trace(
    readings: DataFrame, count_source: DataFrame | None = None
) -> DataFrame:
    """Select active power from timestamped readings and add a per-meter row number."""
    numbered = ordering.with_row_number(
        readings.select(*METER_KEY, *TIME_ORDER, POWER),
        METER_KEY,
        TIME_ORDER,
        counted_on=count_source,
    )
    return numbered.select(*METER_KEY, "seq", "reading_id", "ts", POWER)


def consumption_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's active power time series without aggregation or downsampling."""
    return build_consumption_trace(
        inputs.read_dated_readings(spark, data_dir),
        inputs.read_raw_readings(spark, data_dir),
    )


def resample_daily(
    spark: SparkSession,
    data_dir: str,
    column: str = POWER,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute daily means per meter. Daily mean power is the input series for forecasting."""
    return series.daily_means(inputs.clean(spark, data_dir, measures), column=column)


def resample_calendar(
    spark: SparkSession,
    data_dir: str,
    column: str = POWER,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute weekly and monthly means per meter, labelling each bucket with its end date."""
    means = series.resample(
        inputs.clean(spark, data_dir, measures), ("W", "ME"), column=column
    )
    return means.withColumn("bucket", date_of("bucket"))


def resample_fixed_width(
    spark: SparkSession,
    data_dir: str,
    freqs: Sequence[str] = ("15min", "7h", "2D"),
    column: str = POWER,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute means per meter in fixed-width buckets of any number of minutes, hours or days."""
    return series.resample(
        inputs.clean(spark, data_dir, measures), freqs, column=column
    )


def chronological_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Split each meter's daily series into earlier training days and later test days."""
    daily_series = inputs.read_daily_series(spark, data_dir).drop("n_readings")
    return series.chronological_split(daily_series, test_share)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each meter's missing days, which misalign weekly seasonality in its forecasts."""
    return series.summarize_gaps(inputs.read_daily_series(spark, data_dir))
