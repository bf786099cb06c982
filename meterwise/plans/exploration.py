"""Exploratory analysis jobs that build overview and chart tables from the readings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.columns import MEASURES, METER_KEY, numeric_columns
from meterwise.operators import moments
from meterwise.operators.distributions import (
    STATISTICS,
    Distributions,
    summarize,
    summarize_approx,
    summarize_groups,
    value_counts,
)
from meterwise.operators.enrichment import FeedRequest
from meterwise.plans import inputs
from meterwise.plans.time_series import build_consumption_trace
from meterwise.sources.outputs import publish
from meterwise.sources.storage import checkpoint_to_parquet

PREVIEW_ROW_RANGE = range(5, 51)
_READING_COLUMNS = ("reading_id", "meter_id", "ts")


def readings_preview(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Return the first ``n_rows`` readings with a valid timestamp, in arrival order."""
    if n_rows not in PREVIEW_ROW_RANGE:
        raise ValueError(
            f"a preview has {PREVIEW_ROW_RANGE[0]} to {PREVIEW_ROW_RANGE[-1]} rows"
        )
    # Collect the IDs first to avoid reading and parsing the measures of all other rows.
    readings = inputs.dated_with_calendar(spark, data_dir)
    id_rows = readings.select("reading_id").orderBy("reading_id").take(n_rows)
    preview = readings.filter(
        F.col("reading_id").isin([row.reading_id for row in id_rows])
    )
    return preview.orderBy("reading_id").limit(n_rows)


def dataset_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preview_rows: int = 10,
) -> DataFrame:
    """Compute the table shape and exact statistics for numeric columns and ``ts`` (epoch seconds).

    Writes the result as ``summary``, and the first readings in arrival order as ``preview``.
    """
    preview = readings_preview(spark, data_dir, preview_rows)
    summary = _build_overview(inputs.dated_with_calendar(spark, data_dir))
    with publish(spark, output_dir) as run:
        return run.write_all(summary=summary, preview=preview)["summary"]


def enriched_overview(
    spark: SparkSession, data_dir: str, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Summarise the demand-enriched readings, including the count of non-null demand values."""
    return _build_overview(inputs.enriched(spark, data_dir, request))


def meter_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics per meter and measure."""
    summary = summarize_groups(
        inputs.read_dated_readings(spark, data_dir), MEASURES, METER_KEY
    )
    return summary.select(*METER_KEY, F.col("variable").alias("measure"), *STATISTICS)


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each measure in a single pass, with approximate quartiles."""
    summary = summarize_approx(inputs.read_dated_readings(spark, data_dir), MEASURES)
    return summary.withColumnRenamed("variable", "measure")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return _build_distributions(inputs.dated_with_calendar(spark, data_dir)).histogram()


def kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each numeric column, to overlay on its histogram."""
    return _build_distributions(inputs.dated_with_calendar(spark, data_dir)).density()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each numeric column."""
    return _build_distributions(inputs.dated_with_calendar(spark, data_dir)).box()


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside their column's IQR fences."""
    return _select_outliers(
        _build_distributions(inputs.dated_with_calendar(spark, data_dir))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all numeric columns."""
    readings = inputs.dated_with_calendar(spark, data_dir)
    return moments.correlation_matrix(readings, numeric_columns(readings))


def enriched_correlation_matrix(
    spark: SparkSession, data_dir: str, request: FeedRequest = FeedRequest()
) -> DataFrame:
    """Compute the reading-level correlation matrix with regional demand as an extra variable."""
    readings = checkpoint_to_parquet(inputs.enriched(spark, data_dir, request))
    return moments.correlation_matrix(readings, numeric_columns(readings))


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    with_demand: bool = False,
) -> DataFrame:
    """Build all chart tables from a single input scan and return one row per chart item.

    Writes ``histogram``, ``kde``, ``box``, ``correlation``, ``outliers`` and ``trace``.
    ``with_demand`` adds the regional demand to the variables.
    """
    load_readings = inputs.enriched if with_demand else inputs.dated_with_calendar
    readings = checkpoint_to_parquet(load_readings(spark, data_dir))
    distributions = _build_distributions(readings)
    with publish(spark, output_dir) as run:
        tables = run.write_all(
            histogram=distributions.histogram(),
            kde=distributions.density(),
            box=distributions.box(),
            correlation=moments.correlation_matrix(readings, numeric_columns(readings)),
            outliers=_select_outliers(distributions),
            trace=build_consumption_trace(readings),
        )
    box_long = tables["box"].drop("n").unpivot("variable", None, "figure", "value")
    charts = (
        _to_chart_rows(
            "histogram", tables["histogram"], "variable", "bin", "bin_count"
        ),
        _to_chart_rows("kde", tables["kde"], "variable", "point", "scaled"),
        _to_chart_rows("box", box_long, "variable", "figure", "value"),
        _to_chart_rows(
            "correlation", tables["correlation"], "variable_a", "variable_b", "r"
        ),
    )
    return reduce(DataFrame.unionByName, charts)


def _build_overview(readings: DataFrame) -> DataFrame:
    with_epoch_ts = readings.withColumn("ts", F.unix_seconds("ts"))
    return (
        summarize(value_counts(with_epoch_ts, numeric_columns(with_epoch_ts)))
        .withColumn("std", F.when(F.col("variable") != "ts", F.col("std")))
        .select(
            "variable",
            "n_rows",
            F.lit(len(readings.columns)).alias("n_columns"),
            *STATISTICS,
        )
    )


def _build_distributions(readings: DataFrame) -> Distributions:
    return Distributions(readings, numeric_columns(readings))


def _select_outliers(distributions: Distributions) -> DataFrame:
    outliers = distributions.outliers(_READING_COLUMNS)
    return outliers.select("reading_id", "variable", "meter_id", "ts", "value", "side")


def _to_chart_rows(
    chart: str, df: DataFrame, variable_col: str, item_col: str, value_col: str
) -> DataFrame:
    return df.select(
        F.lit(chart).alias("chart"),
        F.col(variable_col).alias("variable"),
        F.col(item_col).cast("string").alias("item"),
        F.col(value_col).cast("double").alias("value"),
    )
