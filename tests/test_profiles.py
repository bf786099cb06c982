from math import ceil, floor, nan

import numpy as np
import pandas as pd
import pytest

from meterwise.operators import series
from meterwise.operators.distributions import (
    STATISTICS,
    Distributions,
    summarize,
    value_counts,
)
from meterwise.operators.moments import correlation_matrix
from meterwise.plans import exploration
from meterwise.plans.demand_sql import DEMAND_ENRICH
from meterwise.plans.loading_sql import DATED_READINGS
from meterwise.sources.outputs import get_latest_run
from tests.support import spark_to_pandas, sql_to_pandas

COLUMNS = ["x", "flat", "single", "absent"]


@pytest.fixture(scope="module")
def rows(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 100.0, None]
    records = [(x, 0.1, 3.0 if x == 1 else None, None) for x in values]
    return spark.createDataFrame(
        records, ", ".join(f"{name} double" for name in COLUMNS)
    )


def test_summary_handles_varying_constant_single_value_and_null_columns(rows):
    summary = {
        row.variable: row for row in summarize(value_counts(rows, COLUMNS)).collect()
    }
    stats = {name: [row[stat] for stat in STATISTICS] for name, row in summary.items()}
    assert stats == {
        "x": pytest.approx([9, 15.111111, 31.915688, 1, 3, 5, 7, 100]),
        "flat": [10, 0.1, 0, *[0.1] * 5],
        "single": [1, 3, None, *[3] * 5],
        "absent": [0, *[None] * 7],
    }


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (nan,), (3.0,)], "x double")
    summary = summarize(value_counts(df, ["x"])).first()
    assert (summary.n_rows, summary.n, summary.median, summary.max_value) == (
        3,
        2,
        2,
        3,
    )


def test_charts_handle_varying_constant_and_null_columns(rows):
    charts = Distributions(rows, COLUMNS)
    box_stats = {row.variable: row[1:] for row in charts.box().collect()}
    assert box_stats["x"] == (9, 3, 5, 7, 1, 8, 1)
    assert box_stats["absent"] == (0, None, None, None, None, None, 0)
    assert charts.outliers([]).collect() == [("x", 100, "high")]
    assert set(spark_to_pandas(charts.density()).variable) == {"x"}
    constant_bins = (
        charts.histogram().where("variable <> 'x'").orderBy("variable").collect()
    )
    assert constant_bins == [("flat", 0, -0.4, 0.6, 10), ("single", 0, 2.5, 3.5, 1)]


def test_histogram_matches_numpy_auto_bins(spark):
    values = np.random.default_rng(9).lognormal(size=3000)
    bins = spark_to_pandas(
        Distributions(spark.createDataFrame(values), ["value"]).histogram(), "bin"
    )
    counts, edges = np.histogram(values, "auto")
    assert list(bins.bin_count) == list(counts)
    np.testing.assert_allclose(bins.bin_low, edges[:-1])


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(10)
    pdf = pd.DataFrame(rng.normal(size=(60, 3)) + [0, 1e6, 0], columns=list("abc"))
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf["flat_where_a"] = np.where(pdf.a.isna(), rng.normal(size=60), 0.1)
    df = spark.createDataFrame(pdf).replace(nan, None)
    result = spark_to_pandas(correlation_matrix(df, list(pdf)))
    matrix = result.pivot(index="variable_a", columns="variable_b", values="r")
    np.testing.assert_allclose(matrix, pdf.corr(), rtol=1e-7)
    assert np.isnan(matrix.a.flat_where_a)


def test_correlations_skip_nan_and_return_all_pairs_for_empty_input(spark):
    df = spark.createDataFrame(
        [(1.0, 6), (nan, 0), (2.0, 4), (3.0, 2)], "x double, y int"
    )
    assert sorted(correlation_matrix(df, ["x", "y"]).collect()) == [
        ("x", "x", 3, 1),
        ("x", "y", 3, pytest.approx(-1)),
        ("y", "x", 3, pytest.approx(-1)),
        ("y", "y", 4, 1),
    ]
    empty_input_result = correlation_matrix(df.where("y < 0"), ["x", "y"])
    assert empty_input_result.select("n", "r").collect() == [(0, None)] * 4


def test_report_includes_regional_demand_when_requested(spark, awkward_dir):
    report = spark_to_pandas(
        exploration.exploration_report(spark, awkward_dir, with_demand=True)
    )
    bins = report.query("chart == 'histogram' and variable == 'demand'")
    assert (
        bins.value.sum()
        == sql_to_pandas(DEMAND_ENRICH, awkward_dir, "ts").demand.count()
        > 0
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, any_dir):
    readings = sql_to_pandas(DATED_READINGS, any_dir, "ts")
    summary = exploration.describe_approx(spark, any_dir).collect()
    assert len(summary) == 7
    for row in summary:
        values = np.sort(readings[row.measure].dropna())
        expected = [
            len(values),
            values.mean(),
            values.std(ddof=1),
            values[0],
            values[-1],
        ]
        assert [
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ] == pytest.approx(expected)
        for quantile, actual in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            min_rank = floor((quantile - 0.001) * row.n)
            max_rank = ceil((quantile + 0.001) * row.n)
            assert values[min_rank - 1] <= actual <= values[max_rank]


def test_overview_writes_preview_of_first_readings(spark, small_dir, tmp_path):
    exploration.dataset_overview(spark, small_dir, str(tmp_path), preview_rows=12)
    preview = spark_to_pandas(
        get_latest_run(spark, str(tmp_path)).read("preview"), "reading_id"
    )
    pd.testing.assert_frame_equal(
        preview, sql_to_pandas(DATED_READINGS, small_dir, "reading_id")[:12]
    )
    with pytest.raises(ValueError, match="5 to 50"):
        exploration.dataset_overview(spark, small_dir, preview_rows=51)


def test_resampling_one_series_matches_pandas(spark):
    rng = np.random.default_rng(11)
    times = pd.Timestamp("1969-12-03 09:00", tz="UTC") + pd.to_timedelta(
        rng.integers(0, 90 * 86400, 400), "s"
    )
    flow = pd.Series(rng.normal(size=400), times.rename("ts"), name="flow")
    freqs = ["min", "50min", "h", "7h", "D", "3D", "W", "ME"]
    readings = spark.createDataFrame(flow.reset_index())
    means = spark_to_pandas(series.resample(readings, freqs, [], "flow"), "bucket")
    for freq in freqs:
        expected = flow.resample(freq).mean().dropna()
        actual = means[means.freq == freq]
        assert list(actual.bucket) == list(expected.index.tz_localize(None))
        np.testing.assert_allclose(actual.mean_flow, expected)


@pytest.mark.parametrize("freq", ["0h", "2W", "QE", "h "])
def test_resample_rejects_unknown_frequencies(rows, freq):
    with pytest.raises(ValueError, match="unknown frequency"):
        series.resample(rows, [freq])
