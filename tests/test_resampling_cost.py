import numpy as np

from meterwise.operators import series
from tests.support import executed_plans, spark_to_pandas


def test_fine_grained_resampling_avoids_per_meter_window(spark, monkeypatch):
    monkeypatch.setattr(series, "TASK_ROWS", 500, raising=False)
    readings = spark.range(3000).selectExpr(
        "IF(id < 2000, 1, NULL) AS meter_id",
        "timestamp_seconds(id * 700) AS ts",
        "sin(id) AS flow",
    )
    with executed_plans(spark) as plans:
        means = spark_to_pandas(
            series.resample(readings, ["15min", "7h"], column="flow"), "bucket"
        ).fillna(0)
    assert not [op for plan in plans for op in plan if op.startswith("Window")]
    for (meter, freq), actual in means.groupby(["meter_id", "freq"]):
        meter_readings = (
            spark_to_pandas(readings).fillna(0).query(f"meter_id == {meter}")
        )
        expected = meter_readings.set_index("ts").flow.resample(freq).mean().dropna()
        assert list(actual.bucket) == list(expected.index)
        np.testing.assert_allclose(actual.mean_flow, expected)
    assert means.n_readings.sum() == 2 * 3000
