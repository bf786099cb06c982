from meterwise.models.trees import ForestRegressor
from tests.brute_force import mse
from tests.support import spark_to_pandas
from tests.task_figures import make_synthetic_rows, stages_run


def test_forest_regressor_does_not_persist_per_row_per_tree_state(spark):
    df = make_synthetic_rows(spark, 20_000)
    with stages_run(spark) as stages:
        model = ForestRegressor(inputCols=["a", "b", "c"]).fit(df)
    assert max(stage.inputBytes() for stage in stages) < 20_000 * 50
    scored = spark_to_pandas(model.transform(df))
    assert mse(scored.prediction, scored.label) < 1e-6
    assert scored.prediction.between(0, 1).all()
