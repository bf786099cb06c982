import numpy as np
import pandas as pd
import pytest
from meterwise.models.base import repartition_deterministically
from meterwise.models.trees import ForestRegressor, TreeRegressor
from meterwise.operators.features import ENERGY_PROFILE
from meterwise.plans import regression
from tests.brute_force import predict_greedy_tree, mse
from tests.support import spark_to_pandas

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def steps() -> pd.DataFrame:
    """Return a dataset with low-cardinality features, so binning is lossless."""
    rng = np.random.default_rng(3)
    a, b, c = rng.integers(0, 5, (3, 400))
    label = (a > 1) * b + np.sin(c * a) + rng.normal(size=400)
    return pd.DataFrame(
        {"id": range(400), "a": a, "b": b, "c": c, "label": label}
    ).assign(fold=lambda pdf: pdf.id % 5)


def predictions(spark, train_pdf, estimator, n_partitions=3) -> np.ndarray:
    df = spark.createDataFrame(train_pdf).repartition(n_partitions)
    return spark_to_pandas(estimator.fit(df).transform(df), "id").prediction.to_numpy()


def test_tree_predicts_leaf_means_with_mse_comparable_to_greedy_tree(
    spark, small_dir, small
):
    result = small.align(
        spark_to_pandas(regression.decision_tree_regression(spark, small_dir))
    )
    leaves = result[small.train].groupby("leaf").label
    assert list(result.split == "train") == list(small.train)
    assert len(leaves) <= 32 and leaves.size().min() >= 4
    np.testing.assert_allclose(
        result.prediction, result.leaf.map(leaves.mean()), atol=1e-12
    )
    x, y = small.x[small.train], small.y[small.train]
    assert mse(result.prediction[small.train], y) <= 1.1 * mse(
        predict_greedy_tree(x, y, x), y
    )


@pytest.mark.parametrize(
    ("job", "allowance"),
    [(regression.random_forest_regression, 1.25), (regression.boosted_regression, 1.1)],
)
def test_ensemble_holdout_mse_is_comparable_to_greedy_tree(
    spark, small_dir, small, job, allowance
):
    result = small.align(spark_to_pandas(job(spark, small_dir)), small.test)
    y = small.y[small.test]
    baseline = predict_greedy_tree(
        small.x[small.train], small.y[small.train], small.x[small.test]
    )
    assert list(result.label) == list(y)
    assert mse(result.prediction, y) <= allowance * mse(baseline, y)


@pytest.mark.parametrize(
    ("depth", "min_split", "min_leaf"), [(3, 2, 1), (6, 40, 1), (6, 2, 9)]
)
def test_tree_stopping_criteria_match_greedy_tree(
    spark, steps, depth, min_split, min_leaf
):
    tree = TreeRegressor(
        inputCols=FEATURES, maxDepth=depth, minSplitRows=min_split, minLeafRows=min_leaf
    )
    x = steps[FEATURES].to_numpy()
    y = steps.label.to_numpy()
    expected = predict_greedy_tree(x, y, x, depth, min_leaf, min_split)
    np.testing.assert_allclose(predictions(spark, steps, tree), expected)


@pytest.fixture(scope="module")
def readings(small) -> pd.DataFrame:
    """Return the sample readings with their eight real features, split into five folds."""
    return small.rows.drop(columns="ts").assign(fold=np.arange(small.n) * 5 // small.n)


def test_distributed_forest_is_independent_of_input_partitioning(spark, readings):
    pdf = readings.rename(columns={"reading_id": "id"})
    forest = ForestRegressor(
        inputCols=ENERGY_PROFILE.features, numTrees=400, maxDepth=2
    )
    for n_partitions in (2, 30):
        df = spark.createDataFrame(pdf).repartition(n_partitions)
        assert (
            repartition_deterministically(
                df, ENERGY_PROFILE.features, "label", 400
            ).rdd.getNumPartitions()
            == 8
        )
    np.testing.assert_allclose(*(predictions(spark, pdf, forest, n) for n in (2, 30)))


@pytest.mark.parametrize("kind", [ForestRegressor])
def test_seed_determines_model_regardless_of_partitioning(spark, steps, kind):
    baseline, same_seed, different_seed = (
        predictions(
            spark, steps, kind(inputCols=FEATURES, numTrees=5, seed=seed), n_partitions
        )
        for seed, n_partitions in [(1, 1), (1, 2), (2, 1)]
    )
    np.testing.assert_allclose(baseline, same_seed)
    assert not np.allclose(baseline, different_seed)


@pytest.mark.parametrize("kind", [TreeRegressor, ForestRegressor])
def test_predicts_constant_label(spark, steps, kind):
    actual = predictions(spark, steps.assign(label=2.5), kind(inputCols=FEATURES))
    np.testing.assert_allclose(actual, 2.5)
