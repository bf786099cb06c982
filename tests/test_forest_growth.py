import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterwise.models import forest_growth
from meterwise.models.forest_growth import ForestConfig, grow_forest
from tests.task_figures import make_synthetic_rows

FEATURES = ["a", "b", "c"]


@pytest.mark.parametrize("copies", [1, 8, 200])
def test_bootstrap_matches_input_size_and_samples_rows_independently(spark, copies):
    df = spark.range(2000).select(
        "id", F.lit(0).alias("a"), F.expr(f"id div {copies} AS label")
    )
    roots = grow_forest(df, ["a"], "label", ForestConfig(400, 1, 1, seed=1))
    assert roots.n_rows.mean() == pytest.approx(2000, rel=0.005)
    assert roots.n_rows.var() == pytest.approx(2000, rel=0.3)


def test_multi_block_forest_is_independent_of_partitioning_and_pass_count(
    spark, monkeypatch
):
    monkeypatch.setattr(forest_growth, "BLOCK_CELLS", 100)
    monkeypatch.setattr(forest_growth, "_FIRST_TASKS", 3)
    df = make_synthetic_rows(spark, 900).withColumn("label", F.sin("id") + F.col("a"))
    forest = grow_forest(df, FEATURES, "label", ForestConfig(4, 3, 2, seed=1))
    monkeypatch.setattr(forest_growth, "PASS_SLOTS", 250)
    refitted_forest = grow_forest(
        df.repartition(5), FEATURES, "label", ForestConfig(4, 3, 2, seed=1)
    )
    pd.testing.assert_frame_equal(forest, refitted_forest, check_exact=True)
    leaf_rows_per_tree = forest.query("left == right").groupby("tree").n_rows.sum()
    np.testing.assert_array_equal(leaf_rows_per_tree, forest.query("level == 0").n_rows)
