import numpy as np
import pandas as pd
import pytest
from meterwise.plans import regression
from tests import brute_force
from tests.brute_force import Labelled
from tests.support import spark_to_pandas

FEATURES = ["x", "y", "z"]


def to_dataframe(spark, points):
    return spark.createDataFrame(
        pd.DataFrame(points, columns=FEATURES).reset_index().assign(label=1)
    )


def test_knn_predictions_match_brute_force(spark, any_dir):
    data = Labelled(any_dir)
    result = data.align(
        spark_to_pandas(regression.knn_regression(spark, any_dir)), data.test
    )
    expected = brute_force.neighbors(
        data.x[data.train], data.ids[data.train], data.x[data.test], 5
    )
    for row, (neighbor_indices, sq_distances) in zip(
        result.itertuples(), expected, strict=True
    ):
        labels = data.y[neighbor_indices]
        assert list(row.neighbor_ids) == list(data.ids[neighbor_indices])
        assert row.prediction_uniform == pytest.approx(labels.mean())
        assert row.prediction_weighted == pytest.approx(
            brute_force.distance_weighted_label(labels, sq_distances)
        )


def test_approx_knn_has_high_recall(spark, any_dir):
    data = Labelled(any_dir)
    result = data.align(
        spark_to_pandas(regression.knn_regression_approx(spark, any_dir)), data.test
    )
    queries = data.x[data.test]
    train_index = pd.Index(data.ids[data.train])
    hits = []
    expected = brute_force.neighbors(
        data.x[data.train], data.ids[data.train], queries, 5
    )
    for row, query, (_, sq_distances) in zip(
        result.itertuples(), queries, expected, strict=True
    ):
        neighbor_indices = [
            train_index.get_loc(reading_id) for reading_id in row.neighbor_ids
        ]
        ranking = list(
            zip(
                ((data.x[neighbor_indices] - query) ** 2).sum(axis=1).round(6),
                row.neighbor_ids,
            )
        )
        assert ranking == sorted(set(ranking)) and len(ranking) == 5
        assert row.prediction == pytest.approx(data.y[neighbor_indices].mean())
        hits += [sq_distance <= sq_distances[-1] for sq_distance, _ in ranking]
    assert np.mean(hits) >= 0.95
