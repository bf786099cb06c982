import numpy as np
import pytest

from meterwise.operators import metrics
from meterwise.plans import evaluation
from meterwise.plans.evaluation_sql import VALID_SCORES
from tests.support import pairwise_auc, day, sql_to_pandas, write_tables


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.5), (0, 0.7), (1, 0.9)]
    return spark.createDataFrame(rows, "actual int, score double")


def assert_approx_roc_matches_exact(spark, data_dir):
    scores_by_model = dict(
        list(sql_to_pandas(VALID_SCORES, data_dir, "score").groupby("model_name"))
    )
    curves = evaluation.roc_auc_approx(spark, data_dir).collect()
    assert sorted(curve.model_name for curve in curves) == sorted(scores_by_model)
    for curve in curves:
        rows = scores_by_model[curve.model_name]
        n_positive = rows.actual.sum()
        n_negative = (1 - rows.actual).sum()
        assert (curve.n_positive, curve.n_negative) == (n_positive, n_negative)
        if not (n_positive and n_negative):
            assert (curve.fpr, curve.tpr, curve.auc) == (None, None, None)
            continue
        cum_counts = rows.groupby("score").actual.agg(["sum", "size"])[::-1].cumsum()
        exact_points = zip(
            (cum_counts["size"] - cum_counts["sum"]) / n_negative,
            cum_counts["sum"] / n_positive,
        )
        points = list(zip(curve.fpr, curve.tpr, strict=True))
        assert points == sorted(points) and len(points) <= 1001
        assert (points[0], points[-1]) == ((0, 0), (1, 1)) and set(points[1:]) <= set(
            exact_points
        )
        assert curve.auc == pytest.approx(np.trapezoid(curve.tpr, curve.fpr))
        assert curve.auc == pytest.approx(
            pairwise_auc(rows.actual, rows.score), abs=0.002
        )


def test_score_equal_to_threshold_predicts_negative_class(scores):
    assert metrics.confusion_counts(scores, []).collect() == [(1, 1, 2, 2)]
    assert metrics.confusion_counts(scores, [], threshold=0.4).collect() == [
        (2, 1, 1, 2)
    ]
    positive_row = (
        metrics.classification_report(scores, []).where("entry = '1'").first()
    )
    assert positive_row[1:] == pytest.approx((0.5, 1 / 3, 0.4, 3, 0.5))


def test_regression_metrics_match_known_values(spark):
    pairs = [(1.0, 1.0), (2.0, 3.0), (3.0, 3.0), (4.0, 2.0)]
    result = metrics.regression_metrics(
        spark.createDataFrame(pairs, ["actual", "prediction"]), []
    )
    assert result.first() == pytest.approx((4, 1.25, 1.118034, 0.75, 0))


def test_approx_roc_points_lie_on_exact_curve(spark, any_dir):
    assert_approx_roc_matches_exact(spark, any_dir)


def test_approx_roc_handles_clustered_scores_and_class_imbalance(spark, tmp_path):
    rng = np.random.default_rng(12)
    samples = [
        (name, int(actual), 0.5 + 1e-9 * rng.normal(actual))
        for name, positive_rate in [("even", 0.5), ("rare", 0.001), ("common", 0.999)]
        for actual in rng.random(6000) < positive_rate
    ]
    rows = [
        (i, name, 0, day(0), *label_and_score)
        for i, (name, *label_and_score) in enumerate(samples)
    ]
    assert_approx_roc_matches_exact(
        spark, write_tables(tmp_path, classifier_scores=rows)
    )
