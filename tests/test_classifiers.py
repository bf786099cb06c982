import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier

from meterwise.models.base import make_assembler
from meterwise.operators.features import ENERGY_PROFILE
from meterwise.operators.ordering import SPLIT_GROUP_ROWS_KEY
from meterwise.plans import classification, labelling
from meterwise.plans.labelling_sql import (
    HIGH_CONSUMPTION,
    STRATIFIED_FOLDS_ORDERED,
    WEATHER_FEATURES,
)
from meterwise.plans.loading_sql import LOAD_CLEAN_FILES
from meterwise.sources.outputs import get_latest_run
from meterwise.streaming.scoring import stream_scoring
from tests import brute_force
from tests.brute_force import Labelled, logistic, mse, probability
from tests.support import (
    pairwise_auc,
    day,
    spark_to_pandas,
    make_raw_reading,
    setting,
    sql_to_pandas,
    write_tables,
)


@pytest.fixture(scope="module")
def baseline(small) -> np.ndarray:
    """Return in-sample probabilities from a logistic model fitted on all sample readings."""
    return probability(logistic(small.x, small.y), small.x)


def scaled_probabilities(data: Labelled) -> np.ndarray:
    train_std = data.x[data.train].std(axis=0)
    scaled = (data.x - data.x[data.train].mean(axis=0)) / np.where(
        train_std > 0, train_std, 1
    )
    return probability(logistic(scaled[data.train], data.y[data.train]), scaled)


def test_logistic_coefficients_match_regularised_optimum(spark, any_dir):
    data = Labelled(any_dir)
    terms = spark_to_pandas(
        classification.logistic_regression(spark, any_dir)
    ).set_index("term")
    coefficients = terms.loc[["intercept", *ENERGY_PROFILE.features], "coefficient"]
    np.testing.assert_allclose(
        coefficients, logistic(data.x, data.y), rtol=1e-7, atol=1e-9
    )
    assert set(terms["n_rows"]) == {data.n}


def test_predict_probability_fits_on_scaled_training_split(spark, any_dir):
    data = Labelled(any_dir)
    result = data.align(
        spark_to_pandas(classification.predict_probability(spark, any_dir))
    )
    assert list(result["split"] == "train") == list(data.train)
    np.testing.assert_allclose(
        result["probability"], scaled_probabilities(data), rtol=1e-7
    )


def test_streaming_scores_match_batch_model(spark, small_dir, small, baseline):
    result = small.align(spark_to_pandas(stream_scoring(spark, small_dir)))
    np.testing.assert_allclose(result["probability"], baseline, rtol=1e-7)


def test_random_forest_is_comparable_to_logistic_on_holdout(spark, small_dir, small):
    scored_df = classification.random_forest_classifier(spark, small_dir)
    result = small.align(spark_to_pandas(scored_df), small.test)
    y = small.y[small.test]
    logistic_scores = scaled_probabilities(small)[small.test]
    assert (
        pairwise_auc(y, result["probability"])
        >= pairwise_auc(y, logistic_scores) - 0.02
    )
    assert mse(result["probability"], y) <= 1.25 * mse(logistic_scores, y)
    assert (result["predicted"] == (result["probability"] > 0.5)).all()


def test_holdout_report_matches_stored_scores(
    spark, small_dir, small, baseline, tmp_path
):
    report = classification.classification_holdout(
        spark, small_dir, str(tmp_path)
    ).collect()
    run = get_latest_run(spark, str(tmp_path))
    scores = spark_to_pandas(run.read("holdout_scores"))
    curves = spark_to_pandas(run.read("roc_curves"), "point")
    assert sorted(row.model for row in report) == ["logistic", "random_forest"]
    for row in report:
        model_scores = scores[scores.model == row.model]
        curve = curves[curves.model == row.model]
        assert (
            row.n_test == len(model_scores) == -(-small.n // 5) == small.n - row.n_train
        )
        assert row.n_test_high == model_scores.label.sum()
        assert row.accuracy == pytest.approx(
            ((model_scores.probability > 0.5) == model_scores.label).mean()
        )
        assert row.auc == pytest.approx(
            pairwise_auc(model_scores.label, model_scores.probability)
        )
        assert row.auc == pytest.approx(np.trapezoid(curve.tpr, curve.fpr))
        assert row.auc == pytest.approx(pairwise_auc(small.y, baseline), abs=0.03)
        assert row.accuracy == pytest.approx(
            ((baseline > 0.5) == small.y).mean(), abs=0.04
        )


def test_custom_threshold_is_evaluated_on_holdout(spark, awkward_dir, tmp_path):
    data = Labelled(awkward_dir)
    is_test = (
        data.align(
            spark_to_pandas(labelling.stratified_split(spark, awkward_dir))
        ).split.values
        == "test"
    )
    predicted_high = (
        probability(logistic(data.x[~is_test], data.y[~is_test]), data.x[is_test]) > 0.2
    )
    report = classification.threshold_holdout_report(
        spark, awkward_dir, str(tmp_path), 0.2
    )
    entry = report.where("entry = '1'").first()
    assert entry.precision == pytest.approx(data.y[is_test][predicted_high].mean())
    assert entry.recall == pytest.approx(predicted_high[data.y[is_test] == 1].mean())
    assert entry.accuracy == pytest.approx((predicted_high == data.y[is_test]).mean())
    run = get_latest_run(spark, str(tmp_path))
    assert list(
        data.align(spark_to_pandas(run.read("predictions")), is_test).predicted
    ) == list(predicted_high)
    matrix = spark_to_pandas(run.read("confusion_matrix"), "actual", "predicted")
    assert list(matrix.n) == list(
        np.bincount(2 * data.y[is_test].astype(int) + predicted_high, minlength=4)
    )


def test_weather_classification_splits_by_row_despite_duplicates(spark, any_dir):
    n = len(sql_to_pandas(WEATHER_FEATURES, any_dir, "ts"))
    report = classification.weather_classification(spark, any_dir).collect()
    assert len(report) == 2
    for row in report:
        assert (row.n_train + row.n_test, row.n_test) == (n, -(-n // 5))
        assert row.auc >= 0.97 and row.accuracy >= 0.9


def test_kfold_scores_both_models_on_evenly_sized_folds(
    spark, small_dir, small, baseline
):
    result = spark_to_pandas(
        classification.kfold_auc(spark, small_dir), "model", "fold"
    )
    assert set(result.model) == {"logistic", "random_forest"}
    for _, folds in result.groupby("model"):
        assert list(folds.n_test) == [
            mask.sum() for mask in brute_force.contiguous_fold_masks(small.n)
        ]
        np.testing.assert_allclose(
            folds.auc, pairwise_auc(small.y, baseline), atol=0.03
        )
        np.testing.assert_allclose(folds.auc_mean, folds.auc.mean())
        np.testing.assert_allclose(folds.auc_std, folds.auc.std(ddof=0))


def test_cross_validation_matches_reference_fit_per_fold(spark, any_dir):
    data = Labelled(any_dir)
    folds = sql_to_pandas(
        STRATIFIED_FOLDS_ORDERED, any_dir, "ts", "reading_id"
    ).fold.to_numpy()
    result = spark_to_pandas(classification.cross_validate_auc(spark, any_dir), "fold")
    assert list(result.fold) == [0, 1, 2, 3, 4]
    for row in result.itertuples():
        is_test = folds == row.fold
        margins = brute_force.add_intercept_column(data.x[is_test]) @ logistic(
            data.x[~is_test], data.y[~is_test]
        )
        assert (row.n_train, row.n_test) == ((~is_test).sum(), is_test.sum())
        assert row.auc == pytest.approx(
            pairwise_auc(data.y[is_test], margins), abs=1e-7
        )
    np.testing.assert_allclose(result.auc_mean, result.auc.mean())


def test_cross_validation_accepts_any_spark_classifier(spark, small_dir):
    pipeline = Pipeline(
        stages=[
            make_assembler(ENERGY_PROFILE.features),
            DecisionTreeClassifier(maxDepth=3),
        ]
    )
    assert (
        classification.cross_validate_auc(spark, small_dir, pipeline).first().auc_mean
        > 0.85
    )


@pytest.mark.parametrize("largest_in_one_task", [100_000, 100])
def test_per_meter_models_match_reference_optimum(spark, any_dir, largest_in_one_task):
    readings_by_meter = dict(
        list(sql_to_pandas(HIGH_CONSUMPTION, any_dir, "ts").groupby("meter_id"))
    )
    with setting(spark, SPLIT_GROUP_ROWS_KEY, str(largest_in_one_task)):
        models = classification.meter_logistic_models(spark, any_dir).collect()
    assert sorted(model.meter_id for model in models) == sorted(readings_by_meter)
    for model in models:
        readings = readings_by_meter[model.meter_id]
        x = readings[ENERGY_PROFILE.features].to_numpy(dtype=float)
        power = readings.global_active_power.to_numpy()
        y = (power - power.mean() > 1e-9).astype(float)
        assert (model.n_readings, model.n_high) == (len(y), y.sum())
        assert model.threshold == pytest.approx(power.mean())
        if y.any():
            expected_coefficients = logistic(x, y)
            assert model.status == "ok"
            min_objective = brute_force.logistic_objective(expected_coefficients, x, y)
            assert model.objective == pytest.approx(min_objective, rel=1e-9)
            assert [model.intercept, *model.coefficients] == pytest.approx(
                expected_coefficients, abs=1e-6
            )
        else:
            assert model[1:2] + model[-3:] == ("one_class", None, None, None)


def test_single_class_input_produces_no_model(spark, tmp_path):
    constant_readings = [make_raw_reading(n, 1, day(n), 0.1) for n in range(7)]
    data_dir = write_tables(tmp_path, meter_readings=constant_readings)
    assert classification.random_forest_classifier(spark, data_dir).collect() == [
        (6, 0, 0, 0)
    ]
    assert classification.logistic_regression(spark, data_dir).isEmpty()
    for job in (classification.predict_probability, stream_scoring):
        assert [row.probability for row in job(spark, data_dir).collect()] == [None] * 7
    report = (
        classification.classification_holdout(spark, data_dir).drop("model").collect()
    )
    assert report == [(5, 2, 0, None, None)] * 2
    folds = classification.cross_validate_auc(spark, data_dir).orderBy("fold").collect()
    assert folds == [
        (fold, 7 - n, n, None, None) for fold, n in enumerate([2, 2, 1, 1, 1])
    ]


def test_saved_classifiers_score_uploads(spark, small_dir, small, tmp_path):
    scores = classification.saved_classifier_scoring(spark, small_dir, str(tmp_path))
    scores = spark_to_pandas(scores, "file_id", "line_no")
    readings = sql_to_pandas(LOAD_CLEAN_FILES, small_dir, "file_id", "line_no")
    timestamps = readings.ts.dt
    readings = readings.assign(
        hour=timestamps.hour, day_of_week=timestamps.weekday, month=timestamps.month
    )
    power = readings.global_active_power
    x = readings[ENERGY_PROFILE.features].to_numpy(dtype=float)
    is_high = power > sql_to_pandas(HIGH_CONSUMPTION, small_dir, "ts").threshold[0]
    np.testing.assert_array_equal(
        scores.label, is_high.astype(float).where(power.notna())
    )
    is_complete = ~np.isnan(x).any(axis=1)
    expected = probability(logistic(small.x, small.y), x[is_complete])
    np.testing.assert_allclose(scores.logistic[is_complete], expected, atol=1e-7)
    assert (
        list(scores.random_forest.notna())
        == list(scores.logistic.notna())
        == list(is_complete)
    )
    labelled_scores = scores.dropna()
    aucs = [
        pairwise_auc(labelled_scores.label, labelled_scores[name])
        for name in ("random_forest", "logistic")
    ]
    assert aucs[0] >= aucs[1] - 0.02
    incomplete_files = spark_to_pandas(
        get_latest_run(spark, str(tmp_path / "scores")).read("incomplete_files")
    )
    assert set(readings.file_id[~is_complete]) <= set(incomplete_files.file_id)

    rescored_df = classification.score_exports(
        spark, str(tmp_path / "classifiers"), small_dir
    )
    assert spark_to_pandas(rescored_df, "file_id", "line_no").equals(scores)
