"""Single-model regression and feature selection jobs for the high-consumption label.

Jobs with a holdout set use the latest 20% of rows. Results are empty if there are no clean readings.
"""

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.models.base import CrossValidationData
from meterwise.models.boosting import BoostedRegressor
from meterwise.models.knn import KnnRegressor, mean_label
from meterwise.models.linear import (
    Lasso,
    LeastSquares,
    MomentRegressor,
    Ridge,
    compute_moments,
)
from meterwise.models.selection import lasso_path, selected_features
from meterwise.models.trees import ForestRegressor, TreeRegressor
from meterwise.operators import splits
from meterwise.operators.features import ENERGY_PROFILE, build_training_table
from meterwise.plans import inputs
from meterwise.session import create_small_dataframe
from meterwise.sources.outputs import publish


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordinary least-squares coefficients, with and without an intercept."""
    return _coefficients(spark, data_dir, LeastSquares)


def nonnegative_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-negative least-squares coefficients, with and without an intercept."""
    return _coefficients(spark, data_dir, LeastSquares, nonnegative=True)


def lasso_regression(
    spark: SparkSession, data_dir: str, alpha: float = 1.0
) -> DataFrame:
    """Return lasso coefficients, with and without an intercept."""
    return _coefficients(spark, data_dir, Lasso, alpha=alpha)


def ridge_regression(
    spark: SparkSession, data_dir: str, alpha: float = 1.0
) -> DataFrame:
    """Return ridge coefficients, with and without an intercept."""
    return _coefficients(spark, data_dir, Ridge, alpha=alpha)


def decision_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree of depth 5 on the training set and return every reading's leaf and prediction."""
    split_df = _read_holdout_split(spark, data_dir)
    train, _ = splits.get_train_test(split_df)
    if train.isEmpty():
        return _empty_predictions(
            spark, "reading_id long, split string, label int, leaf int"
        )
    tree = TreeRegressor(
        inputCols=ENERGY_PROFILE.features, maxDepth=5, minLeafRows=4
    ).grow(train)
    tree.stages[-1].setLeafCol("leaves")
    leaf = vector_to_array("leaves")[0].cast("int").alias("leaf")
    return tree.transform(split_df).select(
        "reading_id", "split", "label", leaf, "prediction"
    )


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a random forest of 50 trees of depth 10."""
    return _predict_holdout(
        spark, data_dir, ForestRegressor(inputCols=ENERGY_PROFILE.features).fit
    )


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from 100 boosted trees of depth 3."""
    return _predict_holdout(
        spark, data_dir, BoostedRegressor(inputCols=ENERGY_PROFILE.features).fit
    )


def knn_regression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return holdout predictions from an exact k-nearest-neighbour search of the training set."""
    return _find_holdout_neighbors(spark, data_dir, k=k).select(
        "reading_id",
        "label",
        F.col("neighbors.id").alias("neighbor_ids"),
        mean_label(F.col("neighbors")).alias("prediction_uniform"),
        mean_label(F.col("neighbors"), "distance").alias("prediction_weighted"),
    )


def knn_regression_approx(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.98
) -> DataFrame:
    """Approximate :func:`knn_regression` using a neighbour search with the target ``recall``."""
    return _find_holdout_neighbors(spark, data_dir, k=k, recall=recall).select(
        "reading_id",
        "label",
        F.col("neighbors.id").alias("neighbor_ids"),
        mean_label(F.col("neighbors")).alias("prediction"),
    )


def lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error along the lasso path, flagging the selected alpha."""
    cv_df = splits.assign_time_folds(inputs.training_rows(spark, data_dir))
    path = lasso_path(CrossValidationData(cv_df, ENERGY_PROFILE.features))
    steps = enumerate(zip(path.alphas, path.errors)) if path else []
    rows = [(step, alpha, error, step == path.chosen) for step, (alpha, error) in steps]
    return create_small_dataframe(
        spark, rows, "step int, alpha double, cv_mse double, chosen boolean"
    )


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each feature's cross-validated lasso coefficient and whether it was selected.

    Writes the labelled readings with only the selected features to ``selected_rows``.
    """
    training_df = build_training_table(inputs.clean(spark, data_dir))
    path = lasso_path(
        CrossValidationData(
            splits.assign_time_folds(training_df), ENERGY_PROFILE.features
        )
    )
    selected_cols = path.selected if path else ENERGY_PROFILE.features
    with publish(spark, output_dir) as run:
        run.write(
            "selected_rows",
            training_df.select("reading_id", "meter_id", "ts", *selected_cols, "label"),
        )
    alpha = path.alphas[path.chosen] if path else None
    report = [
        (
            name,
            index,
            alpha,
            path.coefficients[index] if path else None,
            name in selected_cols,
        )
        for index, name in enumerate(ENERGY_PROFILE.features)
    ]
    schema = "feature string, feature_no int, alpha double, coefficient double, selected boolean"
    return create_small_dataframe(spark, report, schema)


def predict_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from ridge regression on the lasso-selected features."""
    train, test = splits.get_train_test(_read_holdout_split(spark, data_dir))
    if train.isEmpty():
        return _empty_predictions(spark, "reading_id long, label int, n_features int")
    selected_cols = selected_features(
        CrossValidationData(splits.assign_time_folds(train), ENERGY_PROFILE.features)
    )
    predictions = Ridge(inputCols=selected_cols).fit(train).transform(test)
    return predictions.select(
        "reading_id",
        "label",
        F.lit(len(selected_cols)).alias("n_features"),
        "prediction",
    )


def _read_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.time_holdout(inputs.training_rows(spark, data_dir))


def _predict_holdout(
    spark: SparkSession, data_dir: str, fit: Callable[[DataFrame], Transformer]
) -> DataFrame:
    train, test = splits.get_train_test(_read_holdout_split(spark, data_dir))
    if train.isEmpty():
        return _empty_predictions(spark, "reading_id long, label int")
    return fit(train).transform(test).select("reading_id", "label", "prediction")


def _empty_predictions(spark: SparkSession, base_schema: str) -> DataFrame:
    return create_small_dataframe(spark, [], f"{base_schema}, prediction double")


def _find_holdout_neighbors(
    spark: SparkSession, data_dir: str, **params: float
) -> DataFrame:
    train, test = splits.get_train_test(_read_holdout_split(spark, data_dir))
    return (
        KnnRegressor(inputCols=ENERGY_PROFILE.features, **params)
        .fit(train)
        .with_neighbors(test)
    )


def _coefficients(
    spark: SparkSession,
    data_dir: str,
    regressor: Callable[..., MomentRegressor],
    **params: object,
) -> DataFrame:
    moments = compute_moments(
        inputs.training_rows(spark, data_dir), ENERGY_PROFILE.features
    )
    rows = []
    for fit_intercept in (True, False) if moments else ():
        model = regressor(fitIntercept=fit_intercept, **params).solve(moments)
        terms = zip(
            ["intercept", *ENERGY_PROFILE.features],
            [model.intercept, *model.coefficients],
        )
        rows += [
            (fit_intercept, term, value, moments.mse(model)) for term, value in terms
        ]
    schema = "fit_intercept boolean, term string, coefficient double, train_mse double"
    return create_small_dataframe(spark, rows, schema)
