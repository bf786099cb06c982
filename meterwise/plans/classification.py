"""Jobs that train and validate high-consumption classifiers.

For jobs that take ``measures``, only those measures are required in a reading or eligible as
features. This supports meters that do not record all seven.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.columns import MEASURES, POWER
from meterwise.models import classifiers
from meterwise.models.classifiers import ForestClassifier
from meterwise.models.logistic import LogisticClassifier
from meterwise.models.meter_logistic import fit_meter_models
from meterwise.operators import export_files, features, metrics, splits
from meterwise.operators.features import ENERGY_PROFILE, FeatureProfile
from meterwise.operators.metrics import DECISION_THRESHOLD, predicted_class
from meterwise.operators.roc import roc_curve
from meterwise.operators.splits import N_FOLDS
from meterwise.plans import inputs
from meterwise.session import SEED, create_small_dataframe
from meterwise.sources.exports import METER_ID_PATTERN
from meterwise.sources.outputs import Run, get_latest_run, publish
from meterwise.sources.storage import resolve_output_dir, checkpoint_to_parquet


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline classifier on all readings and return its coefficients."""
    df = inputs.training_rows(spark, data_dir)
    model = classifiers.fit_classifier(
        LogisticClassifier(inputCols=ENERGY_PROFILE.features), df
    )
    terms = []
    if model is not None:
        coefficients = [
            model.getOrDefault("intercept"),
            *model.getOrDefault("coefficients"),
        ]
        terms = zip(["intercept", *ENERGY_PROFILE.features], coefficients)
    coefficients_df = create_small_dataframe(
        spark, terms, "term string, coefficient double"
    )
    return coefficients_df.withColumn("n_rows", F.lit(df.count()).cast("long"))


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all readings with a scaled logistic model fitted on a chronological training split."""
    split_df = splits.time_holdout(inputs.training_rows(spark, data_dir))
    train_df, _ = splits.get_train_test(split_df)
    classifier = LogisticClassifier(inputCols=ENERGY_PROFILE.features, scaled=True)
    scored_df = classifiers.with_probability(
        classifiers.fit_classifier(classifier, train_df), split_df
    )
    return scored_df.select("reading_id", "split", "label", "probability")


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on earlier readings and score the held-out latest readings."""
    train_df, test_df = splits.get_train_test(
        splits.time_holdout(inputs.training_rows(spark, data_dir))
    )
    model = (
        None
        if train_df.isEmpty()
        else ForestClassifier(inputCols=ENERGY_PROFILE.features).fit(train_df)
    )
    predicted = predicted_class(F.col("probability")).alias("predicted")
    scored_df = classifiers.with_probability(model, test_df)
    return scored_df.select("reading_id", "label", "probability", predicted)


def threshold_holdout_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DECISION_THRESHOLD,
    classifier: Estimator | None = None,
) -> DataFrame:
    """Report a classifier's holdout precision, recall and F1 at the given decision threshold.

    Writes the result as ``report``, along with test ``predictions`` and the ``confusion_matrix``.
    """
    classifier = classifier or LogisticClassifier(inputCols=ENERGY_PROFILE.features)
    split_df = splits.stratified_split(inputs.training_rows(spark, data_dir))
    scores_df = classifiers.as_score_log(
        classifiers.holdout_scores({"classifier": classifier}, split_df)
    )
    predicted = predicted_class(F.col("score"), threshold).alias("predicted")
    with publish(spark, output_dir) as run:
        scores_df = run.write(
            "predictions", scores_df.select("reading_id", "actual", "score", predicted)
        )
        tables = run.write_all(
            confusion_matrix=metrics.confusion_matrix(scores_df, [], threshold),
            report=metrics.classification_report(scores_df, [], threshold),
        )
    return tables["report"]


def classification_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Report accuracy and AUC of the logistic and random forest models on a stratified holdout.

    Writes the result as ``holdout_report``, along with ``holdout_scores`` and ``roc_curves``.
    """
    split_df = splits.stratified_split(inputs.training_rows(spark, data_dir, measures))
    with publish(spark, output_dir) as run:
        return evaluate_holdout(run, split_df, ENERGY_PROFILE.limited_to(measures))


def weather_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the :func:`classification_holdout` evaluation with the weather label and features."""
    df, profile = inputs.read_labelled_weather(spark, data_dir)
    split_df = splits.stratified_split(df, ids=("observation_id", "copy"))
    with publish(spark, output_dir) as run:
        return evaluate_holdout(run, split_df, profile)


def kfold_auc(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute per-fold AUC for the scaled logistic and random forest models.

    Both use the same shuffled folds, which cover all readings, including the holdout test set.
    """
    df = inputs.training_rows(spark, data_dir, measures)
    return evaluate_folds(df, n_folds, seed, ENERGY_PROFILE.limited_to(measures))


def cross_validate_auc(
    spark: SparkSession, data_dir: str, classifier: Estimator | None = None
) -> DataFrame:
    """Compute a classifier's AUC over unshuffled stratified folds. Defaults to the baseline."""
    classifier = classifier or LogisticClassifier(inputCols=ENERGY_PROFILE.features)
    folds_df = splits.assign_time_folds(
        inputs.training_rows(spark, data_dir), label="label"
    )
    return classifiers.cross_validate({"classifier": classifier}, folds_df).drop(
        "model", "auc_std"
    )


def meter_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model per household, using that household's mean as the label threshold."""
    return fit_meter_models(inputs.clean(spark, data_dir))


def saved_classifier_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Train and save both classifiers, then reload them to score the uploaded export files.

    Runs :func:`save_classifiers` and :func:`score_exports`, which can also be called separately.
    They write to ``classifiers`` and ``scores`` under ``output_dir``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    save_classifiers(
        inputs.clean(spark, data_dir, measures), (base_dir / "classifiers").path
    )
    return score_exports(
        spark, (base_dir / "classifiers").path, data_dir, (base_dir / "scores").path
    )


def save_classifiers(readings: DataFrame, model_dir: str) -> None:
    """Fit both classifiers on all clean ``readings``, replacing any saved in ``model_dir``.

    Uses the energy features available in the readings. The feature list and label threshold are
    saved in a ``description`` table. No model is saved if the data contains only one class.
    """
    spark = readings.sparkSession
    profile = ENERGY_PROFILE.limited_to(readings.columns)
    df = checkpoint_to_parquet(readings.select("reading_id", "ts", *profile.inputs))
    (threshold,) = features.compute_mean_threshold(df).first()
    df = features.build_labelled_features(df, profile, threshold)
    estimators = classifiers.standard_classifiers(profile.features)
    metadata = [(list(estimators), profile.features, threshold)]
    schema = "models array<string>, features array<string>, threshold double"
    with publish(spark, model_dir) as run:
        run.write("description", create_small_dataframe(spark, metadata, schema))
        for name, estimator in estimators.items():
            if model := classifiers.fit_classifier(estimator, df):
                run.save_model(name, model)


def score_exports(
    spark: SparkSession,
    model_dir: str,
    data_dir: str,
    output_dir: str | None = None,
    meter_pattern: str = METER_ID_PATTERN,
) -> DataFrame:
    """Label each valid line of the export files and score it with every saved model.

    Writes the result as ``scores``, along with ``refused_files`` and ``incomplete_files``.
    Incomplete files are missing a feature, so their probabilities are null.
    """
    model_run = get_latest_run(spark, model_dir)
    if model_run is None:
        raise FileNotFoundError(f"no saved classifiers in {model_dir}")
    metadata = model_run.read("description").first()
    required_cols = [name for name in metadata.features if name in MEASURES]
    lines_df = inputs.read_export_lines(spark, data_dir, None, meter_pattern)
    df = features.with_time_features(export_files.clean_lines(lines_df)).withColumns(
        {
            "label": (F.col(POWER) > F.lit(metadata.threshold)).cast("int"),
            "is_complete": F.size(F.array_compact(F.array(*required_cols)))
            == len(required_cols),
        }
    )
    # Zero-fill incomplete rows and null out their scores afterwards, so files are read only once.
    df = df.fillna(0.0, required_cols)
    for name in metadata.models:
        model = model_run.load_model(name) if model_run.has(name) else None
        scored_df = classifiers.with_probability(model, df)
        masked_probability = F.when(F.col("is_complete"), F.col("probability"))
        df = scored_df.withColumn(name, masked_probability).drop("probability")
    scores_df = df.select(
        "file_id", "line_no", "meter_id", "ts", "label", *metadata.models
    )
    with publish(spark, output_dir) as run:
        tables = run.write_all(
            scores=scores_df,
            refused_files=export_files.get_rejected_files(lines_df),
            incomplete_files=export_files.find_files_missing_measures(
                lines_df, required_cols
            ),
        )
    return tables["scores"]


def evaluate_holdout(
    run: Run, split_df: DataFrame, profile: FeatureProfile
) -> DataFrame:
    """Train both classifiers, write their holdout scores and ROC curves, and return the report."""
    models = classifiers.standard_classifiers(profile.features)
    scores_df = classifiers.holdout_scores(models, split_df).drop(
        "split", *profile.features
    )
    scores_df = run.write("holdout_scores", scores_df)
    tables = run.write_all(
        roc_curves=roc_curve(classifiers.as_score_log(scores_df), ["model"]),
        holdout_report=classifiers.holdout_report(list(models), split_df, scores_df),
    )
    return tables["holdout_report"]


def evaluate_folds(
    df: DataFrame,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    profile: FeatureProfile = ENERGY_PROFILE,
) -> DataFrame:
    """Cross-validate both classifiers on shuffled, stratified folds of labelled readings."""
    folds_df = splits.assign_random_folds(df, n_folds, seed, label="label")
    models = classifiers.standard_classifiers(profile.features, scaled=True)
    return classifiers.cross_validate(models, folds_df, n_folds).drop("n_train")
