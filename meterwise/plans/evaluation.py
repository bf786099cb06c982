"""Jobs that evaluate models from their logged scores and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.functions.numeric import finite_or_null
from meterwise.models.families import FAMILY_NAMES
from meterwise.operators import metrics, roc
from meterwise.operators.metrics import DECISION_THRESHOLD
from meterwise.sources.tables import read_table

_MODEL_KEY = ("model_name",)


def threshold_predict(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return each logged score with its predicted class at the given decision threshold."""
    return _read_scores(spark, data_dir).select(
        "score_id",
        "model_name",
        "actual",
        finite_or_null(F.col("score")).alias("score"),
        metrics.predicted_class(F.col("score"), threshold).alias("predicted"),
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count each classifier's predictions by actual and predicted class."""
    return metrics.confusion_matrix(
        _read_scores(spark, data_dir), _MODEL_KEY, threshold
    )


def classification_report(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each classifier's accuracy and per-class and averaged precision, recall and F1."""
    return metrics.classification_report(
        _read_scores(spark, data_dir), _MODEL_KEY, threshold
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each classifier at every threshold from 0 to 100 percent, for threshold tuning."""
    return metrics.threshold_sweep(_read_scores(spark, data_dir), _MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC curve, dropping redundant points."""
    return roc.roc_curve(_read_scores(spark, data_dir), _MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC."""
    return roc.roc_auc(_read_scores(spark, data_dir), _MODEL_KEY)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a compact, approximate ROC curve and AUC per classifier without sorting scores."""
    return roc.compact_roc(_read_scores(spark, data_dir), _MODEL_KEY)


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's AUC mean and standard deviation across cross-validation folds."""
    fold_scores = _read_scores(spark, data_dir).filter(F.col("fold").isNotNull())
    return roc.fold_summary(roc.roc_auc(fold_scores, [*_MODEL_KEY, "fold"]), _MODEL_KEY)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and R-squared per tuning run and regressor family."""
    predictions = read_table(spark, data_dir, "regressor_scores")
    return metrics.regression_metrics(predictions, ["run_id", "model_family"])


def best_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the regressor family with the highest holdout R-squared in each tuning run."""
    return metrics.select_best_family(
        regression_metrics(spark, data_dir), ["run_id"], FAMILY_NAMES
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "classifier_scores")
