"""Classification and regression metrics, computed for any number of models at once.

Classifier scores have the columns ``actual`` (0 or 1) and ``score``; regressor scores have
``actual`` and ``prediction``. ``keys`` lists the grouping columns that identify a model and may
be empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.functions.numeric import (
    TOLERANCE,
    clamp,
    finite_or_null,
    is_finite,
    ratio_or_zero,
)

DECISION_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a finite score."""
    return scores.filter(F.col("actual").isin(0, 1) & is_finite("score"))


def predicted_class(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 above the threshold, 0 at or below it, and null for a null or non-finite score."""
    return (finite_or_null(score) > threshold).cast("int")


def confusion_counts(
    scores: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per model."""
    prediction = predicted_class(F.col("score"), threshold)
    cells = (
        F.count_if((F.col("actual") == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return filter_valid_scores(scores).groupBy(*keys).agg(*cells)


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add an ``accuracy`` column to confusion counts."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return counts.withColumn("accuracy", F.try_divide(tp + tn, tp + fp + fn + tn))


def confusion_matrix(
    scores: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return four rows per model, one per ``actual``/``predicted`` pair, including zero counts."""
    cells = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(name).alias("n"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scores, keys, threshold).select(
        *keys, F.inline(F.array(*cells))
    )


def classification_report(
    scores: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Report precision, recall, F1 and support per observed class, plus macro/weighted averages."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    n_neg = tn + fp
    n_pos = tp + fn
    n = tp + fp + fn + tn
    neg = _class_metrics(tn, fn, fp)
    pos = _class_metrics(tp, fp, fn)
    has_neg, has_pos = tp < n, tn < n
    n_classes = has_neg.cast("int") + has_pos.cast("int")
    # All metrics are 0 for an absent class, so it contributes nothing to either sum.
    macro = {name: F.try_divide(neg[name] + pos[name], n_classes) for name in neg}
    weighted = {
        name: F.try_divide(neg[name] * n_neg + pos[name] * n_pos, n) for name in neg
    }

    def build_entry(
        name: str, metrics: dict[str, Column], support: Column, present: Column
    ) -> Column:
        fields = {"entry": F.lit(name), **metrics, "support": support}
        return F.when(
            present, F.struct(*(value.alias(field) for field, value in fields.items()))
        )

    entries = F.array(
        build_entry("0", neg, n_neg, has_neg),
        build_entry("1", pos, n_pos, has_pos),
        build_entry("macro avg", macro, n, n > 0),
        build_entry("weighted avg", weighted, n, n > 0),
    )
    counts = with_accuracy(confusion_counts(scores, keys, threshold))
    return counts.select(*keys, F.inline(F.array_compact(entries)), "accuracy")


def threshold_sweep(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at 1% threshold steps in one pass."""
    score = F.col("score")
    nearest_pct = F.rint(clamp(score, 0.0, 1.0) * 100).cast("int")
    # The lowest threshold, in percent, at which a row is predicted 0; 101 if there is none.
    cutoff_pct = nearest_pct + (score > nearest_pct / 100).cast("int")
    bucket_counts = (
        filter_valid_scores(scores)
        .groupBy(*keys, cutoff_pct.alias("threshold_pct"))
        .agg(*class_count_aggregates())
    )
    thresholds = F.explode(F.sequence(F.lit(0), F.lit(101))).alias("threshold_pct")
    threshold_grid = bucket_counts.select(*keys).distinct().select(*keys, thresholds)
    dense_counts = (
        bucket_counts.unionByName(threshold_grid, allowMissingColumns=True)
        .fillna(0, ["positives", "negatives"])
        .groupBy(*keys, "threshold_pct")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    model_window = Window.partitionBy(*keys)
    cumulative_window = model_window.orderBy("threshold_pct")
    fn = F.sum("positives").over(cumulative_window)
    tn = F.sum("negatives").over(cumulative_window)
    counts = dense_counts.select(
        *keys,
        "threshold_pct",
        (F.sum("positives").over(model_window) - fn).alias("tp"),
        (F.sum("negatives").over(model_window) - tn).alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
    )
    metrics = _class_metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    return counts.filter(F.col("threshold_pct") <= 100).withColumns(metrics)


def class_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count a group's ``positives`` and ``negatives``."""
    return [
        F.count_if(F.col("actual") == 1).alias("positives"),
        F.count_if(F.col("actual") == 0).alias("negatives"),
    ]


def regression_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mse``, ``rmse``, ``mae`` and ``r2`` per model over rows with finite values.

    If ``actual`` is constant, ``r2`` is 1 for perfect predictions and 0 otherwise.
    """
    error = F.col("prediction") - F.col("actual")
    mse = F.avg(error * error)
    r2 = F.when(
        F.min("actual") == F.max("actual"), (F.max(F.abs(error)) == 0).cast("double")
    ).otherwise(1 - F.try_divide(mse, F.var_pop("actual")))
    return (
        scores.filter(is_finite("actual") & is_finite("prediction"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            r2.alias("r2"),
        )
    )


def select_best_family(
    metrics: DataFrame,
    keys: Sequence[str],
    families: Sequence[str],
    family_column: str = "model_family",
) -> DataFrame:
    """Select the family with the highest ``r2`` per key, breaking ties by order in ``families``."""
    key_window = Window.partitionBy(*keys)
    candidates = metrics.filter(F.col(family_column).isin(*families)).withColumns(
        {
            "top_r2": F.max("r2").over(key_window),
            "n_families": F.count("*").over(key_window),
        }
    )
    priority = F.array_position(F.lit(list(families)), F.col(family_column))
    return (
        candidates.filter(F.col("top_r2") - F.col("r2") <= TOLERANCE)
        .groupBy(*keys, "n_families")
        .agg(F.min_by(F.struct(family_column, "r2", "rmse"), priority).alias("winner"))
        .select(*keys, "winner.*", F.col("n_families").cast("int"))
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
