"""SQL equivalents of the evaluation jobs."""

VALID_SCORES = """
SELECT *, (score > 0.5)::INT AS predicted
FROM classifier_scores
WHERE actual IN (0, 1) AND isfinite(score)
"""

CONFUSION_COUNTS = """
count(*) FILTER (predicted = 1 AND actual = 1) AS tp,
count(*) FILTER (predicted = 1 AND actual = 0) AS fp,
count(*) FILTER (predicted = 0 AND actual = 1) AS fn,
count(*) FILTER (predicted = 0 AND actual = 0) AS tn
"""


def _build_auc_sql(keys: str) -> str:
    """Build a query for ROC AUC using the Mann-Whitney statistic of the positives' mid-ranks."""
    return f"""
    SELECT {keys}, count(*) FILTER (actual = 1) AS n_positive,
        count(*) FILTER (actual = 0) AS n_negative,
        (sum(actual * mid_rank) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
        FROM ({VALID_SCORES})
    )
    GROUP BY {keys}
    """


THRESHOLD_PREDICT = """
SELECT *, (score > 0.5)::INT AS predicted
FROM (
    SELECT score_id, model_name, actual, CASE WHEN isfinite(score) THEN score END AS score
    FROM classifier_scores
)
"""

CONFUSION_MATRIX = f"""
SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
    unnest([tn, fp, fn, tp]) AS n
FROM (SELECT model_name, {CONFUSION_COUNTS} FROM ({VALID_SCORES}) GROUP BY model_name)
"""

CLASSIFICATION_REPORT = f"""
WITH tallies AS (
    SELECT model_name, class, count(*) FILTER (actual = class) AS support,
        count(*) FILTER (predicted = class) AS guesses,
        count(*) FILTER (actual = class AND predicted = class) AS hits,
        avg((actual = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({VALID_SCORES}))
    GROUP BY model_name, class
), classes AS (
    SELECT model_name, class::TEXT AS entry, coalesce(hits / nullif(guesses, 0), 0) AS precision,
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support, accuracy
    FROM tallies
    WHERE support + guesses > 0
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes
GROUP BY model_name, accuracy
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT, accuracy
FROM classes
GROUP BY model_name, accuracy
"""

THRESHOLD_SWEEP = f"""
SELECT model_name, threshold_pct, {CONFUSION_COUNTS},
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT * REPLACE ((score > threshold_pct / 100)::INT AS predicted)
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({VALID_SCORES}))
)
GROUP BY model_name, threshold_pct
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT model_name, score, sum(actual) AS positives, sum(1 - actual) AS negatives
    FROM ({VALID_SCORES})
    GROUP BY model_name, score
), kept AS (
    SELECT model_name, score AS threshold, (sum(negatives) OVER down)::BIGINT AS fp,
        (sum(positives) OVER down)::BIGINT AS tp
    FROM steps
    WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER down = 1
        OR [positives, negatives] IS DISTINCT FROM lead([positives, negatives]) OVER down
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0 FROM steps
)
SELECT model_name, row_number() OVER (model ORDER BY threshold DESC NULLS FIRST) - 1 AS point,
    threshold, fp, tp, fp / nullif(max(fp) OVER model, 0) AS fpr,
    tp / nullif(max(tp) OVER model, 0) AS tpr
FROM kept
WINDOW model AS (PARTITION BY model_name)
"""

ROC_AUC = _build_auc_sql("model_name")

FOLD_SUMMARY = f"""
SELECT model_name, count(auc)::INT AS n_folds, (count(*) - count(auc))::INT AS n_skipped,
    avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std
FROM ({_build_auc_sql("model_name, fold")})
WHERE fold IS NOT NULL
GROUP BY model_name
"""

REGRESSION_METRICS = """
SELECT run_id, model_family, count(*) AS n, avg(pow(prediction - actual, 2)) AS mse,
    sqrt(mse) AS rmse, avg(abs(prediction - actual)) AS mae,
    CASE WHEN count(DISTINCT actual) = 1 THEN bool_and(prediction = actual)::DOUBLE
        ELSE 1 - mse / var_pop(actual) END AS r2
FROM regressor_scores
WHERE isfinite(actual) AND isfinite(prediction)
GROUP BY run_id, model_family
"""

BEST_FAMILY = f"""
WITH contenders AS (
    SELECT *, max(r2) OVER run AS top, (count(*) OVER run)::INT AS n_families
    FROM (
        SELECT *, list_position(
            ['linear', 'tree', 'forest', 'lasso', 'ridge', 'knn', 'boosted'], model_family
        ) AS preference
        FROM ({REGRESSION_METRICS})
    )
    WHERE preference IS NOT NULL
    WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, model_family, r2, rmse, n_families
FROM contenders
WHERE r2 >= top - 1e-9
QUALIFY 1 = row_number() OVER (PARTITION BY run_id ORDER BY preference)
"""
