"""DuckDB reference queries for :mod:`riskloom.plans.evaluation`."""

from __future__ import annotations

from riskloom.operators.segments import PROTECTED_COLUMNS, SEGMENT_COLUMNS
from riskloom.plans.common_sql import (
    CONFUSION,
    DECISION_QUALITY,
    LABELLED,
    USABLE_SCORES,
    unpivot,
    histogram,
    pretrained_model_ctes,
    ranking_metrics,
    threshold_grid,
)

_GRID = threshold_grid(USABLE_SCORES)
# Placeholder rows with null scores affect no counts, but give an empty cohort a zero-filled grid.
_HELD_OUT_GRID = threshold_grid(
    f"(FROM {USABLE_SCORES} UNION ALL BY NAME SELECT unnest(['validation', 'test']) AS cohort)"
)
_CURVE = f"""(
    SELECT DISTINCT cohort, score AS threshold,
           (sum(target) OVER falling)::BIGINT AS tp, (sum(1 - target) OVER falling)::BIGINT AS fp,
           sum(target) OVER whole AS n_default, sum(1 - target) OVER whole AS n_repaid
    FROM {USABLE_SCORES}
    WINDOW whole AS (PARTITION BY cohort), falling AS (PARTITION BY cohort ORDER BY score DESC))"""
_WITH_FORM = f"{USABLE_SCORES} JOIN (SELECT * EXCLUDE (target) FROM {LABELLED}) USING (sk_id_curr)"

RANKING_METRICS = f"""
SELECT cohort, coalesce(n_rows, 0) AS n_rows, n_all - coalesce(n_rows, 0) AS n_skipped,
       coalesce(n_default, 0) AS n_default, roc_auc, average_precision, brier,
       default_rate AS prevalence
FROM (SELECT cohort, count(*) AS n_all FROM past_scores GROUP BY cohort)
LEFT JOIN {ranking_metrics(USABLE_SCORES, "cohort")} USING (cohort)"""

ROC_CURVE_POINTS = f"""
SELECT cohort, threshold, tp, fp, tp / nullif(n_default, 0) AS tpr, fp / nullif(n_repaid, 0) AS fpr
FROM {_CURVE}"""

PRECISION_RECALL_POINTS = f"""
SELECT cohort, threshold, tp + fp AS n_flagged, tp / n_flagged AS "precision",
       coalesce(tp / nullif(n_default, 0), 0) AS recall,
       2 * "precision" * recall / ("precision" + recall + 1e-12) AS f1
FROM {_CURVE}"""

RELIABILITY_CURVE = f"""
WITH sorted AS (SELECT cohort, list(score ORDER BY score) scores FROM {USABLE_SCORES} GROUP BY ALL),
edges AS (
    SELECT cohort, [scores[j * (len(scores) - 1) // 10 + 1] FOR j IN range(1, 10)] AS edges
    FROM sorted)
SELECT cohort, (1 + len([edge FOR edge IN edges IF edge < score]))::INTEGER AS bin,
       count(*) AS n_rows, avg(score) AS mean_score, avg(target) AS default_rate
FROM {USABLE_SCORES} JOIN edges USING (cohort) GROUP BY cohort, bin"""

_TEST_SCORES = (
    f"(SELECT target, score AS value FROM {USABLE_SCORES} WHERE cohort = 'test')"
)
SCORE_DISTRIBUTION_BY_CLASS = f"SELECT * FROM {histogram(_TEST_SCORES, 'target')}"

CONFUSION_MATRIX_AT_THRESHOLD = f"""
SELECT cohort, actual, predicted,
       count(*) FILTER (target = actual AND (score >= 0.5)::INTEGER = predicted) AS n_rows,
       n_rows / count(*) AS share
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
      FROM {USABLE_SCORES})
GROUP BY cohort, actual, predicted"""

COST_THRESHOLD_SWEEP = f"""
SELECT cohort, k, threshold, fn, fp, 10 * fn + fp AS cost,
       cost / nullif(min(cost) OVER (PARTITION BY cohort), 0) AS relative_cost,
       row_number() OVER (PARTITION BY cohort ORDER BY cost, k) = 1 AS is_best
FROM {_GRID}"""

OPERATING_POINT_BY_COST_RATIO = f"""
WITH chosen AS (
    SELECT cost_fn, k, cost_fn * fn + fp AS validation_cost
    FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS cost_fn FROM {_HELD_OUT_GRID})
    WHERE cohort = 'validation'
    QUALIFY row_number() OVER (PARTITION BY cost_fn ORDER BY validation_cost, k) = 1)
SELECT cost_fn, threshold, validation_cost, tp, fp, fn, tn, cost_fn * fn + fp AS test_cost,
       {DECISION_QUALITY}
FROM chosen JOIN {_HELD_OUT_GRID} USING (k) WHERE cohort = 'test'"""

_SEGMENT_SCORES = f"""(
    SELECT *, value AS level FROM {unpivot(_WITH_FORM, SEGMENT_COLUMNS, "VARCHAR", "target, score")}
    WHERE value IS NOT NULL)"""
SEGMENT_SCORE_QUALITY = f"""
SELECT feature, level, n_rows, default_rate, mean_score, brier, roc_auc
FROM {ranking_metrics(_SEGMENT_SCORES, "feature, level")} WHERE n_rows >= 100"""

GROUP_FAIRNESS_REVIEW = f"""
WITH members AS (
    SELECT feature AS attribute, coalesce(value, 'Missing') AS level, target, score,
           (SELECT threshold FROM ({COST_THRESHOLD_SWEEP}) WHERE is_best AND cohort = 'validation')
               AS threshold
    FROM {unpivot(_WITH_FORM, PROTECTED_COLUMNS, "VARCHAR", "cohort, target, score")}
    WHERE cohort = 'test'),
rates AS (
    SELECT attribute, level, threshold, count(*) AS n_rows, avg(target) AS default_rate,
           avg((score < threshold)::INTEGER) AS approval_rate,
           avg((score >= threshold)::INTEGER) FILTER (target = 1) AS recall,
           avg((score >= threshold)::INTEGER) FILTER (target = 0) AS false_positive_rate
    FROM members GROUP BY ALL)
SELECT *, approval_rate / nullif(first(approval_rate) OVER largest_first, 0) AS approval_ratio
FROM rates WINDOW largest_first AS (PARTITION BY attribute ORDER BY n_rows DESC, level)"""

EVALUATE_SAVED_MODEL = f"""
WITH {pretrained_model_ctes("application_train", "sk_id_curr")},
scored AS MATERIALIZED (
    SELECT cohort, a.target, probability_default AS score
    FROM chances JOIN application_train a USING (sk_id_curr) JOIN past_scores USING (sk_id_curr)),
rules AS (
    SELECT 'cost_optimal' AS rule, first(threshold ORDER BY 10 * fn + fp, k) AS threshold
    FROM {threshold_grid("scored")} WHERE cohort = 'validation' GROUP BY cohort
    UNION ALL
    SELECT 'base_rate', avg(target) FROM scored WHERE cohort = 'validation' GROUP BY cohort),
counts AS (
    SELECT cohort, rule, threshold, {CONFUSION}
    FROM (SELECT *, 'test' AS cohort FROM rules) JOIN scored USING (cohort) GROUP BY ALL)
SELECT rule, threshold, tp, fp, fn, tn, {DECISION_QUALITY}, roc_auc, average_precision, brier
FROM counts JOIN {ranking_metrics("scored", "cohort")} USING (cohort)"""
