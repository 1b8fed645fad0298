"""DuckDB reference queries for each stream's output table after all input is processed."""

from riskloom.plans.common_sql import (
    PAYMENTS,
    REPAYMENT_MEASURES,
    USABLE_SCORES,
    ranking_metrics,
    nan_to_null,
)
from riskloom.plans.evaluation_sql import COST_THRESHOLD_SWEEP
from riskloom.plans.loading_sql import CLASSIFIED_LINES
from riskloom.plans.scoring_sql import SCORE_WITH_SAVED_MODEL

STREAM_LOAD_APPLICATION_FILES = f"""
SELECT file_name, status, count(*) AS n_lines, min(line_no) AS first_line_no
FROM {CLASSIFIED_LINES} GROUP BY ALL"""

STREAM_INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr, {REPAYMENT_MEASURES} FROM {PAYMENTS} WHERE sk_id_curr IS NOT NULL GROUP BY ALL"""

STREAM_SCORE_APPLICATIONS = SCORE_WITH_SAVED_MODEL

STREAM_LATEST_DECISIONS = f"""
SELECT sk_id_curr, submission_id, n_submissions, probability_default, decision
FROM (SELECT sk_id_curr, count(*) AS n_submissions,
             last(submission_id ORDER BY submitted_at, submission_id) AS submission_id
      FROM new_applications GROUP BY sk_id_curr)
JOIN ({SCORE_WITH_SAVED_MODEL}) USING (sk_id_curr, submission_id)"""

STREAM_DAILY_INTAKE_QUALITY = f"""
SELECT submitted_at::DATE AS day, count(*) AS n_submissions,
       count(*) - count(sk_id_curr) AS n_no_id,
       count(*) FILTER (days_employed = 365243) AS n_employed_sentinel,
       avg((ext_source_1 IS NULL)::INTEGER) AS missing_ext_source_1,
       avg((ext_source_2 IS NULL)::INTEGER) AS missing_ext_source_2,
       avg((ext_source_3 IS NULL)::INTEGER) AS missing_ext_source_3, avg(amt_credit) AS mean_credit
FROM {nan_to_null("new_applications")} GROUP BY day"""

STREAM_SCORE_MONITOR = f"""
SELECT cohort, n_rows, default_rate, mean_score, brier, threshold AS best_threshold, fn, fp, cost
FROM {ranking_metrics(USABLE_SCORES, "cohort")} JOIN ({COST_THRESHOLD_SWEEP}) USING (cohort) WHERE is_best
"""
