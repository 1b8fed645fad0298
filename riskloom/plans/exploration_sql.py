"""DuckDB reference queries for :mod:`riskloom.plans.exploration`."""

from __future__ import annotations

from riskloom.operators.segments import SEGMENT_COLUMNS
from riskloom.plans.common_sql import (
    FORM_NUMERIC_COLUMNS,
    FORM_STRING_COLUMNS,
    LABELLED,
    LABELLED_PAYMENT_CELLS,
    PAYMENTS,
    unpivot,
    histogram,
    ranking_metrics,
    nan_to_null,
)
from riskloom.sources.schemas import HOUSING_COLUMNS, RATINGS

_STORED = nan_to_null("application_train")
_YEARS = ("age_years", "years_employed")
_WITH_YEARS = f"""(
    SELECT *, -days_birth / 365.25::DOUBLE AS age_years,
           -days_employed / 365.25::DOUBLE AS years_employed
    FROM {LABELLED})"""
_CAPPED = f"""(
    SELECT * REPLACE (if(amt_income_total > cap, cap, amt_income_total) AS amt_income_total)
    FROM (SELECT *, quantile_cont(amt_income_total, 0.99::DOUBLE) OVER () AS cap
          FROM {_WITH_YEARS}))"""


def _correlation(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = " AND ".join(
        f"min({name}) {non_null_filter} < max({name}) {non_null_filter}"
        for name in (x, y)
    )
    return f"count(*) {non_null_filter} AS n_rows, if({has_variance}, corr({x}, {y}), NULL) AS correlation"


NUMERIC_SUMMARY = f"""
SELECT feature, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.99) AS p99, max(value) AS max
FROM {unpivot(_STORED, FORM_NUMERIC_COLUMNS)} GROUP BY feature"""

_CHARTED = unpivot(
    _CAPPED, ("amt_income_total", "amt_credit", "amt_annuity", *RATINGS, *_YEARS)
)
NUMERIC_HISTOGRAMS = f"SELECT * EXCLUDE (density) FROM {histogram(_CHARTED, 'feature')}"

CLASS_DENSITY_CURVES = f"""
WITH given AS (
    FROM {unpivot(_WITH_YEARS, (*RATINGS, "age_years"), keep="target")} WHERE value IS NOT NULL),
curves AS (
    SELECT feature, target, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
           min(value) - 3 * bandwidth AS lo, max(value) + 3 * bandwidth AS hi
    FROM given GROUP BY feature, target HAVING min(value) < max(value)),
points AS (SELECT *, unnest(range(200))::INTEGER AS point FROM curves)
SELECT feature, target, point, x, bandwidth,
       avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM points) JOIN given USING (feature, target)
GROUP BY feature, target, point, x, bandwidth"""

AMOUNT_BOX_STATISTICS = f"""
WITH given AS (FROM {unpivot(_CAPPED, ("amt_income_total", "amt_credit"))}),
boxes AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
    FROM given GROUP BY feature)
SELECT feature, count(value) AS n_values, q1, median, q3,
       least(min(value) FILTER (value >= lo), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= hi), q3) AS whisker_high,
       count(*) FILTER (value < lo) AS n_below, count(*) FILTER (value > hi) AS n_above
FROM given JOIN boxes USING (feature) GROUP BY feature, q1, median, q3"""

SEGMENT_DEFAULT_RATES = f"""
SELECT *, default_rate > (SELECT sum(target) / count(*) FROM application_train) AS above_overall,
       (row_number() OVER (PARTITION BY feature ORDER BY default_rate DESC, level))::INTEGER AS rank
FROM (SELECT feature, value AS level, count(*) AS n_rows, sum(target) / n_rows AS default_rate
      FROM {unpivot(LABELLED, SEGMENT_COLUMNS, "VARCHAR", "target")}
      WHERE value IS NOT NULL GROUP BY feature, value HAVING n_rows >= 100)"""

MISSINGNESS_VS_DEFAULT = f"""
SELECT feature, count(*) - count(value) AS n_missing, 100 * n_missing / count(*) AS pct_missing,
       avg(target) FILTER (value IS NULL) AS default_rate_missing,
       avg(target) FILTER (value IS NOT NULL) AS default_rate_present, avg(target) AS overall_rate
FROM {unpivot(_STORED, FORM_NUMERIC_COLUMNS + FORM_STRING_COLUMNS, "VARCHAR", "target")}
GROUP BY feature HAVING n_missing > 0"""

TARGET_CORRELATIONS = f"""
SELECT (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature))::INTEGER AS rank, *
FROM (SELECT feature, {_correlation("value", "target")}
      FROM {unpivot(_WITH_YEARS, (*FORM_NUMERIC_COLUMNS, *_YEARS), keep="target")} GROUP BY feature)
WHERE correlation IS NOT NULL QUALIFY rank <= 20"""

SINGLE_FEATURE_RANKING_POWER = f"""
WITH given AS (
    SELECT feature, target, value AS score FROM {unpivot(LABELLED, FORM_NUMERIC_COLUMNS, keep="target")})
SELECT feature, coalesce(n_rows, 0) AS n_rows, coalesce(n_default, 0) AS n_default, roc_auc
FROM (SELECT DISTINCT feature FROM given)
LEFT JOIN {ranking_metrics("(FROM given WHERE score IS NOT NULL)", "feature")} USING (feature)"""

REDUNDANT_HOUSING_COLUMNS = f"""
WITH given AS (FROM {unpivot(_STORED, HOUSING_COLUMNS, keep="sk_id_curr")})
SELECT a.feature AS column_a, b.feature AS column_b, {_correlation("a.value", "b.value")}
FROM given a JOIN given b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
GROUP BY a.feature, b.feature"""

HISTORY_FEATURE_CORRELATIONS = f"""
SELECT feature, {_correlation("value", "target")} FROM {LABELLED_PAYMENT_CELLS} GROUP BY feature"""

DEFAULT_RATE_BY_LATE_PAYMENT_SHARE = f"""
SELECT coalesce(ceil(10 * n_late / n), -1)::INTEGER AS band, count(*) AS n_applicants,
       sum(target)::BIGINT AS n_default, avg(target) AS default_rate,
       avg(n_late / n) AS mean_late_share
FROM application_train
LEFT JOIN (SELECT sk_id_curr, count(*) AS n, sum(late) AS n_late FROM {PAYMENTS} GROUP BY ALL)
    USING (sk_id_curr)
GROUP BY band"""
