"""DuckDB SQL reference queries for :mod:`riskloom.plans.preparation`."""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.plans.common_sql import (
    FORM_NUMERIC_COLUMNS,
    FORM_STRING_COLUMNS,
    LABELLED,
    LABELLED_PAYMENT_CELLS,
    NEW,
    RATIO_COLUMNS,
    RATIOS,
    unpivot,
)


def _numeric_inputs(columns: Sequence[str]) -> str:
    """Build CTEs; ``inputs`` has new applications' values and missing flags, raw and standardised."""

    def impute_with_flags(source: str) -> str:
        return f"""(
        SELECT *, 'value' AS kind, coalesce(value, median) AS filled
        FROM {source} JOIN medians USING (feature) WHERE median IS NOT NULL
        UNION ALL
        SELECT *, 'missing', (value IS NULL)::DOUBLE
        FROM {source} JOIN medians USING (feature) WHERE has_gaps)"""

    return f"""
train_numbers AS (FROM {unpivot(f"(SELECT *, {RATIO_COLUMNS} FROM {LABELLED})", columns)}),
new_numbers AS (
    FROM {unpivot(f"(SELECT *, {RATIO_COLUMNS} FROM {NEW})", columns, keep="submission_id")}),
medians AS (
    SELECT feature, median(value) AS median, count(value) < count(*) AS has_gaps
    FROM train_numbers GROUP BY feature),
scales AS (
    SELECT feature, kind, avg(filled) AS center,
           if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM {impute_with_flags("train_numbers")} GROUP BY feature, kind),
inputs AS (
    SELECT *, (filled - center) / scale AS z
    FROM {impute_with_flags("new_numbers")} JOIN scales USING (feature, kind))"""


_ENCODING = f"""
train_levels AS (
    SELECT feature, coalesce(value, 'Missing') AS level,
           100 * count(*) >= (SELECT count(*) FROM application_train) AS is_kept
    FROM {unpivot(LABELLED, FORM_STRING_COLUMNS, "VARCHAR")} GROUP BY feature, level),
slots AS (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS own_slot
    FROM train_levels WHERE is_kept),
blocks AS (
    SELECT feature, count(*) FILTER (is_kept) AS n_kept, NOT bool_and(is_kept) AS pooled
    FROM train_levels GROUP BY feature),
new_levels AS (
    FROM (SELECT submission_id, feature, coalesce(value, 'Missing') AS level
          FROM {unpivot(NEW, FORM_STRING_COLUMNS, "VARCHAR", "submission_id")})
    JOIN blocks USING (feature) LEFT JOIN slots USING (feature, level))"""

MEDIAN_IMPUTE_WITH_FLAGS = f"""
WITH {_numeric_inputs(FORM_NUMERIC_COLUMNS)}
SELECT submission_id, feature, filled AS value,
       if(has_gaps, (inputs.value IS NULL)::INTEGER, NULL) AS was_missing
FROM inputs WHERE kind = 'value'"""

STANDARDIZE_FEATURES = f"""
WITH {_numeric_inputs(FORM_NUMERIC_COLUMNS)}
SELECT submission_id, feature, center, scale, z FROM inputs WHERE kind = 'value'"""

ONEHOT_ENCODE_RARE_LEVELS = f"""
WITH {_ENCODING}
SELECT submission_id, feature,
       CASE WHEN own_slot NOTNULL THEN 'level' WHEN pooled THEN 'infrequent' ELSE 'none' END kind,
       if(own_slot NOTNULL, level, NULL) AS level,
       coalesce(own_slot, if(pooled, n_kept, NULL))::INTEGER AS slot,
       (n_kept + pooled::INTEGER)::INTEGER AS width
FROM new_levels"""

PREPARE_MODEL_MATRIX = f"""
WITH {_numeric_inputs([*FORM_NUMERIC_COLUMNS, "days_employed_anom", *RATIOS])}, {_ENCODING}
SELECT submission_id, feature, kind, '' AS level, z AS value FROM inputs
UNION ALL
SELECT submission_id, feature, 'level', slots.level, (slots.level = new_levels.level)::DOUBLE
FROM new_levels JOIN slots USING (feature)
UNION ALL
SELECT submission_id, feature, 'infrequent', '', (own_slot IS NULL)::DOUBLE
FROM new_levels WHERE pooled"""

HISTORY_FEATURE_MEDIANS = f"""
SELECT feature, count(*) - count(value) AS n_missing, n_missing > 0 AS needs_flag,
       median(value) AS median
FROM {LABELLED_PAYMENT_CELLS} GROUP BY feature"""
