"""DuckDB SQL reference queries for :mod:`riskloom.plans.quality`."""

from __future__ import annotations

from riskloom.plans.common_sql import (
    FORM_NUMERIC_COLUMNS,
    FORM_STRING_COLUMNS,
    LABELLED,
    NEW,
    unpivot,
    union_all,
    nan_to_null,
)
from riskloom.sources.schemas import HISTORY_SCHEMAS, SCHEMAS

_STORED = nan_to_null("application_train")
_KINDS = """(
    SELECT column_name,
           CASE column_type WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'text' ELSE 'int' END
               AS kind
    FROM (DESCRIBE application_train))"""
_SENTINEL_TESTS = {
    "days_employed": "days_employed = 365243",
    "code_gender": "code_gender = 'XNA'",
    "name_family_status": "name_family_status = 'Unknown'",
}
_COLUMN_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, n_rows - count({name}) AS n_missing,
               count(DISTINCT {name}) AS n_distinct,
               count(*) FILTER ({_SENTINEL_TESTS.get(name, "false")}) AS n_sentinel
        FROM {_STORED}"""
    for name in SCHEMAS["application_train"].names
)
_GAPS = f"""(
    SELECT feature AS column_name, count(*) AS n_rows, n_rows - count(value) AS n_missing
    FROM {unpivot(_STORED, SCHEMAS["application_train"].names, "VARCHAR")} GROUP BY feature)"""

DATA_OVERVIEW = f"""
SELECT count(*) AS n_rows, (SELECT count(*) FROM {_KINDS})::INTEGER AS n_cols,
       count(*) FILTER (target = 0) AS n_repaid, count(*) FILTER (target = 1) AS n_default,
       n_default / nullif(n_rows, 0) AS default_rate,
       (SELECT count(*) FROM {_GAPS} WHERE n_missing > 0)::INTEGER AS n_cols_with_missing,
       (SELECT count(*) FROM {_KINDS} WHERE kind = 'float')::INTEGER AS n_float_cols,
       (SELECT count(*) FROM {_KINDS} WHERE kind = 'int')::INTEGER AS n_int_cols,
       (SELECT count(*) FROM {_KINDS} WHERE kind = 'text')::INTEGER AS n_text_cols
FROM application_train"""

DATA_QUALITY_REPORT = f"""
SELECT column_name, kind, n_missing, 100 * n_missing / n_rows AS pct_missing, n_distinct,
       n_distinct <= 1 AS is_constant, n_sentinel, 100 * n_sentinel / n_rows AS pct_sentinel
FROM ({_COLUMN_COUNTS}) JOIN {_KINDS} USING (column_name)"""

APPLICATION_RULE_CHECKS = f"""
SELECT *, n_rows = 0 AS passed FROM (
    SELECT 'id_is_unique' AS rule, 'sk_id_curr' AS column_name,
           count(*) - count(DISTINCT sk_id_curr) AS n_rows
    FROM application_train
    UNION ALL
    SELECT 'no_row_repeats', '', count(*) - count(DISTINCT t) FROM {_STORED} t
    UNION ALL
    SELECT 'target_is_0_or_1', 'target', count(*) - count(*) FILTER (target IN (0, 1))
    FROM application_train
    UNION ALL
    SELECT 'day_is_not_positive', feature, count(*) FILTER (value > 0 AND value <> 365243)
    FROM {unpivot(_STORED, (name for name in FORM_NUMERIC_COLUMNS if name.startswith("days_")))}
    GROUP BY feature)"""

MISSING_VALUE_RANKING = f"""
SELECT (row_number() OVER (ORDER BY n_missing DESC, column_name))::INTEGER AS rank, column_name,
       n_missing, 100 * n_missing / n_rows AS pct_missing,
       (count(*) OVER ())::INTEGER AS n_cols_with_missing
FROM {_GAPS} WHERE n_missing > 0 QUALIFY rank <= 35"""

MISSING_SHARE_BUCKETS = f"""
SELECT bucket, count(column_name)::INTEGER AS n_columns
FROM (SELECT unnest(['complete', '0-20', '20-40', '40-60', '60-80', '80-100']) AS bucket)
LEFT JOIN (
    SELECT column_name,
           CASE WHEN n_missing = 0 THEN 'complete' WHEN 5 * n_missing < n_rows THEN '0-20'
                WHEN 5 * n_missing < 2 * n_rows THEN '20-40'
                WHEN 5 * n_missing < 3 * n_rows THEN '40-60'
                WHEN 5 * n_missing < 4 * n_rows THEN '60-80' ELSE '80-100' END AS bucket
    FROM {_GAPS}) USING (bucket)
GROUP BY bucket"""

KEY_INTEGRITY_CHECK = union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS n_rows,
               n_rows - count({key}) AS n_null_keys, count(DISTINCT {key}) AS n_keys,
               (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) n FROM {table} GROUP BY {key}))
                   AS max_rows_per_key,
               n_keys = n_rows AS key_is_unique, n_rows - count(DISTINCT t) AS n_duplicate_rows
        FROM {nan_to_null(table)} t"""
    for table in ("application_train", *HISTORY_SCHEMAS)
    for key in ["sk_id_bureau" if table == "bureau_balance" else "sk_id_curr"]
)

_KNOWN = "(SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM new_applications)"


def _coverage(table: str) -> str:
    applicant_source = table
    matched_rows = f"{table} SEMI JOIN {_KNOWN} USING (sk_id_curr)"
    if table == "bureau_balance":
        applicant_source = "bureau SEMI JOIN bureau_balance USING (sk_id_bureau)"
        matched_credits = f"(FROM bureau SEMI JOIN {_KNOWN} USING (sk_id_curr))"
        matched_rows = (
            f"bureau_balance SEMI JOIN {matched_credits} USING (sk_id_bureau)"
        )
    return f"""
    SELECT '{table}' AS table_name, count(covered) AS n_covered, n_covered / count(*) AS coverage,
           avg(target) FILTER (covered) AS default_rate_covered,
           avg(target) FILTER (covered IS NULL) AS default_rate_uncovered,
           (SELECT count(*) FROM {table}) AS n_rows,
           (SELECT count(*) FROM {table}) - (SELECT count(*) FROM {matched_rows}) AS n_unmatched_rows
    FROM application_train
    LEFT JOIN (SELECT DISTINCT sk_id_curr, true AS covered FROM {applicant_source}) USING (sk_id_curr)"""


HISTORY_COVERAGE = union_all(map(_coverage, HISTORY_SCHEMAS))


def _level_counts(source: str, name: str) -> str:
    return f"""
    SELECT feature, coalesce(value, 'Missing') AS level, count(*) AS {name}
    FROM {unpivot(source, FORM_STRING_COLUMNS, "VARCHAR")} GROUP BY ALL"""


UNSEEN_LEVEL_REPORT = f"""
WITH levels AS (
    SELECT feature, level, n_new, coalesce(n_seen, 0) AS n_train
    FROM ({_level_counts(NEW, "n_new")})
    FULL JOIN ({_level_counts(LABELLED, "n_seen")}) USING (feature, level)
    WHERE 100 * n_train < (SELECT count(*) FROM application_train))
SELECT *, if(n_train = 0, 'unseen', 'rare') AS status,
       max(n_train) OVER (PARTITION BY feature) > 0 AS pooled
FROM levels QUALIFY n_new > 0"""
