"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import DoubleType, NumericType, StringType

from riskloom.sources.schemas import ID_COLUMNS, NON_FEATURE_COLUMNS, SCHEMAS


def columns_of_type(table: str, data_type: type) -> list[str]:
    """Return the columns of ``data_type`` in a table's schema, excluding IDs and the target."""
    fields = (
        field for field in SCHEMAS[table] if isinstance(field.dataType, data_type)
    )
    return [
        field.name
        for field in fields
        if field.name not in (*ID_COLUMNS, *NON_FEATURE_COLUMNS)
    ]


def nan_to_null(table: str) -> str:
    """Build a table expression that replaces NaN with null in the double feature columns."""
    exprs = (
        f"if(isnan({name}), NULL, {name}) AS {name}"
        for name in columns_of_type(table, DoubleType)
    )
    replacements = ", ".join(exprs)
    return (
        f"(SELECT * REPLACE ({replacements}) FROM {table})" if replacements else table
    )


def cleaned_applications(table: str) -> str:
    """Build a subquery that replaces NaN and sentinel values with null in an application table."""
    return f"""(
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed,
                      nullif(code_gender, 'XNA') AS code_gender,
                      nullif(name_family_status, 'Unknown') AS name_family_status),
           coalesce(t.days_employed = 365243, false)::INTEGER AS days_employed_anom
    FROM {nan_to_null(table)} t)"""


def unpivot(
    source: str, columns: Iterable[str], data_type: str = "DOUBLE", keep: str = ""
) -> str:
    """Build a subquery that unpivots ``columns`` into ``(keep, feature, value)`` rows."""
    pairs = ", ".join(
        f"{{'feature': '{name}', 'value': {name}::{data_type}}}" for name in columns
    )
    return f"(SELECT {keep and keep + ','} unnest([{pairs}], recursive := true) FROM {source})"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def ranking_metrics(source: str, group_by: str) -> str:
    """Build a subquery that computes score metrics per group.

    ROC-AUC is derived from mid-ranks, and average precision from the precision at each positive row.
    """
    return f"""(
    SELECT {group_by}, count(*) AS n_rows, sum(target)::BIGINT AS n_default,
           (sum(target * mid_rank) - n_default * (n_default + 1) / 2)
               / nullif(n_default * (n_rows - n_default), 0) AS roc_auc,
           avg(precision_here) FILTER (target = 1) AS average_precision,
           avg(pow(score - target, 2)) AS brier, avg(score) AS mean_score,
           avg(target) AS default_rate
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                 avg(target) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision_here
          FROM {source} WINDOW rising AS (PARTITION BY {group_by} ORDER BY score))
    GROUP BY {group_by})"""


def histogram(source: str, group_by: str) -> str:
    """Build a subquery that counts ``value`` in 50 equal-width bins over each group's range."""
    return f"""(
    WITH given AS (SELECT * FROM {source} WHERE value IS NOT NULL),
    spans AS (
        SELECT {group_by}, count(*) AS n,
               min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
               max(value) + if(min(value) = max(value), 0.5, 0) AS hi
        FROM given GROUP BY ALL),
    counts AS (
        SELECT {group_by}, least(50, floor(50 * (value - lo) / (hi - lo)) + 1) AS bin, count(*) AS found
        FROM given JOIN spans USING ({group_by}) GROUP BY ALL)
    SELECT {group_by}, bin::INTEGER AS bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_start,
           coalesce(found, 0) AS n_rows, n_rows / (n * (hi - lo) / 50) AS density
    FROM (SELECT *, unnest(range(1, 51)) AS bin FROM spans) LEFT JOIN counts USING ({group_by}, bin))"""


FORM_NUMERIC_COLUMNS = columns_of_type("application_train", NumericType)
FORM_STRING_COLUMNS = columns_of_type("application_train", StringType)
LABELLED = cleaned_applications("application_train")
NEW = cleaned_applications("new_applications")

STATISTICS = {
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
    "sum": "coalesce(sum({}), 0)",
    "std": "stddev_samp({})",
}

RATIOS = {
    "credit_income_ratio": "amt_credit / nullif(amt_income_total, 0)",
    "annuity_income_ratio": "amt_annuity / nullif(amt_income_total, 0)",
    "credit_term": "amt_annuity / nullif(amt_credit, 0)",
    "employed_to_age": "days_employed / nullif(days_birth, 0)",
    "income_per_person": "amt_income_total / nullif(cnt_fam_members, 0)",
    "goods_credit_ratio": "amt_goods_price / nullif(amt_credit, 0)",
}
RATIO_COLUMNS = ", ".join(
    f"if(isfinite({sql}), {sql}, NULL) AS {n}" for n, sql in RATIOS.items()
)

PAYMENTS = f"""(
    SELECT *, days_entry_payment - days_instalment AS delay,
           amt_instalment - amt_payment AS payment_diff,
           amt_payment / nullif(amt_instalment, 0) AS payment_ratio,
           if(delay < 0, 0, delay) AS dpd, if(delay > 0, 0, -delay) AS dbd,
           coalesce(delay > 0, false)::INTEGER AS late
    FROM {nan_to_null("installments_payments")})"""

PAYMENT_STATISTICS = {
    f"ins_{column}_{name}": sql.format(column)
    for column in (
        *columns_of_type("installments_payments", NumericType),
        *("payment_diff", "payment_ratio", "dpd", "dbd", "late"),
    )
    for name, sql in STATISTICS.items()
}

PAYMENT_FEATURES = f"""(
    SELECT sk_id_curr, count(*) AS ins_count,
           {", ".join(f"{sql}::DOUBLE AS {name}" for name, sql in PAYMENT_STATISTICS.items())}
    FROM {PAYMENTS} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr)"""

LABELLED_PAYMENT_CELLS = unpivot(
    f"application_train LEFT JOIN {PAYMENT_FEATURES} USING (sk_id_curr)",
    ["ins_count", *PAYMENT_STATISTICS],
    keep="target",
)

REPAYMENT_MEASURES = """
    count(*) AS n_installments, avg(late) AS late_share, avg(dpd) AS dpd_mean,
    stddev_samp(dpd) AS dpd_std, max(dpd) AS dpd_max, coalesce(sum(amt_payment), 0) AS amt_paid"""

USABLE_SCORES = (
    "(SELECT * FROM past_scores WHERE target IN (0, 1) AND score BETWEEN 0 AND 1)"
)

CONFUSION = """
    count(*) FILTER (score >= threshold AND target = 1) AS tp,
    count(*) FILTER (score >= threshold AND target = 0) AS fp,
    count(*) FILTER (score < threshold AND target = 1) AS fn,
    count(*) FILTER (score < threshold AND target = 0) AS tn"""

DECISION_QUALITY = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1"""


def threshold_grid(source: str) -> str:
    """Build a subquery of confusion counts per cohort at each threshold from 0.01 to 0.99."""
    return f"""(
    SELECT cohort, k::INTEGER AS k, threshold, {CONFUSION}
    FROM (SELECT *, k / 100 AS threshold FROM (SELECT *, unnest(range(1, 100)) AS k FROM {source}))
    GROUP BY cohort, k, threshold)"""


def pretrained_model_ctes(table: str, key: str) -> str:
    """Build CTEs that score applications by evaluating each leaf of ``saved_model``.

    ``inputs`` holds each row's feature values, ``players`` whether it meets all split conditions
    for a feature on the path to a leaf, and ``chances`` its probability of default.
    """
    features_sql = f"""(
        SELECT *, {RATIOS["credit_term"]} AS credit_term
        FROM {cleaned_applications(table)}
        LEFT JOIN (SELECT sk_id_curr, avg(late) AS ins_late_mean FROM {PAYMENTS} GROUP BY ALL)
            USING (sk_id_curr)
        LEFT JOIN (SELECT sk_id_curr, count(*) FILTER (credit_active = 'Active') buro_active_count
                   FROM bureau GROUP BY ALL) USING (sk_id_curr))"""
    features = [
        *FORM_NUMERIC_COLUMNS,
        "credit_term",
        "ins_late_mean",
        "buro_active_count",
    ]
    return f"""
tests AS (SELECT leaf_id, unnest(tests, recursive := true) FROM saved_model),
inputs AS (
    SELECT {key}, feature, value
    FROM (SELECT {key}, unnest((SELECT list(DISTINCT feature) FROM tests)) AS feature FROM {table})
    LEFT JOIN {unpivot(features_sql, features, keep=key)} USING ({key}, feature)
    WHERE feature IS NOT NULL),
players AS (
    SELECT {key}, leaf_id, feature, product(share) AS share,
           bool_and(coalesce((value < cut) = below, if_null))::INTEGER AS passed
    FROM inputs JOIN (FROM tests WHERE COLUMNS(*) IS NOT NULL) USING (feature) GROUP BY ALL),
chances AS (
    SELECT {key}, 1 / (1 + exp(-sum(leaf_value::DECIMAL(30, 18))::DOUBLE)) AS probability_default,
           if(probability_default >= 0.5, 'review/decline', 'approve') AS decision
    FROM (SELECT {key}, unnest((SELECT list(leaf_id) FROM saved_model)) AS leaf_id FROM {table})
    ANTI JOIN (FROM players WHERE passed = 0) USING ({key}, leaf_id)
    JOIN saved_model USING (leaf_id) GROUP BY {key})"""
