"""DuckDB SQL reference queries for :mod:`riskloom.plans.features`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import NumericType, StringType

from riskloom.operators.history import REQUEST_DATES
from riskloom.plans.common_sql import (
    LABELLED,
    PAYMENT_FEATURES,
    PAYMENTS,
    RATIO_COLUMNS,
    REPAYMENT_MEASURES,
    STATISTICS,
    unpivot,
    columns_of_type,
    union_all,
    nan_to_null,
)


def _rows_with_applicant_id(table: str) -> str:
    return f"(FROM {nan_to_null(table)} WHERE sk_id_curr IS NOT NULL)"


def _count(source: str, name: str, condition: str = "true") -> str:
    return f"""
    SELECT sk_id_curr, '{name}' AS feature, '' AS level,
           (count(*) FILTER ({condition}))::DOUBLE AS value
    FROM {source} GROUP BY sk_id_curr"""


def _unpivot_numeric(source: str, columns: Iterable[str]) -> str:
    return f"(SELECT *, '' AS level FROM {unpivot(source, columns, keep='sk_id_curr')})"


def _statistics(
    source: str, prefix: str, names: Iterable[str] = tuple(STATISTICS)
) -> str:
    stat_structs = ", ".join(
        f"{{'stat': '{n}', 'result': {STATISTICS[n].format('value')}}}" for n in names
    )
    return f"""
    SELECT sk_id_curr, '{prefix}_' || feature || '_' || stat, level, result
    FROM (SELECT sk_id_curr, feature, level, unnest([{stat_structs}], recursive := true)
          FROM {source} GROUP BY sk_id_curr, feature, level)"""


def _unpivot_categorical(table: str) -> str:
    return unpivot(
        _rows_with_applicant_id(table),
        columns_of_type(table, StringType),
        "VARCHAR",
        "sk_id_curr",
    )


def _shares(source: str, key: str, levels: str = "") -> str:
    """Build SQL for each level's relative frequency per key, using all levels by default."""
    levels = (
        levels
        or f"(SELECT DISTINCT feature, value AS level FROM {source} WHERE value NOTNULL)"
    )
    return f"""(
    SELECT {key}, feature, level, avg((value = level)::INTEGER) AS value
    FROM {source} JOIN {levels} USING (feature) GROUP BY ALL)"""


def _rates(table: str, prefix: str, levels: str = "") -> str:
    shares = _shares(_unpivot_categorical(table), "sk_id_curr", levels)
    return f"SELECT sk_id_curr, '{prefix}_' || feature || '_rate', level, value FROM {shares}"


def _statement_features(table: str, prefix: str, statistics: Iterable[str]) -> str:
    source = _rows_with_applicant_id(table)
    numeric_stats = _statistics(
        _unpivot_numeric(source, columns_of_type(table, NumericType)),
        prefix,
        statistics,
    )
    return union_all(
        [_count(source, f"{prefix}_count"), numeric_stats, _rates(table, prefix)]
    )


CLEAN_APPLICATION_SENTINELS = f"""
SELECT sk_id_curr, days_employed, days_employed_anom, code_gender, name_family_status,
       organization_type
FROM {LABELLED}"""

APPLICATION_RATIO_FEATURES = f"SELECT sk_id_curr, {RATIO_COLUMNS} FROM {LABELLED}"

INSTALLMENT_PAYMENT_BEHAVIOUR = f"""
SELECT sk_id_prev, sk_id_curr, num_instalment_number, payment_diff, payment_ratio, dpd, dbd, late
FROM {PAYMENTS}"""

INSTALLMENT_FEATURES = f"SELECT * FROM {PAYMENT_FEATURES}"

RECENT_INSTALLMENT_WINDOWS = f"""
SELECT * EXCLUDE (dpd_std) FROM (
    SELECT sk_id_curr, window_days, {REPAYMENT_MEASURES}
    FROM (SELECT *, unnest([90, 365, 730]) AS window_days FROM {PAYMENTS})
    WHERE sk_id_curr IS NOT NULL AND days_instalment BETWEEN -window_days AND 0 GROUP BY ALL)"""

_STATUS_RATES = ", ".join(
    f"avg((status = '{s}')::INTEGER) rate_{s.lower()}" for s in "012345CX"
)
_MONTHS = f"""(
    SELECT sk_id_bureau, count(*) AS months_count, min(months_balance) AS first_month,
           max(months_balance) AS last_month, {_STATUS_RATES}
    FROM bureau_balance GROUP BY sk_id_bureau)"""

BUREAU_CREDIT_MONTHLY_SUMMARY = f"""
SELECT * FROM (SELECT sk_id_bureau, sk_id_curr FROM bureau) LEFT JOIN {_MONTHS} USING (sk_id_bureau)
"""

_CREDITS = f"""(
    SELECT *, months_count AS bb_months_count, first_month AS bb_months_balance_min,
           last_month AS bb_months_balance_max
    FROM {_rows_with_applicant_id("bureau")} LEFT JOIN {_MONTHS} USING (sk_id_bureau))"""
_CREDIT_NUMBERS = (
    *columns_of_type("bureau", NumericType),
    *("bb_months_count", "bb_months_balance_min", "bb_months_balance_max"),
)
_STATUSES = unpivot("bureau_balance", ["status"], "VARCHAR", "sk_id_bureau")
_CREDIT_STATUS_RATES = f"""(
    SELECT sk_id_curr, 'bb_status_rate' AS feature, level, value
    FROM (SELECT *, unnest((SELECT list(DISTINCT status) FROM bureau_balance)) AS level
          FROM {_rows_with_applicant_id("bureau")})
    LEFT JOIN {_shares(_STATUSES, "sk_id_bureau")} USING (sk_id_bureau, level)
    WHERE level IS NOT NULL)"""

BUREAU_FEATURES = union_all(
    [
        _count(_CREDITS, "buro_count"),
        _count(_CREDITS, "buro_active_count", "credit_active = 'Active'"),
        _statistics(_unpivot_numeric(_CREDITS, _CREDIT_NUMBERS), "buro"),
        _statistics(_CREDIT_STATUS_RATES, "buro"),
        _rates("bureau", "buro"),
    ]
)

TOP_CATEGORY_LEVELS = f"""
SELECT feature AS column_name,
       (row_number() OVER (PARTITION BY feature ORDER BY round(sum(share), 6) DESC, value))::INTEGER
           AS rank,
       value AS level, sum(share) AS share_sum, sum(n)::BIGINT AS n_rows
FROM (SELECT feature, value, count(*) AS n,
             n / sum(n) OVER (PARTITION BY sk_id_curr, feature) AS share
      FROM {_unpivot_categorical("previous_application")}
      WHERE value IS NOT NULL GROUP BY sk_id_curr, feature, value)
GROUP BY feature, value QUALIFY rank <= 6"""

_REQUESTS = f"""(
    SELECT * REPLACE ({", ".join(f"nullif({name}, 365243) AS {name}" for name in REQUEST_DATES)}),
           amt_application / nullif(amt_credit, 0) AS app_credit_ratio
    FROM {nan_to_null("previous_application")})"""
_REQUEST_NUMBERS = (
    *columns_of_type("previous_application", NumericType),
    "app_credit_ratio",
)
_REQUEST_LEVELS = f"(SELECT column_name AS feature, level FROM ({TOP_CATEGORY_LEVELS}))"

PREVIOUS_APPLICATION_FEATURES = union_all(
    [
        _count(_REQUESTS, "prev_count"),
        _statistics(_unpivot_numeric(_REQUESTS, _REQUEST_NUMBERS), "prev"),
        _rates("previous_application", "prev", _REQUEST_LEVELS),
    ]
)

POS_CASH_FEATURES = _statement_features("pos_cash_balance", "pos", STATISTICS)

CREDIT_CARD_FEATURES = _statement_features(
    "credit_card_balance", "cc", ("min", "max", "mean", "sum")
)

BUILD_FEATURE_MATRIX = f"""
SELECT * FROM (SELECT sk_id_curr, target FROM application_train)
LEFT JOIN (
    SELECT sk_id_curr, count(*) AS buro_count,
           count(*) FILTER (credit_active = 'Active') AS buro_active_count,
           stddev_samp(amt_credit_sum_debt) AS buro_amt_credit_sum_debt_std,
           coalesce(sum(months_count), 0)::BIGINT AS buro_bb_months_count_sum
    FROM {_CREDITS} GROUP BY ALL) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, count(*) AS prev_count, avg(app_credit_ratio) AS prev_app_credit_ratio_mean,
           max(days_last_due_1st_version) AS prev_days_last_due_1st_version_max
    FROM {_REQUESTS} GROUP BY ALL) USING (sk_id_curr)
LEFT JOIN (
    SELECT sk_id_curr, ins_count, ins_late_mean, ins_amt_payment_sum
    FROM {PAYMENT_FEATURES}) USING (sk_id_curr)"""
