"""Schemas of the lender's tables.

``days_*`` and ``months_balance`` are relative to the application date and are negative for past
events. ``amt_*`` columns are monetary amounts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APPLICANT = "sk_id_curr"
LOAN = "sk_id_prev"
CREDIT = "sk_id_bureau"
SUBMISSION = "submission_id"
SUBMITTED_AT = "submitted_at"
TARGET = "target"

ID_COLUMNS = (APPLICANT, LOAN, CREDIT)
# Application columns that aren't form fields and are therefore never used as model features.
NON_FEATURE_COLUMNS = (APPLICANT, SUBMISSION, SUBMITTED_AT, TARGET)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _schema(*groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, whitespace-separated column names) pairs."""
    return StructType(
        [StructField(col, dtype) for dtype, cols in groups for col in cols.split()]
    )


# Credit ratings purchased from external agencies; higher means lower risk.
RATINGS = ("ext_source_1", "ext_source_2", "ext_source_3")
HOUSING_MEASURES = (
    "apartments",
    "years_build",
    "floorsmin",
    "livingapartments",
    "nonlivingapartments",
    "commonarea",
)
HOUSING_COLUMNS = tuple(
    f"{measure}_{stat}"
    for measure in HOUSING_MEASURES
    for stat in ("avg", "mode", "medi")
)

_FORM = (
    (_TEXT, "name_contract_type code_gender name_family_status name_education_type"),
    (_TEXT, "name_income_type name_type_suite occupation_type organization_type"),
    (_TEXT, "housetype_mode wallsmaterial_mode fondkapremont_mode flag_own_car"),
    (_DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (_INT, "cnt_children"),
    (_DOUBLE, "cnt_fam_members"),
    (
        _INT,
        "days_birth days_employed days_registration days_id_publish days_last_phone_change",
    ),
    (_DOUBLE, "own_car_age ext_source_1 ext_source_2 ext_source_3"),
    (_INT, "region_rating_client region_rating_client_w_city"),
    (_INT, "reg_region_not_work_region reg_city_not_live_city"),
    (_INT, " ".join(f"flag_document_{number}" for number in range(2, 10))),
    (_DOUBLE, " ".join(HOUSING_COLUMNS)),
)

HISTORY_SCHEMAS = {
    "bureau": _schema(
        (_LONG, "sk_id_bureau sk_id_curr"),
        (_TEXT, "credit_active credit_currency credit_type"),
        (_INT, "days_credit days_credit_enddate days_enddate_fact"),
        (_INT, "credit_day_overdue cnt_credit_prolong"),
        (_DOUBLE, "amt_credit_sum amt_credit_sum_debt"),
        (_DOUBLE, "amt_credit_sum_overdue amt_credit_max_overdue"),
    ),
    "bureau_balance": _schema(
        (_LONG, "sk_id_bureau"), (_INT, "months_balance"), (_TEXT, "status")
    ),
    "previous_application": _schema(
        (_LONG, "sk_id_prev sk_id_curr"),
        (_TEXT, "name_contract_type name_contract_status code_reject_reason"),
        (
            _TEXT,
            "name_cash_loan_purpose name_goods_category channel_type product_combination",
        ),
        (_DOUBLE, "amt_application amt_credit amt_annuity amt_down_payment"),
        (_INT, "cnt_payment days_decision days_first_drawing days_first_due"),
        (_INT, "days_last_due_1st_version days_last_due days_termination"),
    ),
    "installments_payments": _schema(
        (_LONG, "sk_id_prev sk_id_curr"),
        (
            _INT,
            "num_instalment_version num_instalment_number days_instalment days_entry_payment",
        ),
        (_DOUBLE, "amt_instalment amt_payment"),
    ),
    "pos_cash_balance": _schema(
        (_LONG, "sk_id_prev sk_id_curr"),
        (_INT, "months_balance cnt_instalment cnt_instalment_future"),
        (_TEXT, "name_contract_status"),
        (_INT, "sk_dpd sk_dpd_def"),
    ),
    "credit_card_balance": _schema(
        (_LONG, "sk_id_prev sk_id_curr"),
        (_INT, "months_balance"),
        (_DOUBLE, "amt_balance amt_credit_limit_actual amt_drawings_current"),
        (_DOUBLE, "amt_inst_min_regularity amt_payment_current"),
        (_INT, "cnt_drawings_current"),
        (_TEXT, "name_contract_status"),
        (_INT, "sk_dpd sk_dpd_def"),
    ),
}

SCHEMAS = {
    "application_train": _schema((_LONG, APPLICANT), (_INT, TARGET), *_FORM),
    "new_applications": _schema(
        (_LONG, "submission_id sk_id_curr"), (TimestampNTZType(), SUBMITTED_AT), *_FORM
    ),
    "application_lines": _schema(
        (_LONG, "line_id"), (_TEXT, "file_name"), (_INT, "line_no"), (_TEXT, "line")
    ),
    "past_scores": _schema(
        (_LONG, APPLICANT), (_TEXT, "cohort"), (_INT, TARGET), (_DOUBLE, "score")
    ),
    "feature_glossary": _schema((_TEXT, "term meaning")),
    **HISTORY_SCHEMAS,
}

# The application columns required for scoring.
UNLABELLED_APPLICATION = _schema((_LONG, APPLICANT), *_FORM)

# The fields of one record in a delivered application file, in order.
DELIVERED_APPLICATION = _schema(
    (_LONG, APPLICANT),
    (_INT, TARGET),
    (_TEXT, "name_contract_type code_gender organization_type"),
    (_DOUBLE, "amt_income_total amt_credit amt_annuity"),
    (_INT, "days_birth days_employed"),
    (_DOUBLE, "ext_source_1 ext_source_2"),
)
