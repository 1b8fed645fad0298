"""Stateless row-level cleaning and derived columns for application data. No fitting is required."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from riskloom.functions.scalars import flag, safe_divide, years_ago

# Sentinel day count that source systems use when a date is not applicable.
DATE_SENTINEL = 365243
# Sentinel value that means "unknown" in each of these application columns.
APPLICATION_SENTINELS = {
    "days_employed": DATE_SENTINEL,
    "code_gender": "XNA",
    "name_family_status": "Unknown",
}
NOT_EMPLOYED_FLAG = "days_employed_anom"


class Ratio(NamedTuple):
    name: str
    numerator: str
    denominator: str


# Affordability and stability features used alongside the raw application columns.
APPLICATION_RATIOS = (
    Ratio("credit_income_ratio", "amt_credit", "amt_income_total"),
    Ratio("annuity_income_ratio", "amt_annuity", "amt_income_total"),
    Ratio("credit_term", "amt_annuity", "amt_credit"),
    Ratio("employed_to_age", "days_employed", "days_birth"),
    Ratio("income_per_person", "amt_income_total", "cnt_fam_members"),
    Ratio("goods_credit_ratio", "amt_goods_price", "amt_credit"),
)


def replace_sentinels_with_null(
    df: DataFrame, sentinels: Mapping[str, int | str]
) -> DataFrame:
    """Replace each column's sentinel value with null, skipping columns not in the DataFrame."""
    applicable_sentinels = {
        name: value for name, value in sentinels.items() if name in df.columns
    }
    return df.withColumns(
        {
            name: when(col(name) != value, col(name))
            for name, value in applicable_sentinels.items()
        }
    )


def clean_application_form(
    applications_df: DataFrame, flag_not_employed: bool = True
) -> DataFrame:
    """Replace sentinel values in the application columns with null.

    A missing employment date is informative (most such applicants are pensioners), so by default
    it is preserved as a 0/1 indicator column.
    """
    if flag_not_employed and "days_employed" in applications_df.columns:
        not_employed = flag(col("days_employed") == DATE_SENTINEL)
        applications_df = applications_df.withColumn(NOT_EMPLOYED_FLAG, not_employed)
    return replace_sentinels_with_null(applications_df, APPLICATION_SENTINELS)


def add_ratios(
    df: DataFrame, ratios: Iterable[Ratio] = APPLICATION_RATIOS
) -> DataFrame:
    """Add each ratio whose source columns both exist. Results are finite or null."""
    available_cols = set(df.columns)
    return df.withColumns(
        {
            name: safe_divide(col(numerator), col(denominator))
            for name, numerator, denominator in ratios
            if {numerator, denominator} <= available_cols
        }
    )


def add_years(cleaned_df: DataFrame) -> DataFrame:
    """Add ``age_years`` and ``years_employed``, which read better in reports than day counts."""
    return cleaned_df.withColumns(
        {
            "age_years": years_ago(col("days_birth")),
            "years_employed": years_ago(col("days_employed")),
        }
    )
