"""Data quality jobs that profile and validate tables before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import string_columns
from riskloom.operators.cleaning import APPLICATION_SENTINELS, clean_application_form
from riskloom.operators.integrity import (
    validate_applications,
    profile_key,
    measure_coverage,
)
from riskloom.operators.profile import (
    audit_columns,
    estimate_distinct,
    gap_buckets,
    overview,
    rank_gaps,
)
from riskloom.operators.reshape import union_with_label
from riskloom.operators.segments import uncommon_levels
from riskloom.runtime import run_in_parallel
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import APPLICANT, CREDIT, HISTORY_SCHEMAS, ID_COLUMNS
from riskloom.sources.store import Store

N_RANKED_GAPS = 35


def data_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, class balance, missingness and column types of labelled applications."""
    return overview(Tables(spark, data_dir)["application_train"])


def data_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the application column audit and rule check results, and return the audit."""
    store = Store(spark, out_dir)
    audit_df, _ = run_in_parallel(
        spark,
        lambda: store.table("column_audit").replace(column_audit(spark, data_dir)),
        lambda: store.table("rule_checks").replace(
            application_rule_checks(spark, data_dir)
        ),
    )
    return audit_df


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application column's type and its missing, distinct and sentinel counts."""
    return audit_columns(
        Tables(spark, data_dir)["application_train"], APPLICATION_SENTINELS
    )


def application_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid targets and future dates in the labelled applications."""
    return validate_applications(Tables(spark, data_dir)["application_train"])


def missing_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application columns with the most missing values."""
    return rank_gaps(Tables(spark, data_dir)["application_train"], N_RANKED_GAPS)


def missing_share_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the application columns in each missing-rate bucket."""
    return gap_buckets(Tables(spark, data_dir)["application_train"])


def key_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check application and history tables for null keys, key skew and duplicate keys and rows."""
    tables = Tables(spark, data_dir).many("application_train", *HISTORY_SCHEMAS)
    profiles = {
        name: profile_key(df, APPLICANT if APPLICANT in df.columns else CREDIT)
        for name, df in tables.items()
    }
    return union_with_label(profiles, "table_name")


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicant coverage, default rates by coverage and orphaned rows per history table."""
    tables = Tables(spark, data_dir).many(
        "application_train", "new_applications", *HISTORY_SCHEMAS
    )
    return measure_coverage(
        tables.pop("application_train"), tables.pop("new_applications"), tables
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each ID and string column in the history tables."""
    estimates = {
        name: estimate_distinct(
            df,
            [column for column in ID_COLUMNS if column in df.columns]
            + string_columns(df),
        )
        for name, df in Tables(spark, data_dir).many(*HISTORY_SCHEMAS).items()
    }
    return union_with_label(estimates, "table_name")


def unseen_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category levels in new applications that were unseen or rare in training."""
    tables = Tables(spark, data_dir)
    labelled_df = clean_application_form(tables["application_train"])
    new_df = clean_application_form(tables["new_applications"])
    return uncommon_levels(labelled_df, new_df, string_columns(labelled_df))
