"""Feature engineering jobs for application and credit history data."""

from __future__ import annotations

import json
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators.cleaning import (
    APPLICATION_RATIOS,
    NOT_EMPLOYED_FLAG,
    add_ratios,
    clean_application_form,
)
from riskloom.operators.history import (
    DEFAULT_HISTORY,
    join_monthly_status_summary,
    rank_request_levels,
)
from riskloom.operators.matrix import AggregateCache, write_feature_matrix
from riskloom.operators.repayment import (
    RepaymentTotalsStore,
    add_payment_behaviour,
    recent_repayment,
)
from riskloom.operators.rollup import unpivot_rollup
from riskloom.sources.catalog import Tables, read_table
from riskloom.sources.files import Location
from riskloom.sources.schemas import APPLICANT, CREDIT, LOAN, SCHEMAS, TARGET
from riskloom.sources.store import Store, StoredTable

# Monthly credit status codes: on time (0), months past due (1-5), closed (C), not reported (X).
MONTHLY_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")
# Feature matrix columns to spot-check after each build.
HEADLINE_FEATURES = (
    "buro_count",
    "buro_active_count",
    "buro_amt_credit_sum_debt_std",
    "buro_bb_months_count_sum",
    "prev_count",
    "prev_app_credit_ratio_mean",
    "prev_days_last_due_1st_version_max",
    "ins_count",
    "ins_late_mean",
    "ins_amt_payment_sum",
)


def clean_application_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sentinel values in the applications and return the affected columns.

    Also includes ``organization_type``, where 'XNA' is a valid value and is preserved.
    """
    return clean_application_form(Tables(spark, data_dir)["application_train"]).select(
        APPLICANT,
        "days_employed",
        NOT_EMPLOYED_FLAG,
        "code_gender",
        "name_family_status",
        "organization_type",
    )


def application_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six affordability and stability ratios for each labelled application."""
    ratios_df = add_ratios(
        clean_application_form(Tables(spark, data_dir)["application_train"])
    )
    return ratios_df.select(APPLICANT, *(ratio.name for ratio in APPLICATION_RATIOS))


def installment_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortfall, payment ratio, days past due and days before due for each payment."""
    return add_payment_behaviour(
        Tables(spark, data_dir)["installments_payments"]
    ).select(
        LOAN,
        APPLICANT,
        "num_instalment_number",
        "payment_diff",
        "payment_ratio",
        col("dpd").cast("int"),
        col("dbd").cast("int"),
        "late",
    )


def bureau_credit_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting period and the rate of each monthly status per bureau credit."""
    tables = Tables(spark, data_dir)
    credits_df = join_monthly_status_summary(
        tables["bureau"], tables["bureau_balance"], MONTHLY_STATUSES
    )
    labels = [status.lower() for status in MONTHLY_STATUSES]
    return credits_df.select(
        CREDIT,
        APPLICANT,
        col("bb_months_count").alias("months_count"),
        col("bb_months_balance_min").alias("first_month"),
        col("bb_months_balance_max").alias("last_month"),
        *(col(f"bb_status_{label}_rate").alias(f"rate_{label}") for label in labels),
    )


def top_category_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top six levels per categorical ``previous_application`` column for rate features."""
    ranking_df = rank_request_levels(Tables(spark, data_dir)["previous_application"])
    return Store(spark, out_dir).table("request_levels").replace(ranking_df)


def bureau_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly statuses per credit, then credits per applicant, into ``agg_bureau``."""
    return unpivot_rollup(
        _stored_aggregate(spark, data_dir, out_dir, "bureau"), APPLICANT
    )


def previous_application_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate prior applications to this lender per applicant into ``agg_previous_application``."""
    features_df = _stored_aggregate(spark, data_dir, out_dir, "previous_application")
    return unpivot_rollup(features_df, APPLICANT)


def installment_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate payment timeliness and completeness per applicant into ``agg_installments``."""
    features_df = _stored_aggregate(spark, data_dir, out_dir, "installments")
    stat_columns = features_df.drop(APPLICANT, "ins_count").columns
    return features_df.selectExpr(
        APPLICANT, "ins_count", *(f"double({c}) AS {c}" for c in stat_columns)
    )


def pos_cash_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly POS and cash loan statements per applicant into ``agg_pos_cash``."""
    return unpivot_rollup(
        _stored_aggregate(spark, data_dir, out_dir, "pos_cash"), APPLICANT
    )


def credit_card_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly credit card statements per applicant into ``agg_credit_card``."""
    return unpivot_rollup(
        _stored_aggregate(spark, data_dir, out_dir, "credit_card"), APPLICANT
    )


def recent_installment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repayment metrics per applicant over 90-, 365- and 730-day lookback windows."""
    return recent_repayment(Tables(spark, data_dir)["installments_payments"]).select(
        APPLICANT,
        "window_days",
        "n_installments",
        "late_share",
        "dpd_mean",
        "dpd_max",
        "amt_paid",
    )


def merge_payment_delivery(
    spark: SparkSession, data_dir: str, out_dir: str, input_path: str | None = None
) -> DataFrame:
    """Merge a batch of payments into ``repayment_totals`` and return features for all applicants.

    ``input_path`` defaults to the location of ``installments_payments``. The merge is incremental
    and idempotent: only new files are read, and each is counted once. Raises ``ValueError`` if a
    previously merged file has changed. The same applies to a changed table written by another job,
    since those tables are overwritten in full.
    """
    table_name = "installments_payments"
    source = (
        Location(spark, input_path)
        if input_path
        else Tables(spark, data_dir).locate(table_name)
    )
    totals_store = RepaymentTotalsStore(Store(spark, out_dir).table("repayment_totals"))
    is_stored_table = StoredTable.is_at(source)
    merged_files = totals_store.files
    input_files = (
        {source.uri: source.fingerprint()}
        if is_stored_table
        else dict(source.files().collect())
    )
    changed_paths = [
        path
        for path, fingerprint in input_files.items()
        if merged_files.get(path, fingerprint) != fingerprint
    ]
    if changed_paths:
        raise ValueError(
            f"{changed_paths[0]} has changed since its payments were counted"
        )
    new_files = {
        path: fingerprint
        for path, fingerprint in input_files.items()
        if path not in merged_files
    }
    batch_id = sha256(json.dumps(input_files, sort_keys=True).encode()).hexdigest()[:16]
    if new_files:
        payments_df = read_table(spark, source.path, SCHEMAS[table_name])
        if not is_stored_table:
            payments_df = payments_df.where(col("_metadata.file_path").isin(*new_files))
        totals_store.merge(payments_df, batch_id, new_files)
    return totals_store.features(batch_id)


def build_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    history: Sequence[str] = DEFAULT_HISTORY,
) -> DataFrame:
    """Write the ``feature_matrix`` training table and return key columns for spot checks."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    aggregates = AggregateCache(store).get_current(history, tables)
    matrix_df = write_feature_matrix(
        tables["application_train"],
        [aggregate.features for aggregate in aggregates.values()],
        store.table("feature_matrix"),
    )
    return matrix_df.select(
        APPLICANT, TARGET, *(c for c in HEADLINE_FEATURES if c in matrix_df.columns)
    )


def _stored_aggregate(
    spark: SparkSession, data_dir: str, out_dir: str | None, source: str
) -> DataFrame:
    cache = AggregateCache(Store(spark, out_dir))
    return cache.get_current([source], Tables(spark, data_dir))[source].features
