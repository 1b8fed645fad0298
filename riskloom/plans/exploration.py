"""Exploratory data analysis (EDA) jobs: feature distributions and associations with default."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, min_by, posexplode, struct, when

from riskloom.functions.columns import numeric_columns
from riskloom.operators.associations import (
    pairwise_correlations,
    correlate_with_default,
    univariate_roc_auc,
    top_correlations,
)
from riskloom.operators.cleaning import add_years, clean_application_form
from riskloom.operators.distributions import (
    box_statistics,
    density_curves,
    describe,
    histogram,
)
from riskloom.operators.history import roll_up_payments
from riskloom.operators.matrix import join_features
from riskloom.operators.profile import default_rate_by_gap
from riskloom.operators.quantiles import approximate_quantiles, cap_at_quantile
from riskloom.operators.repayment import (
    add_payment_behaviour,
    default_rate_by_lateness,
    payment_delay,
)
from riskloom.operators.reshape import (
    fill_missing_features,
    unpivot_numeric,
    union_frames,
)
from riskloom.operators.segments import default_rates
from riskloom.plans import quality, splits
from riskloom.runtime import parallel_map
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import (
    APPLICANT,
    HOUSING_COLUMNS,
    NON_FEATURE_COLUMNS,
    RATINGS,
    TARGET,
)
from riskloom.sources.store import Store

INCOME = "amt_income_total"
# Charts cap income at this quantile so that outliers do not push all other values into one bin.
INCOME_CAP_QUANTILE = 0.99
N_RANKED_CORRELATIONS = 20
PAYMENT_PERCENTS = (1, 25, 50, 75, 99)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quantiles for each raw numeric application column."""
    labelled_df = Tables(spark, data_dir)["application_train"]
    columns = numeric_columns(labelled_df, NON_FEATURE_COLUMNS)
    summary_df = describe(unpivot_numeric(labelled_df, columns), ["feature"])
    return fill_missing_features(summary_df, columns, zero=["n_values"])


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of amounts, ratings, age and years of employment."""
    columns = (
        INCOME,
        "amt_credit",
        "amt_annuity",
        *RATINGS,
        "age_years",
        "years_employed",
    )
    capped_df = cap_at_quantile(
        add_years(_load_cleaned_applications(spark, data_dir)),
        INCOME,
        INCOME_CAP_QUANTILE,
    )
    return histogram(unpivot_numeric(capped_df, columns), ["feature"]).drop("density")


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of ratings and age for each target class."""
    long_df = unpivot_numeric(
        add_years(_load_cleaned_applications(spark, data_dir)),
        (*RATINGS, "age_years"),
        [TARGET],
    )
    return density_curves(long_df, ["feature", TARGET])


def amount_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for capped income and loan amount."""
    columns = (INCOME, "amt_credit")
    capped_df = cap_at_quantile(
        _load_cleaned_applications(spark, data_dir), INCOME, INCOME_CAP_QUANTILE
    )
    box_stats_df = box_statistics(unpivot_numeric(capped_df, columns), ["feature"])
    return fill_missing_features(
        box_stats_df, columns, zero=["n_values", "n_below", "n_above"]
    )


def segment_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each customer segment that meets the minimum size."""
    return default_rates(_load_cleaned_applications(spark, data_dir))


def missingness_vs_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates between missing and non-missing values of each application column."""
    labelled_df = Tables(spark, data_dir)["application_train"]
    return default_rate_by_gap(
        labelled_df, labelled_df.drop(*NON_FEATURE_COLUMNS).columns
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric application features most strongly correlated with default."""
    labelled_df = add_years(_load_cleaned_applications(spark, data_dir))
    correlations_df = correlate_with_default(
        labelled_df, numeric_columns(labelled_df, NON_FEATURE_COLUMNS)
    )
    return top_correlations(correlations_df, N_RANKED_CORRELATIONS)


def single_feature_ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC-AUC of each numeric application column as a model baseline."""
    labelled_df = _load_cleaned_applications(spark, data_dir)
    return univariate_roc_auc(
        labelled_df, numeric_columns(labelled_df, NON_FEATURE_COLUMNS)
    )


def redundant_housing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between housing columns to identify redundant features."""
    return pairwise_correlations(
        Tables(spark, data_dir)["application_train"], HOUSING_COLUMNS
    )


def history_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each instalment feature with default."""
    tables = Tables(spark, data_dir)
    features_df = roll_up_payments(tables["installments_payments"])
    labelled_df = join_features(
        tables["application_train"].select(APPLICANT, TARGET), [features_df]
    )
    return correlate_with_default(
        labelled_df, numeric_columns(features_df, [APPLICANT])
    )


def default_rate_by_late_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates, bucketing applicants by the share of past instalments paid late."""
    tables = Tables(spark, data_dir)
    return default_rate_by_lateness(
        tables["application_train"], tables["installments_payments"]
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of payment amounts and delays in a single pass."""
    payments_df = add_payment_behaviour(
        Tables(spark, data_dir)["installments_payments"]
    )
    quantiles_df = approximate_quantiles(
        payments_df.withColumn("delay", payment_delay()),
        ("amt_instalment", "amt_payment", "payment_diff", "delay"),
        [percent / 100 for percent in PAYMENT_PERCENTS],
    )
    exploded_percents = posexplode(lit(list(PAYMENT_PERCENTS))).alias("at", "percent")
    return quantiles_df.select("*", exploded_percents).selectExpr(
        "feature AS measure", "percent", "n_values", "quantiles[at] AS value"
    )


class Exhibit(NamedTuple):
    """An EDA report table. ``finding`` labels the ``subject`` with the largest absolute ``value``."""

    section: str
    job: Callable[[SparkSession, str], DataFrame]
    finding: str
    subject: str
    value: str


EXHIBITS = (
    Exhibit("balance", quality.data_overview, "default rate", "'all'", "default_rate"),
    Exhibit(
        "balance",
        splits.class_balance_weights,
        "largest weight",
        TARGET,
        "boosting_weight",
    ),
    Exhibit("distributions", numeric_histograms, "fullest bin", "feature", "n_rows"),
    Exhibit(
        "distributions", class_density_curves, "highest density", "feature", "density"
    ),
    Exhibit(
        "segments", segment_default_rates, "riskiest group", "level", "default_rate"
    ),
    Exhibit(
        "correlations", target_correlations, "strongest link", "feature", "correlation"
    ),
    Exhibit(
        "missingness",
        quality.missing_value_ranking,
        "most gaps",
        "column_name",
        "n_missing",
    ),
    Exhibit(
        "missingness",
        quality.missing_share_buckets,
        "most columns",
        "bucket",
        "n_columns",
    ),
    Exhibit(
        "missingness",
        missingness_vs_default,
        "most telling gap",
        "feature",
        "default_rate_missing - default_rate_present",
    ),
    Exhibit(
        "outliers",
        quality.column_audit,
        "most placeholders",
        "column_name",
        "n_sentinel",
    ),
    Exhibit(
        "outliers",
        numeric_summary,
        "longest tail",
        "feature",
        "try_divide(max - p99, std)",
    ),
    Exhibit(
        "outliers",
        amount_box_statistics,
        "most outliers",
        "feature",
        "n_below + n_above",
    ),
)


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all EDA report tables and return one summary row per table with its main finding."""
    store = Store(spark, out_dir)

    def write_and_summarise(table: Exhibit) -> DataFrame:
        name = table.job.__name__
        value = expr(f"double({table.value})")
        subject = expr(f"string({table.subject})")
        sort_key = when(value.isNotNull(), struct(-F.round(F.abs(value), 9), subject))
        return (
            store.table(name)
            .replace(table.job(spark, data_dir))
            .agg(
                lit(table.section).alias("section"),
                lit(name).alias("table_name"),
                count("*").alias("n_rows"),
                lit(table.finding).alias("finding"),
                min_by(subject, sort_key).alias("subject"),
                min_by(value, sort_key).alias("value"),
            )
        )

    return union_frames(parallel_map(spark, write_and_summarise, EXHIBITS))


def _load_cleaned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_application_form(
        Tables(spark, data_dir)["application_train"], flag_not_employed=False
    )
