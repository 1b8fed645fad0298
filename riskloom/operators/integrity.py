"""Data quality checks for key uniqueness, duplicate rows and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from riskloom.functions.aggregates import sum_or_zero, sum_where
from riskloom.functions.columns import numeric_columns
from riskloom.operators.cleaning import DATE_SENTINEL
from riskloom.operators.joins import skew_aware_join
from riskloom.operators.reshape import union_with_label
from riskloom.runtime import checkpoint, create_small_df
from riskloom.sources.schemas import APPLICANT, CREDIT, TARGET


def profile_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row of exact counts: rows, null and distinct keys, max rows per key, duplicates.

    The first shuffle is on all columns, so a hot key's rows aren't sent to a single task.
    """
    has_key = col(key).isNotNull()
    row_count = col("_rows")
    key_counts = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_rows"))
        .groupBy(key)
        .agg(F.sum(row_count).alias("_rows"), count("*").alias("_distinct_rows"))
    )
    return key_counts.agg(
        lit(key).alias("key_column"),
        sum_or_zero(row_count).alias("n_rows"),
        sum_where(~has_key, row_count).alias("n_null_keys"),
        count(key).alias("n_keys"),
        coalesce(F.max(when(has_key, row_count)), lit(0)).alias("max_rows_per_key"),
        (count(key) == sum_or_zero(row_count)).alias("key_is_unique"),
        sum_or_zero(row_count - col("_distinct_rows")).alias("n_duplicate_rows"),
    )


def validate_applications(labelled_df: DataFrame) -> DataFrame:
    """Validate labelled applications, returning ``(rule, column_name, n_rows, passed)`` per check.

    ``n_rows`` counts the violating rows. The full-row duplicate check only runs if the id
    uniqueness check fails.
    """
    day_cols = [
        name for name in numeric_columns(labelled_df) if name.startswith("days_")
    ]
    n_rows, n_valid_targets, *future_date_counts = labelled_df.agg(
        count("*"),
        count_if(col(TARGET).isin(0, 1)),
        *(
            count_if((col(name) > 0) & (col(name) != DATE_SENTINEL))
            for name in day_cols
        ),
    ).first()
    n_id_violations = n_rows - labelled_df.agg(count_distinct(APPLICANT)).first()[0]
    checks = [
        ("id_is_unique", APPLICANT, n_id_violations),
        (
            "no_row_repeats",
            "",
            n_rows - labelled_df.distinct().count() if n_id_violations else 0,
        ),
        ("target_is_0_or_1", TARGET, n_rows - n_valid_targets),
        *(
            ("day_is_not_positive", name, n)
            for name, n in zip(day_cols, future_date_counts, strict=True)
        ),
    ]
    schema = "rule string, column_name string, n_rows bigint"
    results = create_small_df(labelled_df.sparkSession, checks, schema)
    return results.withColumn("passed", col("n_rows") == 0)


def measure_coverage(
    labelled_df: DataFrame,
    submissions_df: DataFrame,
    history_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Measure each history table's coverage of labelled applicants and count its orphan rows.

    A table without applicant ids is linked to applicants through the credits in ``bureau``. Each
    table is pre-aggregated to counts per key before any join.
    """
    known_applicants = checkpoint(
        labelled_df.select(APPLICANT, TARGET)
        .unionByName(submissions_df.select(APPLICANT), allowMissingColumns=True)
        .where(col(APPLICANT).isNotNull())
        .groupBy(APPLICANT)
        .agg(F.max(TARGET).alias(TARGET), lit(True).alias("is_known"))
    )
    n_labelled, n_default = known_applicants.agg(*_coverage_aggregates()).first()
    coverage_by_table = {
        name: (
            _coverage_by_applicant(df, known_applicants)
            if APPLICANT in df.columns
            else _coverage_by_credit(df, history_tables["bureau"], known_applicants)
        )
        for name, df in history_tables.items()
    }
    covered = col("n_covered")
    defaults = col("covered_defaults")
    return union_with_label(coverage_by_table, "table_name").select(
        "table_name",
        covered,
        try_divide(covered, lit(n_labelled)).alias("coverage"),
        try_divide(defaults, covered).alias("default_rate_covered"),
        try_divide(n_default - defaults, n_labelled - covered).alias(
            "default_rate_uncovered"
        ),
        "n_rows",
        (col("n_rows") - col("n_matched")).alias("n_unmatched_rows"),
    )


def _coverage_aggregates() -> list[Column]:
    defaults = count_if(col(TARGET) == 1)
    return [count(TARGET).alias("n_covered"), defaults.alias("covered_defaults")]


def _summarize_coverage(df: DataFrame) -> DataFrame:
    matched = sum_where(col("is_known"), "n_rows")
    return df.agg(
        *_coverage_aggregates(),
        sum_or_zero("n_rows").alias("n_rows"),
        matched.alias("n_matched"),
    )


def _coverage_by_applicant(df: DataFrame, known_applicants: DataFrame) -> DataFrame:
    key_counts = df.groupBy(APPLICANT).agg(count("*").alias("n_rows"))
    return _summarize_coverage(key_counts.join(known_applicants, APPLICANT, "left"))


def _coverage_by_credit(
    df: DataFrame, bureau: DataFrame, known_applicants: DataFrame
) -> DataFrame:
    """Compute coverage for a table keyed by credit id.

    A credit linked to several applicants covers all of them, but its rows are counted once.
    """
    key_counts = checkpoint(df.groupBy(CREDIT).agg(count("*").alias("n_rows")))
    matched_df = skew_aware_join(
        bureau.select(CREDIT, APPLICANT), [known_applicants], APPLICANT
    ).where("is_known")
    credit_applicants = checkpoint(matched_df)
    covered_df = (
        skew_aware_join(credit_applicants, [key_counts], CREDIT)
        .where("n_rows > 0")
        .select(APPLICANT, TARGET)
    )
    credits = key_counts.join(
        credit_applicants.select(CREDIT, "is_known").distinct(), CREDIT, "left"
    )
    return _summarize_coverage(
        covered_df.distinct().unionByName(credits, allowMissingColumns=True)
    )
