"""Jobs that fit preprocessing on labelled applications and apply it to new applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, inline, lit, when

from riskloom.functions.columns import numeric_columns, string_columns
from riskloom.functions.sqltext import typed_literal, string_array_literal
from riskloom.operators.cleaning import clean_application_form
from riskloom.operators.history import roll_up_payments
from riskloom.operators.matrix import join_features
from riskloom.operators.preparation import (
    LEVEL,
    MISSING,
    VALUE,
    Preparation,
    fit_preparation,
    pack_applications,
)
from riskloom.operators.quantiles import approximate_quantiles, exact_quantiles
from riskloom.operators.reshape import fill_missing_features, unpivot_numeric
from riskloom.runtime import checkpoint
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import APPLICANT, NON_FEATURE_COLUMNS, SUBMISSION
from riskloom.sources.store import Store


def prepare_model_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, scale: bool = True
) -> DataFrame:
    """Fit and save the full preprocessor, and return all model inputs for each new application."""
    preprocessor, prepared_df = _prepare(
        Tables(spark, data_dir), Store(spark, out_dir), None, scale
    )
    input_specs = [
        {"at": index, "feature": spec.feature, "kind": spec.kind, "level": spec.level}
        for index, spec in enumerate(preprocessor.inputs)
    ]
    exploded_df = _explode_records(
        prepared_df, input_specs, "at int, feature string, kind string, level string"
    )
    return exploded_df.selectExpr(
        SUBMISSION, "feature", "kind", "level", "inputs[at] AS value"
    )


def median_impute_with_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values in new applications with training medians.

    Features with no missing values in training have no indicator, so ``was_missing`` is null.
    """
    tables = Tables(spark, data_dir)
    columns = numeric_columns(tables["application_train"], NON_FEATURE_COLUMNS)
    preprocessor, prepared_df = _prepare(
        tables, Store(spark, out_dir), columns, scale=False
    )
    flag_indices = {
        spec.feature: index for index, spec in preprocessor.numbered(MISSING)
    }
    features = [
        {
            "feature": spec.feature,
            "at": index,
            "flag_at": flag_indices.get(spec.feature),
        }
        for index, spec in preprocessor.numbered(VALUE)
    ]
    return _explode_records(
        prepared_df, features, "feature string, at int, flag_at int"
    ).selectExpr(
        SUBMISSION,
        "feature",
        "inputs[at] AS value",
        "int(inputs[flag_at]) AS was_missing",
    )


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute and standardise the numeric features of new applications using training statistics."""
    tables = Tables(spark, data_dir)
    columns = numeric_columns(tables["application_train"], NON_FEATURE_COLUMNS)
    preprocessor, prepared_df = _prepare(
        tables, Store(spark, out_dir), columns, scale=True
    )
    features = [
        {"at": index, **vars(spec)} for index, spec in preprocessor.numbered(VALUE)
    ]
    exploded_df = _explode_records(
        prepared_df, features, "at int, feature string, center double, scale double"
    )
    return exploded_df.selectExpr(
        SUBMISSION, "feature", "center", "scale", "inputs[at] AS z"
    )


def onehot_encode_rare_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode new applications and return the active indicator per categorical feature."""
    tables = Tables(spark, data_dir)
    columns = string_columns(tables["application_train"])
    preprocessor, prepared_df = _prepare(
        tables, Store(spark, out_dir), columns, scale=False
    )
    source_features = [spec.feature for spec in preprocessor.inputs]
    feature_slices = [
        {
            "feature": name,
            "start": source_features.index(name),
            "width": source_features.count(name),
        }
        for name in preprocessor.features()
    ]
    index = col("start") + col("slot")
    kind = string_array_literal(spec.kind for spec in preprocessor.inputs)[index]
    level = string_array_literal(spec.level for spec in preprocessor.inputs)[index]
    return (
        _explode_records(
            prepared_df, feature_slices, "feature string, start int, width int"
        )
        .withColumn(
            "place", expr("int(array_position(slice(inputs, start + 1, width), 1D))")
        )
        .withColumn("slot", when(col("place") > 0, col("place") - 1))
        .select(
            SUBMISSION,
            "feature",
            coalesce(kind, lit("none")).alias("kind"),
            when(kind == LEVEL, level).alias("level"),
            "slot",
            "width",
        )
    )


def history_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians and missing counts of instalment features for labelled applications."""
    tables = Tables(spark, data_dir)
    applicants_df = tables["application_train"].select(APPLICANT)
    features_df = join_features(
        applicants_df, [roll_up_payments(tables["installments_payments"])]
    ).drop(APPLICANT)
    unpivoted_df = unpivot_numeric(checkpoint(features_df), features_df.columns)
    medians_df = exact_quantiles(unpivoted_df, ["feature"], {"median": 0.5})
    n_missing = applicants_df.count() - col("n_values")
    return fill_missing_features(
        medians_df, features_df.columns, zero=["n_values"]
    ).select(
        "feature",
        n_missing.alias("n_missing"),
        (n_missing > 0).alias("needs_flag"),
        "median",
    )


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the medians of numeric application columns in one pass (exact ones need two)."""
    cleaned_df = clean_application_form(
        Tables(spark, data_dir)["application_train"], flag_not_employed=False
    )
    quantiles_df = approximate_quantiles(
        cleaned_df, numeric_columns(cleaned_df, NON_FEATURE_COLUMNS), [0.5]
    )
    return quantiles_df.selectExpr(
        "feature", "n_values", "n_missing", "quantiles[0] AS median"
    )


def _prepare(
    tables: Tables, store: Store, columns: Sequence[str] | None, scale: bool
) -> tuple[Preparation, DataFrame]:
    """Fit, save and reload a preprocessor, then return it with the transformed new applications."""
    fitted = fit_preparation(
        pack_applications(tables["application_train"], only=columns), scale
    )
    document = store.document("preparation")
    document.write(fitted.to_json())
    reloaded = Preparation.from_json(document.read())
    new_applications = pack_applications(
        tables["new_applications"], only=reloaded.features()
    )
    return reloaded, reloaded.apply(new_applications)


def _explode_records(
    prepared_df: DataFrame, records: list[dict], schema_ddl: str
) -> DataFrame:
    record_columns = inline(typed_literal(records, f"array<struct<{schema_ddl}>>"))
    return prepared_df.select(SUBMISSION, "inputs", record_columns)
