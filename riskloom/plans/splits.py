"""Jobs that split, sample and compute class weights for the labelled applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.base import class_weights
from riskloom.operators.sampling import (
    DEFAULT_SEED,
    SplitPlan,
    assign_splits,
    validate_splits,
    draw_samples,
    fold_column,
)
from riskloom.runtime import parallel_map
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import APPLICANT, TARGET
from riskloom.sources.store import Store

# Each pair holds the standard sample size and a smaller size for quick checks.
TUNING_SAMPLE_SIZES = (50_000, 1_000)
EXPLANATION_SAMPLE_SIZES = (5_000, 100)
FOLDS = {"tune_fold": 3, "calibration_fold": 5}


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts and the weights that correct for class imbalance."""
    return class_weights(Tables(spark, data_dir)["application_train"])


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    plan: SplitPlan = SplitPlan(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save split assignments after validating that the splits are disjoint and complete."""
    labelled_df = Tables(spark, data_dir)["application_train"]
    splits_df = assign_splits(labelled_df, plan, seed)
    table = Store(spark, out_dir).table("splits")
    return table.replace(
        splits_df, check=lambda written_df: validate_splits(written_df, labelled_df)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application to stratified folds for tuning and for out-of-fold scoring."""
    labelled_df = Tables(spark, data_dir)["application_train"]
    fold_columns = parallel_map(
        spark, lambda name: fold_column(labelled_df, FOLDS[name]).alias(name), FOLDS
    )
    return labelled_df.select(APPLICANT, TARGET, *fold_columns)


def tuning_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw exact-size samples, stratified by target, for hyperparameter tuning."""
    labelled_df = Tables(spark, data_dir)["application_train"]
    return draw_samples(labelled_df, TUNING_SAMPLE_SIZES, stratify=True)


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw exact-size simple random samples for inspecting model explanations."""
    labelled_df = Tables(spark, data_dir)["application_train"]
    return draw_samples(labelled_df, EXPLANATION_SAMPLE_SIZES, stratify=False)
