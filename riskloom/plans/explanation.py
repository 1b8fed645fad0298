"""Model explainability jobs: feature attributions, risk drivers and decline reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.config import RunConfig
from riskloom.models.baseline import BASELINE_FEATURES, fit_baselines
from riskloom.models.evaluation import load_operating_threshold
from riskloom.models.inherited import InheritedModel
from riskloom.models.lifecycle import N_DEPENDENCE_INPUTS, N_RISK_DRIVERS, ModelRun
from riskloom.operators.attributions import (
    add_feature_descriptions,
    adverse_factors,
    explode_attributions,
    dependence_points,
    rank_features,
)
from riskloom.operators.decisions import PROBABILITY, REVIEW
from riskloom.operators.preparation import pack_applications
from riskloom.runtime import checkpoint, create_small_df
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import SUBMISSION
from riskloom.sources.store import Store

N_DECLINE_REASONS = 3
LINEAR_ATTRIBUTIONS = "submission_id bigint, feature string, attribution double, base_value double, margin double"


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the pretrained model's margin into exact attributions for each new application."""
    tables = Tables(spark, data_dir)
    model = InheritedModel.load(tables)
    attributions_df = model.explain(tables["new_applications"], [SUBMISSION])
    return explode_attributions(
        attributions_df, model.names, [SUBMISSION, "base_value"]
    ).select(SUBMISSION, "feature", "value", "attribution", "base_value")


def top_risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pretrained model's most important features, with direction and description."""
    tables = Tables(spark, data_dir)
    model = InheritedModel.load(tables)
    ranking_df = rank_features(
        model.explain(tables["new_applications"], []), model.names
    )
    top_features_df = ranking_df.where(col("rank") <= N_RISK_DRIVERS)
    return add_feature_descriptions(
        top_features_df, model.names, tables["feature_glossary"]
    )


def driver_dependence_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values and attributions of the pretrained model's top features per new application."""
    tables = Tables(spark, data_dir)
    model = InheritedModel.load(tables)
    attributions_df = checkpoint(
        model.explain(tables["new_applications"], [SUBMISSION])
    )
    ranking_df = rank_features(attributions_df, model.names)
    return dependence_points(
        attributions_df, model.names, ranking_df, N_DEPENDENCE_INPUTS, SUBMISSION
    )


def decline_reasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Return the top adverse factors, with descriptions, for each application sent to review.

    As in scoring, the threshold defaults to the one stored in ``out_dir``, falling back to 0.5.
    """
    if threshold is None:
        threshold = load_operating_threshold(Store(spark, out_dir))
    tables = Tables(spark, data_dir)
    model = InheritedModel.load(tables)
    decisions_df = model.decide(tables["new_applications"], [SUBMISSION], threshold)
    attributions_df = model.trees.attributions(
        decisions_df.where(col("decision") == REVIEW)
    )
    factors_df = adverse_factors(
        attributions_df, model.names, N_DECLINE_REASONS, [SUBMISSION, PROBABILITY]
    )
    reasons_df = factors_df.select(
        SUBMISSION, "rank", PROBABILITY, "feature", "attribution"
    )
    return add_feature_descriptions(reasons_df, model.names, tables["feature_glossary"])


def linear_model_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the linear baseline's margin into attributions for each new application."""
    tables = Tables(spark, data_dir)
    baselines = fit_baselines(tables["application_train"], [1.0])
    if not baselines:
        return create_small_df(spark, [], LINEAR_ATTRIBUTIONS)
    preprocessor = baselines[0].preparation
    model = baselines[0].model
    features_df = preprocessor.apply(
        pack_applications(tables["new_applications"], only=BASELINE_FEATURES)
    )
    attributions_df = model.attributions(features_df).withColumn(
        "margin", model.margin()
    )
    return explode_attributions(
        attributions_df, model.names, [SUBMISSION, "base_value", "margin"]
    ).select(SUBMISSION, "feature", "attribution", "base_value", "margin")


def interpret_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Rank the features of the model saved in ``out_dir``, training boosted trees if none exists."""
    run = ModelRun(spark, data_dir, out_dir, config)
    run.train_if_absent()
    return run.explain(run.bundles.load())
