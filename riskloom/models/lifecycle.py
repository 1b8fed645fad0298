"""Model lifecycle stages: train, calibrate, evaluate, explain and score.

Stages exchange results only through the output directory, so each can run in a separate session.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riskloom.config import RunConfig
from riskloom.models.bundle import Bundle, BundleFolder, Recipe
from riskloom.models.calibration import Calibration, reliability_bins
from riskloom.models.evaluation import evaluate_scores, load_operating_threshold
from riskloom.models.families import BOOSTED, needs_scaling
from riskloom.models.training import (
    Scorer,
    ModelSelection,
    fit_scorer,
    score_out_of_fold,
    select_model,
)
from riskloom.operators.attributions import (
    add_gain_ranks,
    add_feature_descriptions,
    dependence_points,
    rank_features,
)
from riskloom.operators.decisions import PROBABILITY, add_decision
from riskloom.operators.history import get_history_source
from riskloom.operators.joins import join_lookups
from riskloom.operators.matrix import Aggregate, AggregateCache, join_packed_features
from riskloom.operators.preparation import (
    FLAG_PREFIX,
    Packed,
    fit_preparation,
    pack_applications,
)
from riskloom.operators.ranking import SCORE
from riskloom.operators.sampling import (
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    sample_membership_flags,
    in_split,
    summarize_splits,
    split_column,
)
from riskloom.runtime import checkpoint, run_in_parallel, create_small_df
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import APPLICANT, TARGET, UNLABELLED_APPLICATION
from riskloom.sources.store import Store

# Number of top features in the risk driver, attribution summary and dependence tables.
N_RISK_DRIVERS = 15
N_SUMMARY_INPUTS = 20
N_DEPENDENCE_INPUTS = 4
COMPARISON_SCHEMA = (
    "model string, best_params string, cv_roc_auc double, val_roc_auc double, "
    "val_average_precision double, selected boolean, linear_is_close boolean, "
    "n_train bigint, n_validation bigint, n_test bigint"
)


class Dataset(NamedTuple):
    """Labelled applications with history features and ``split``, plus the aggregates and recipe."""

    labelled: Packed
    aggregates: Mapping[str, Aggregate]
    recipe: Recipe


class ModelRun:
    """Runs the lifecycle stages for one data directory, output directory and configuration."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        config: RunConfig = RunConfig(),
    ):
        self.spark, self.config = spark, config
        self.tables = Tables(spark, data_dir)
        self.store = Store(spark, out_dir)
        self.bundles = BundleFolder(self.store)
        self._cache = AggregateCache(self.store, config.cache_aggregates)
        self._dataset: Dataset | None = None

    def dataset(self, recipe: Recipe | None = None) -> Dataset:
        """Build the dataset from the config, or reproduce it from a saved model's ``recipe``."""
        if recipe and self._dataset and self._dataset.recipe == recipe:
            return self._dataset
        applications_df = self.tables["application_train"]
        split_config = recipe or self.config
        if TARGET not in applications_df.columns:
            raise ValueError(
                f"The applications have no '{TARGET}' column to learn from"
            )

        def assign_splits() -> tuple[DataFrame, tuple]:
            split_col = split_column(
                applications_df, split_config.split, split_config.seed
            )
            assigned_df = applications_df.withColumn("split", split_col)
            return assigned_df, summarize_splits(assigned_df)

        aggregates, (split_df, split_summary) = run_in_parallel(
            self.spark, lambda: self._history(recipe), assign_splits
        )
        levels = {name: aggregate.levels for name, aggregate in aggregates.items()}
        current_recipe = Recipe(
            levels, split_config.split, split_config.seed, *split_summary
        )
        if recipe and current_recipe != recipe:
            raise ValueError(
                "The labelled applications have changed since the model was trained, so its test "
                "rows can't be told apart any more; train again"
            )
        self._dataset = Dataset(
            self._stored_matrix(split_df, aggregates, current_recipe),
            aggregates,
            current_recipe,
        )
        return self._dataset

    def train(self) -> ModelSelection:
        """Tune and compare the configured models; save the best one and ``model_comparison``."""
        labelled, _, recipe = self.dataset()
        selection = select_model(labelled, self.config)
        metadata = {
            "comparison": [asdict(candidate) for candidate in selection.contenders],
            "linear_is_close": selection.linear_is_close,
            "fitted_on": (TRAIN, VALIDATION),
            "tuning_metric": self.config.tune_metric,
            "trained_at": datetime.now(UTC).isoformat(timespec="seconds"),
        }
        self.bundles.save(selection.scorer, recipe, metadata)
        common_values = (
            selection.linear_is_close,
            *(recipe.sizes[split] for split in SPLITS),
        )
        rows = (
            (
                c.model,
                json.dumps(c.best_params),
                *c.measures,
                c is selection.winner,
                *common_values,
            )
            for c in selection.contenders
        )
        self.store.table("model_comparison").replace(
            create_small_df(self.spark, rows, COMPARISON_SCHEMA)
        )
        return selection

    def train_untuned(self, family_name: str, *splits: str) -> tuple[Scorer, Packed]:
        """Fit and save a model on ``splits`` with default settings; return it and all rows."""
        labelled, _, recipe = self.dataset()
        train_data = labelled.where(col("split").isin(*splits))
        preparation = fit_preparation(train_data, needs_scaling([family_name]))
        scorer = fit_scorer(family_name, {}, preparation, train_data, recipe.seed)
        self.bundles.save(scorer, recipe, {"fitted_on": splits})
        return scorer, labelled

    def train_if_absent(self) -> None:
        """If no model is saved, fit and save untuned boosted trees on all but the test split."""
        if not self.bundles.exists():
            self.train_untuned(BOOSTED, TRAIN, VALIDATION)

    def calibrate(self) -> DataFrame:
        """Select a calibration using out-of-fold scores and add it to the saved model.

        The calibration is fitted on the model's training splits. Returns the ``raw_score`` and
        ``calibrated`` score for those rows and the test rows, which are used only for evaluation.
        """
        bundle = self.bundles.load()
        scorer = bundle.scorer
        labelled = self.dataset(bundle.recipe).labelled
        train_data = labelled.where(col("split").isin(*bundle.fitted_on))
        n_folds = self.config.calibration_folds
        seed = bundle.recipe.seed
        out_of_fold_df, test_df = run_in_parallel(
            self.spark,
            lambda: score_out_of_fold(
                train_data, scorer.kind, scorer.params, n_folds, seed
            ),
            lambda: checkpoint(scorer.score(labelled.where(in_split(TEST)))),
        )
        calibration = Calibration.fit(out_of_fold_df)
        self.store.write_tables(
            {
                "calibration_effect": calibration.effect(test_df),
                "reliability_curves": reliability_bins(
                    calibration.versions(test_df), ["method"]
                ),
            }
        )
        self.bundles.add_calibration(calibration)
        return (
            calibration.apply(
                out_of_fold_df.drop("fold").unionByName(test_df), "calibrated"
            )
            .select(
                APPLICANT, TARGET, "split", col(SCORE).alias("raw_score"), "calibrated"
            )
            .withColumn("method", lit(calibration.method))
        )

    def evaluate(self, bundle: Bundle) -> DataFrame:
        """Select and save the model's operating threshold, and return its test metrics."""
        holdout_data = self.dataset(bundle.recipe).labelled.where(~in_split(TRAIN))
        scored_df = bundle.probabilities(holdout_data).select(
            APPLICANT, TARGET, "split", col(PROBABILITY).alias(SCORE)
        )
        return evaluate_scores(scored_df, self.config.costs, self.store, bundle.name)

    def explain(self, bundle: Bundle) -> DataFrame:
        """Rank features by their attributions on the test split, and report the top features."""
        test_data = self.dataset(bundle.recipe).labelled.where(in_split(TEST))
        if self.config.explain_rows:
            sample_sizes = [self.config.explain_rows]
            test_data = test_data.where(
                *sample_membership_flags(
                    test_data.rows, sample_sizes, False, bundle.recipe.seed
                )
            )
        model = bundle.scorer.model
        names = bundle.scorer.preparation.names
        attributions_df = checkpoint(
            model.attributions(bundle.scorer.inputs(test_data))
        )
        ranking_df = add_gain_ranks(
            rank_features(attributions_df, names), names, model.gains()
        )
        ranking_df = add_feature_descriptions(
            ranking_df, names, self.tables.or_empty("feature_glossary")
        )
        ranking_df = self.store.table("input_ranking").replace(ranking_df)
        non_flag_ranking_df = ranking_df.where(~col("feature").startswith(FLAG_PREFIX))

        def get_dependence_points(ranked_df: DataFrame, n_features: int) -> DataFrame:
            return dependence_points(
                attributions_df, names, ranked_df, n_features, APPLICANT
            )

        self.store.write_tables(
            {
                "risk_drivers": ranking_df.where(col("rank") <= N_RISK_DRIVERS),
                "attribution_summary": get_dependence_points(
                    ranking_df, N_SUMMARY_INPUTS
                ),
                "attribution_dependence": get_dependence_points(
                    non_flag_ranking_df, N_DEPENDENCE_INPUTS
                ),
            }
        )
        return ranking_df

    def score(self, bundle: Bundle, path: str | None = None) -> DataFrame:
        """Run :meth:`decide` on the raw applications at ``path`` (default: ``new_applications``).

        Applicant ids may be duplicated, new or unknown.
        """
        applications_df = self.tables.applications(
            path, bundle.scorer.preparation.categories
        )
        return self.decide(bundle, self.features(bundle, applications_df)).drop(SCORE)

    def form_schema(self, bundle: Bundle) -> StructType:
        """Return the standard application schema plus any extra form columns used in training."""
        preparation = bundle.scorer.preparation
        standard_features = pack_applications(
            self.spark.createDataFrame([], UNLABELLED_APPLICATION)
        )
        history_prefixes = tuple(
            get_history_source(name).prefix for name in bundle.recipe.levels
        )
        extra_fields = (
            StructField(
                name, StringType() if name in preparation.categories else DoubleType()
            )
            for name in preparation.features()
            if name not in standard_features.numeric + standard_features.text
            and not name.startswith(history_prefixes)
        )
        return StructType([*UNLABELLED_APPLICATION, *extra_fields])

    def features(
        self,
        bundle: Bundle,
        applications_df: DataFrame,
        passthrough_cols: Sequence[str] = (),
    ) -> Packed:
        """Build features from raw applications, using the model's levels for the history rates."""
        history_dfs = (
            aggregate.features for aggregate in self._history(bundle.recipe).values()
        )
        required_features = set(bundle.scorer.preparation.features())
        return pack_applications(
            join_lookups(applications_df, history_dfs, APPLICANT),
            passthrough_cols,
            required_features,
        )

    def decide(self, bundle: Bundle, packed: Packed) -> DataFrame:
        """Return raw ``score``, ``probability_default``, ``threshold`` and ``decision`` per row."""
        fallback_threshold = bundle.metadata.get(
            "threshold", self.config.default_threshold
        )
        threshold = load_operating_threshold(
            self.store, bundle.name, fallback_threshold
        )
        scored_df = bundle.probabilities(packed).withColumn("threshold", lit(threshold))
        return add_decision(scored_df, threshold)

    def _stored_matrix(
        self, df: DataFrame, aggregates: Mapping[str, Aggregate], recipe: Recipe
    ) -> Packed:
        """Cache the feature matrix as Parquet partitioned by split, and reuse it until stale."""
        history_dfs = [aggregate.features for aggregate in aggregates.values()]
        packed = join_packed_features(df, history_dfs, carry=["split"])
        table = self.store.table("model_rows")
        metadata = {
            "applications": self.tables.locate("application_train").fingerprint(),
            "history": [aggregate.version for aggregate in aggregates.values()],
            "recipe": asdict(recipe),
            "features": [*packed.numeric, *packed.text],
        }
        if not (self.config.cache_aggregates and table.notes == metadata):
            table.replace(packed.rows, metadata, partition_by=["split"])
        return replace(packed, rows=table.read())

    def _history(self, recipe: Recipe | None) -> dict[str, Aggregate]:
        if recipe is None:
            return self._cache.get_current(self.config.history, self.tables)
        return self._cache.get_current(list(recipe.levels), self.tables, recipe.levels)
